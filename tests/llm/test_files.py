"""Token files and web archives: exact round trips over rows made up for the tests."""

import gzip
import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from turnstile.llm import simple8b, token_files, warc

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.isfile(VOCABULARY), reason="no vocabulary file in TOKENIZER_DIR")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50000), st.integers(0, 2**64 - 1)), max_size=300))
def test_simple8b_round_trip(values):
    values = np.array(values, np.uint64)
    assert (simple8b.decode(simple8b.encode(values)) == values).all()


def test_simple8b_fills_words():
    assert len(simple8b.encode(np.zeros(600, np.uint64))) == 10
    assert len(simple8b.encode(np.full(40, 2**15 - 1, np.uint64))) == 10
    assert len(simple8b.encode(np.array([2**64 - 1], np.uint64))) == 2


@needs_vocabulary
def test_token_files_hold_the_librarys_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 50)
    monkeypatch.setattr(token_files, "BLOCKS_PER_FILE", 2)
    rng = random.Random(4)
    parts = ["The", "the", "Éa", "ea,", "x.", "don't", "..", "a.b", "  ", "\n", "\t", "\x1c", "\xa0", "İ", "ß", "ª", "é", "漢字", "12,5", "<|endoftext|>", "ΟΔΟΣ", ".", ",", "ÿ."]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(200)] + ["", None, "word " * 9000]
    ids = rng.sample(range(10000), len(texts))
    docs = spark.createDataFrame([(i, t, 1) for i, t in zip(ids, texts)] + [(None, "x", 1)], "doc_id long, text string, start int")
    path = str(tmp_path / "ids")
    token_files.write_token_files(docs.repartition(5), path, VOCABULARY)
    found = token_files.read_token_files(spark, path, lambda x: (zlib.crc32(x.tobytes()),), "crc long").collect()
    tokenizer, start, want = Tokenizer.from_file(VOCABULARY), 0, []
    for i, text in sorted(zip(ids, texts)):
        values = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((i, start, len(values), zlib.crc32(values.tobytes())))
        start += len(values)
    assert sorted(map(tuple, found)) == want


@needs_vocabulary
def test_token_files_of_an_empty_table(spark, tmp_path):
    path = str(tmp_path / "ids")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, VOCABULARY)
    assert token_files.read_token_files(spark, path, lambda x: (0,), "crc long").count() == 0


def test_archives_store_a_payload_once(spark, tmp_path):
    long = "<p>\r\n\r\nWARC/1.1\r\n\r\n漢</p>" * 9
    pages = [(5, "http://a/5", long), (3, "http://a/3\r\nX: y", long), (9, None, long), (1, "http://a/1", "short"),
             (2, "http://a/2", "short"), (7, "http://a/7", None), (8, "http://a/8", ""), (11, "u", long + "x"), (3, "again", long)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, refers_to string")
    path = str(tmp_path / "warc")
    warc.write_archives(table, path)
    rows = warc.read_archives(spark, path).collect()
    assert len(rows) == len(pages)
    text = {i: (h or "").encode() for i, _, h in pages}
    assert {r.page_id: r.refers_to for r in rows} == {1: None, 2: None, 3: None, 5: 3, 7: None, 8: None, 9: 3, 11: None}
    for r in rows:
        assert r.payload_bytes == len(text[r.page_id])
        assert r.record_type == ("revisit" if r.refers_to else "response")
        assert r.payload == (None if r.refers_to else text[r.page_id])
    assert len({r.payload_digest for r in rows if r.page_id in (3, 5, 9)}) == 1


def test_archives_are_cut_by_bytes_and_read_from_any_record(spark, tmp_path):
    rng = random.Random(8)
    pages = [(i, f"http://a/{i}", "".join(rng.choices("abcdefgh<> ", k=3000))) for i in range(40)] + [(99, "http://a/99", "long " * 3_600_000)]
    path = str(tmp_path / "warc")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path, file_bytes=10_000)
    rows = warc.read_archives(spark, path).collect()
    assert {r.page_id: r.payload.decode() for r in rows} == {i: html for i, _, html in pages}
    assert len({r.file for r in rows}) > 5
    for r in rows:
        content = open(r.file.removeprefix("file:"), "rb").read()
        assert len(content) < 10_000 or r.page_id == 99
        fields, block, after = warc.record_at(content, r.offset)
        assert fields["WARC-Record-ID"] == f"<urn:page:{r.page_id}>" and block.endswith(r.payload) and after > r.offset
        whole = gzip.decompress(content)
        assert whole.startswith(b"WARC/1.1") and whole.endswith(b"\r\n\r\n")


def test_archives_of_an_empty_table(spark, tmp_path):
    path = str(tmp_path / "warc")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0


def test_files_are_read_in_the_order_in_which_they_were_written(spark):
    from turnstile.llm.raw_files import written_order

    names = [f"part-{p:05d}-5f0c-c1e2-{c}-c{n:03d}.txt" for p, c, n in ((2, "ab", 7), (2, "ab", 999), (2, "ab", 1000), (99999, "a", 0), (100000, "a", 0))]
    rows = spark.createDataFrame([(n,) for n in reversed(names)], "name string")
    assert [r["name"] for r in rows.orderBy(*written_order("name")).collect()] == names
