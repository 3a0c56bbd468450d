"""Byte-level BPE against the tiktoken library."""

import os
import random

import numpy as np
import pytest
import tiktoken

from turnstile.llm import byte_bpe

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
pytestmark = pytest.mark.skipif(not os.path.isfile(VOCABULARY), reason="no vocabulary file in TOKENIZER_DIR")


@pytest.fixture(scope="module")
def data():
    with open(VOCABULARY, "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def judge(data):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(data), special_tokens={})


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    letters = ["th", "e", "ing", "Ö", "é", "ción", " ", " ", "  ", "\n", "\n ", "\t", ".", ",", "'s", "'", "9", "漢", "😀", "​", "\x1c", "\xa0",
               "\0", "İ", "á", "ß", "-", "$$$", "E", "x", "ou", "и", "न", "﷽"]
    made = ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(3000)]
    return [*made, "", " ", "  ", " a", "  a", "a ", "a  ", "a   b", "\n\n a", "a" * 3000, "ab" * 900, " " * 500, "é" * 700, "<|endoftext|>"]


def test_ids_equal_the_librarys(data, judge, texts):
    cache = byte_bpe.encoder(data)
    for text in texts:
        assert cache.ids(text).tolist() == judge.encode_ordinary(text), repr(text)


def test_small_caches_give_the_same_ids(data, judge, texts):
    transducer = byte_bpe.Transducer(byte_bpe.read_ranks(data), most=50)
    for text in texts[:200]:
        assert [i for p in byte_bpe._pieces.findall(text) for i in transducer.encode(p.encode())] == judge.encode_ordinary(text)


def test_decoding_holds_back_split_characters(data, judge):
    tokens = byte_bpe._tokens(data)
    ids = judge.encode_ordinary("a 漢字 😀 ﷽!")
    pieces = list(byte_bpe.decode_stream((np.array([i]) for i in ids), tokens))
    assert "".join(pieces) == "a 漢字 😀 ﷽!" and "" in pieces[:-1]


def test_tables_go_there_and_back(spark, texts):
    rows = [(i, t, 5) for i, t in enumerate([*texts[:300], None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids int")
    coded = byte_bpe.with_token_ids(docs, VOCABULARY)
    got = {r.doc_id: r for r in byte_bpe.with_decoded_text(coded, VOCABULARY).collect()}
    assert all(got[i].decoded == (t or "") for i, t, _ in rows)
    assert got[len(rows) - 1].token_ids == []
    assert byte_bpe.with_token_ids(docs.limit(0), VOCABULARY).count() == 0
