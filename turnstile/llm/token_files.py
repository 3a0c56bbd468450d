"""Token ids of documents in compact binary files, in order of document id.

A file is a row of blocks. A block holds whole documents and can be decoded by
itself: a header (magic, number of documents, of words and of ids before the
block in its part of the output), the documents' ids and the offsets at which
their tokens start, and the token ids in Simple-8b words. All numbers are
little-endian.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from turnstile.llm import simple8b
from turnstile.llm.common import saved
from turnstile.llm.part_cache import PartCache
from turnstile.llm.raw_files import read_files, write_records, written_order

MAGIC = b"S8B1"
HEADER = struct.Struct("<4sIQQ")
TERMINATOR = "\n"
BLOCK_IDS = 1 << 16
BLOCKS_PER_FILE = 128


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> PartCache:
    """Whole-text encoding by parts, kept by each Python worker.

    The vocabulary drops white space, so the ids of a text are those of the
    stretches between spaces. A word of Latin letters is always one piece: it
    goes to the model at once, in lower case and without the comma or full stop
    after it, which is a piece of its own.
    """
    tokenizer = Tokenizer.from_str(definition)
    model = tokenizer.model
    letters = [chr(c) for c in range(256) if chr(c).isalpha()]
    shown = {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(c))[0][0] for c in letters}

    def ids(part: str) -> list[int]:
        return tokenizer.encode(part, add_special_tokens=False).ids

    marks = {"": [], ",": ids(","), ".": ids(".")}

    @lru_cache(maxsize=200_000)
    def of_word(word: str) -> list[int]:
        return [token.id for token in model.tokenize(word)]

    def encode(parts: list[str]) -> Iterator[list[int]]:
        for part in parts:
            word, mark = (part[:-1], part[-1]) if part[-1:] in (",", ".") else (part, "")
            if word.isalpha() and max(word) <= "\xff":
                yield of_word(word.translate(shown)) + marks[mark]
            else:
                yield ids(part)

    return PartCache(lambda text: text.replace("\n", " ").split(" "), encode)


def _blocks(frames: Iterator[pd.DataFrame], definition: str, end_id: int) -> Iterator[bytes]:
    tokenizer, before = _tokenizer(definition), 0
    docs, lists, held = [], [], 0

    def block() -> bytes:
        words = simple8b.encode(np.concatenate(lists)).astype("<u8")
        starts = np.cumsum([0, *map(len, lists)]).astype("<u8")
        return b"".join((HEADER.pack(MAGIC, len(docs), len(words), before), np.array(docs, "<i8").tobytes(), starts.tobytes(), words.tobytes()))

    for frame in frames:
        for doc, text in zip(frame["doc"], frame["text"]):
            docs.append(doc)
            lists.append(np.append(tokenizer.ids(text or ""), np.uint32(end_id)))
            held += len(lists[-1])
            if held >= BLOCK_IDS:
                yield block()
                before += held
                docs, lists, held = [], [], 0
    if docs:
        yield block()


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1,
                      id_col: str = "doc_id", text: str = "text") -> None:
    """Encode texts, end each with ``end_id`` and write the ids in order of document id.

    Files sort by name in that order. A null or empty text has only the end id;
    rows with a null id are left out, rows that repeat an id stay as they are.
    The tokenizer's definition is read from the driver's machine. Parts of a
    text that look like special tokens get their ids, as the library does it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text).alias("text")).where("doc is not null")
    rows = rows.repartitionByRange("doc").sortWithinPartitions("doc", "text")
    blocks = rows.mapInPandas(
        lambda frames: (pd.DataFrame({"block": [b]}) for b in _blocks(frames, definition.value, end_id)), "block binary")
    write_records(blocks, "block", path, TERMINATOR, BLOCKS_PER_FILE)


def read_blocks(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per block the document ids, the offsets of their tokens and the token ids."""
    at = 0
    while at < len(content):
        magic, n_docs, n_words, _ = HEADER.unpack_from(content, at)
        if magic != MAGIC:
            raise ValueError(f"no block at byte {at}")
        at += HEADER.size
        docs = np.frombuffer(content, "<i8", n_docs, at)
        starts = np.frombuffer(content, "<u8", n_docs + 1, at + 8 * n_docs).astype(np.int64)
        at += 8 * (2 * n_docs + 1)
        ids = simple8b.decode(np.frombuffer(content, "<u8", n_words, at))
        at += 8 * n_words + len(TERMINATOR)
        yield docs, starts, ids


def read_token_files(spark: SparkSession, path: str, summary, schema: str) -> DataFrame:
    """Read files back; ``summary`` turns a document's token ids into a tuple of values.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and the columns of ``schema``. Only the totals of files are added up in one place.
    """
    names = [c.split(" ")[0] for c in schema.split(", ")]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, content in zip(frame["name"], frame["content"]):
                before = 0
                for docs, starts, ids in read_blocks(content):
                    ids = ids.astype("<u4")
                    values = [summary(ids[a:z]) for a, z in zip(starts, starts[1:])]
                    out = pd.DataFrame(values, columns=names)
                    yield out.assign(name=name, doc_id=docs, within=before + starts[:-1], n_tokens=np.diff(starts))
                    before += len(ids)

    found = read_files(spark, path).mapInPandas(read, f"name string, doc_id long, within long, n_tokens long, {schema}")
    found = saved(found, "token-files-read")
    totals = found.groupBy("name").agg(F.sum("n_tokens").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy(*written_order("name")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return found.join(F.broadcast(totals.select("name", before.alias("before"))), "name").select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", *names)
