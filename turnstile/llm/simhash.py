"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set if it is set in more than half of the
hashes of the text's word shingles. Texts are linked when their fingerprints
differ in few bits. Fingerprints are cut into blocks so that every such pair
agrees on a whole set of blocks (the pigeonhole principle): with ``d`` bits
allowed and ``d + 2`` blocks, at least two blocks are equal. Candidates are
joined on each pair of blocks and verified by their Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.blocks import Groups, dealt, pairs, whole_runs
from turnstile.llm.common import saved
from turnstile.llm.components import connected_components

HASH_SEED = 42
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of a text; 0 if it has no word.

    A-Z count as a-z, words end at ASCII white space, and a text with fewer
    words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[at:at + CHUNK].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(np.int64)[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """Add the column ``fingerprint`` (long) to a table of texts."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle) for x in texts], dtype="int64")

    return docs.withColumn("fingerprint", of(F.col(text)))


def _block_keys(distance: int) -> list:
    """Per choice of two of ``distance + 2`` blocks, their bits and the choice's number."""
    edges = np.linspace(0, 64, distance + 3).astype(int)
    masks = [sum(1 << b for b in range(a, z)) for a, z in zip(edges, edges[1:])]
    signed = [(x | y) - (1 << 64) if (x | y) >> 63 else x | y for x, y in combinations(masks, 2)]
    return [F.struct(F.lit(k).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
            for k, mask in enumerate(signed)]


def fingerprint_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``fingerprint`` values within ``distance`` bits.

    Each task returns a spanning forest of the pairs it verified, not the pairs.
    """
    keys = ["choice", "bits"]
    rows = prints.select("fingerprint", F.explode(F.array(*_block_keys(distance))).alias("block"))
    rows = dealt(rows.select("fingerprint", "block.*"), keys, "fingerprint")

    def verified(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_runs(frames, [*keys, "part_low", "part_high"]):
            values, groups = frame["fingerprint"].to_numpy(), Groups(len(frame))
            for i, j in pairs(frame, keys):
                near = np.bitwise_count(values[i].view(np.uint64) ^ values[j].view(np.uint64)) <= distance
                groups.link(i[near], j[near])
            a, b = groups.links(values)
            yield pd.DataFrame({"a": a, "b": b})

    return rows.mapInPandas(verified, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2,
                    id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts whose fingerprints are linked, directly or over others.

    Returns one row per input row: the id, ``fingerprint`` (long) and
    ``component_id``, the smallest id of its group. Null and empty texts have
    fingerprint 0 and are linked like any other. Rows with a null id keep their
    fingerprint and group but never name one. Other columns are ignored; an
    empty table gives an empty result.
    """
    docs = saved(with_fingerprint(docs.select(F.col(id_col), F.col(text).alias("text")), "text", shingle).drop("text"), "fingerprints")
    prints = saved(docs.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "prints")
    groups = connected_components(fingerprint_links(prints, distance)).withColumnRenamed("node", "fingerprint")
    prints = prints.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    firsts = prints.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = saved(prints.join(firsts, "component").select("fingerprint", "component_id"), "groups")
    return docs.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")
