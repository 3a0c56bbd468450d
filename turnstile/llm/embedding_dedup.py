"""Near-duplicate vectors by random hyperplanes and exact cosine.

The sides on which a vector lies of some random planes form its code in a
table; close vectors share the code of at least one of several tables. At
cosine 0.98 a plane separates two vectors with probability 0.064, which gives
the number of tables for a stated share of missed pairs.

The tables are searched without the vectors: rows that share a code are
compared by the sides of all planes, 16 to 64 bytes a row. Rows that look close
there form candidate groups, and only their vectors are brought together, to
be compared exactly, in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.blocks import Groups, dealt, pairs, spread, whole_runs
from turnstile.llm.common import saved
from turnstile.llm.components import connected_components

PAIRS_AT_ONCE = 1 << 15
#: Rows of a block that one task compares; larger blocks are split.
BLOCK_ROWS = 4096
#: Rows that share a code by chance, as planes are added; and the planes a table has at least and at most.
CHANCE_ROWS, LEAST_BITS, MOST_BITS = 32, 8, 16


def plan(rows: int, cosine: float, missed: float) -> tuple[int, int, int]:
    """Planes a table, tables, and the planes that may separate a close pair, for labels of ``rows`` rows at most.

    Of pairs at the given cosine a share of about ``missed`` has no code in common.
    """
    apart = math.acos(cosine) / math.pi
    bits = min(max(math.ceil(math.log2(max(rows, 1) / CHANCE_ROWS)), LEAST_BITS), MOST_BITS)
    tables = math.ceil(math.log(missed) / math.log1p(-(1 - apart) ** bits)) if apart else 1
    mean = bits * tables * apart
    return bits, tables, math.ceil(mean + 7 * math.sqrt(mean) + 1)


def _sides(vectors: pd.Series, bits: int, tables: int, seed: int) -> pd.DataFrame:
    """Per vector one code for each table, and all its sides as whole words of 64; vectors of any lengths."""
    codes: list = [None] * len(vectors)
    sketches: list = [None] * len(vectors)
    lengths = vectors.map(len).to_numpy()
    weights = 1 << np.arange(bits)
    for n in np.unique(lengths):
        at = np.flatnonzero(lengths == n)
        planes = np.random.default_rng([seed, int(n)]).standard_normal((int(n), tables * bits))
        sides = np.stack(vectors.iloc[at].to_list()).astype(np.float64) @ planes > 0
        words = np.packbits(np.pad(sides, ((0, 0), (0, -sides.shape[1] % 64))), axis=1)
        for k, code, word in zip(at, (sides.reshape(-1, tables, bits) * weights).sum(2), words):
            codes[k], sketches[k] = code.astype(np.int32), word.tobytes()
    return pd.DataFrame({"codes": codes, "sketch": sketches})


def _candidates(copies: DataFrame, limit: int) -> DataFrame:
    """(key, candidates): rows that some other row of their label looks close to, with the smallest key of their group."""
    placed = copies.select("key", "label", "sketch", F.posexplode("codes").alias("place", "code"))
    placed = placed.select("key", "sketch", F.xxhash64("label", "place", "code").alias("bucket"))
    large = placed.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("parts")).where("parts > 1")
    placed = placed.join(saved(large, "large-buckets"), "bucket", "left").fillna(1, "parts")

    def near(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_runs(frames, ["bucket", "part_low", "part_high"]):
            sides = np.frombuffer(b"".join(map(bytes, frame["sketch"])), np.uint64).reshape(len(frame), -1)
            groups = Groups(len(frame))
            for every_i, every_j in pairs(frame, ["bucket"]):
                for at in range(0, len(every_i), PAIRS_AT_ONCE):
                    i, j = every_i[at:at + PAIRS_AT_ONCE], every_j[at:at + PAIRS_AT_ONCE]
                    close = np.bitwise_count(sides[i] ^ sides[j]).sum(1) <= limit
                    groups.link(i[close], j[close])
            a, b = groups.links(frame["key"].to_numpy())
            yield pd.DataFrame({"a": a, "b": b})

    links = spread(placed, ["bucket"], "key").mapInPandas(near, "a long, b long")
    return connected_components(links).select(F.col("node").alias("key"), F.col("component").alias("candidates"))


def near_duplicates(vectors: DataFrame, cosine: float = 0.98, missed: float = 1e-5, seed: int = 7,
                    id_col: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine`` and group them.

    Returns one row per input row: the id, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable) and ``kept`` (whether
    that is its own). A null label, a null or zero vector and one with a null,
    NaN or infinite component link with nothing; vectors of different lengths
    never link. Rows that repeat an id count as the same item when groups are
    formed. Other columns are ignored. ``missed`` is the share of pairs just at
    ``cosine`` that may be overlooked; closer ones are missed less.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector).alias("v"), F.col(label).alias("label"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0), F.lit(False))
    largest = rows.where(usable).groupBy("label").count().agg(F.max("count")).first()[0]
    bits, tables, limit = plan(largest or 1, cosine, missed)

    @F.pandas_udf("codes array<int>, sketch binary")
    def sides(v: pd.Series) -> pd.DataFrame:
        return _sides(v, bits, tables, seed)

    # Two hashes stand for label and vector, so that later joins need no vectors.
    key, check = F.xxhash64("label", "v").alias("key"), F.xxhash64(F.lit(seed), "v", "label").alias("check")
    copies = (rows.where(usable).groupBy("label", "v")
              .agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")))
    copies = saved(copies.select("*", key, check, sides("v").alias("sides")).select("*", "sides.*").drop("sides"), "vectors")
    groups = saved(_candidates(copies, limit), "candidates")
    # A large group may be a loose chain: there only rows that share a code are compared.
    sizes = groups.groupBy("candidates").count().where(F.col("count") > BLOCK_ROWS).select("candidates", F.lit(True).alias("large"))
    met = copies.drop("sketch", "check").join(groups, "key").join(saved(sizes, "large-groups"), "candidates", "left")
    whole = F.array(F.struct(F.lit(-1).alias("place"), F.lit(0).alias("code")))
    places = F.when(F.col("large"), F.transform("codes", lambda c, i: F.struct(i.alias("place"), c.alias("code")))).otherwise(whole)
    keys = ["candidates", "label", "place", "code"]
    work = dealt(met.select("*", F.inline(places)).drop("large"), keys, "key", BLOCK_ROWS)

    def compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_runs(frames, [*keys, "part_low", "part_high"]):
            node, many = frame["node"].to_numpy(), frame["copies"].to_numpy()
            length = frame["v"].map(len).to_numpy()
            v = np.zeros((len(frame), length.max()))
            for k, x in enumerate(frame["v"]):
                v[k, :len(x)] = x
            v /= np.abs(v).max(1, keepdims=True)
            v /= np.sqrt((v * v).sum(1, keepdims=True))
            code, place = np.stack(frame["codes"].to_list()), frame["place"].to_numpy()
            earlier = np.arange(tables) < place[:, None]
            groups, linked = Groups(len(frame)), np.zeros(len(frame), np.int64)
            for every_i, every_j in pairs(frame, keys):
                for at in range(0, len(every_i), PAIRS_AT_ONCE):
                    i, j = every_i[at:at + PAIRS_AT_ONCE], every_j[at:at + PAIRS_AT_ONCE]
                    near = (np.einsum("nd,nd->n", v[i], v[j]) >= cosine) & (length[i] == length[j])
                    i, j = i[near], j[near]
                    new = ~((code[i] == code[j]) & earlier[i]).any(1)  # counted in the first table they share
                    i, j = i[new], j[new]
                    groups.link(i, j)
                    np.add.at(linked, i, many[j])
                    np.add.at(linked, j, many[i])
            some = np.flatnonzero(linked)
            yield pd.DataFrame({"key": frame["key"].to_numpy()[some], "a": node[some],
                                "b": node[groups.label[some]], "n": linked[some]})

    found = saved(work.mapInPandas(compared, "key long, a long, b long, n long"), "vector-links")
    joined = connected_components(found.select("a", "b")).withColumnRenamed("component", "joined")
    counts = found.groupBy("key").agg(F.sum("n").alias("others"))
    copies = copies.select("key", "check", "node", "copies").join(counts, "key", "left").join(joined, "node", "left").select(
        "key", "check", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("joined", "node").alias("component_id"))
    linked = rows.where(usable).select("id", key, check).join(copies, ["key", "check"]).select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(F.col("id").alias(id_col), "n_links", "component_id",
                                            (F.col("id") == F.col("component_id")).alias("kept"))
