"""Dealing rows into shards by a consistent-hash ring with bounded loads.

Every shard stands at many places of a ring of hashes (its virtual nodes). A
row belongs to the first node clockwise from its key's hash. A shard takes rows
until it has its share; the rest continue clockwise to the next shard with
room. So all shards are equally full, and another number of shards moves few rows.

Rows are numbered along the ring. Which shard takes which numbers follows from
the number of rows before each node alone, a table as large as the ring.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.operators.ranking import with_row_index


def ring(shards: int, nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all virtual nodes in ascending order, and the shard of each."""
    owner = np.repeat(np.arange(shards), nodes)
    name = (f"{s}/{k}".encode() for s in range(shards) for k in range(nodes))
    place = np.array([int.from_bytes(blake2b(n, digest_size=8).digest(), "big", signed=True) for n in name])
    order = np.argsort(place, kind="stable")
    return place[order], owner[order]


def fill(counts: np.ndarray, owner: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Who takes which rows, if ``counts`` rows wait at each node: first row, shard and first slot of each run.

    All rows call at their own node first, then those turned away at the next
    one, and so on. A full shard stays full, so at most one run is cut per shard.
    """
    last = np.cumsum(counts)
    waiting = [(int(end - n), int(end), node) for node, (n, end) in enumerate(zip(counts, last)) if n]
    free, runs = room.copy(), []
    while waiting:
        turned_away = []
        for start, end, node in waiting:
            shard = owner[node]
            taken = min(end - start, int(free[shard]))
            if taken:
                runs.append((start, shard, room[shard] - free[shard]))
                free[shard] -= taken
            if start + taken < end:
                turned_away.append((start + taken, end, (node + 1) % len(owner)))
        waiting = turned_away
    return tuple(np.array(sorted(runs), np.int64).reshape(-1, 3).T)


def assign_shards(rows: DataFrame, key: str = "doc_id", shards: int = 16, nodes: int = 256, slack: float = 0.0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (a row's place in its shard, without gaps) to every row.

    A shard takes its equal share of the rows, and ``slack`` times as many on
    top: without slack, the numbers of rows differ by one at most; with more,
    fewer rows move when the number of shards changes. The result follows from
    the rows alone, whatever their order. Rows with a null key are placed by
    all their values; rows that repeat a key stand side by side on the ring.
    Other columns stay; those named ``shard`` or ``slot`` are replaced.
    """
    place, owner = ring(shards, nodes)

    @F.pandas_udf("int")
    def node(at: pd.Series) -> pd.Series:
        return pd.Series((np.searchsorted(place, at.to_numpy()) % len(place)).astype(np.int32))

    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    values = F.xxhash64(*(F.col(f"`{c}`") for c in kept))
    at = F.when(F.col(f"`{key}`").isNull(), values).otherwise(F.xxhash64(f"`{key}`"))
    placed = rows.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), at.alias("at"), values.alias("values"))
    # The ring closes: what lies beyond the last node belongs to the first.
    placed = placed.withColumn("beyond", F.col("at") > int(place[-1])).withColumn("node", node("at"))
    numbered = with_row_index(placed, [F.desc("beyond"), "at", "values"], "number")
    counts = np.zeros(len(place), np.int64)
    for found in numbered.groupBy("node").count().collect():  # one row per virtual node at most
        counts[found["node"]] = found["count"]
    total = int(counts.sum())
    allowed = total + int(np.ceil(slack * total))
    first, shard, slot = fill(counts, owner, allowed // shards + (np.arange(shards) < allowed % shards))

    @F.pandas_udf("shard int, slot long")
    def taken(number: pd.Series) -> pd.DataFrame:
        number = number.to_numpy()
        run = np.searchsorted(first, number, side="right") - 1
        return pd.DataFrame({"shard": shard[run].astype(np.int32), "slot": slot[run] + number - first[run]})

    return numbered.select("row", taken("number").alias("to")).select("row.*", "to.*")


def write_shards(rows: DataFrame, path: str, **ring_options) -> None:
    """Write every row to the folder ``shard=N`` of its shard, files and rows in order of ``slot``.

    Takes the options of ``assign_shards``. Fails if the folder exists.
    """
    placed = assign_shards(rows, **ring_options)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
