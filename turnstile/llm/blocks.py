"""Comparing all rows that share a block, in tasks of bounded size.

Rows of a block larger than ``most`` are split into parts, and each pair of
parts becomes a piece of work of its own. Pairs exist only as index arrays
inside a task; what leaves it is linear in the rows it got.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACE = ["part_low", "part_high"]


def dealt(rows: DataFrame, keys: list[str], unit: str, most: int = 4096) -> DataFrame:
    """Rows of blocks with company, dealt out and sorted by block and pair of parts.

    ``unit`` names the column that decides a row's part. Adds ``part_low``,
    ``part_high`` and ``part_own``. Blocks of one row are left out.
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("block_size")).where("block_size > 1")
    return spread(rows.join(sizes, keys).withColumn("parts", F.ceil(F.col("block_size") / most).cast("int")).drop("block_size"), keys, unit)


def spread(rows: DataFrame, keys: list[str], unit: str) -> DataFrame:
    """Deal out blocks cut into as many parts as the column ``parts`` says, as :func:`dealt` does."""
    rows = rows.withColumn("part_own", F.expr(f"cast(pmod(xxhash64({unit}), parts) as int)"))
    rows = rows.withColumn("part_other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.withColumn("part_low", F.least("part_own", "part_other"))
    rows = rows.withColumn("part_high", F.greatest("part_own", "part_other"))
    return rows.drop("part_other", "parts").repartition(*keys, *PLACE).sortWithinPartitions(*keys, *PLACE)


def whole_runs(frames: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Cut a sorted stream of frames anew so that no run of equal keys is torn."""
    held = None
    for frame in frames:
        if held is not None:
            frame = pd.concat([held, frame], ignore_index=True)
        if not len(frame):
            continue
        last = np.ones(len(frame), bool)
        for key in keys:
            last &= (frame[key] == frame[key].iat[-1]).to_numpy()
        cut = len(frame) - int(last.sum())
        if cut:
            yield frame.iloc[:cut]
        held = frame.iloc[cut:].reset_index(drop=True)
    if held is not None:
        yield held


def pairs(frame: pd.DataFrame, keys: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) of rows in one run, all pairs once, a bounded number at a time.

    Of work on two parts, only pairs across the parts are given.
    """
    n = len(frame)
    starts = np.zeros(n, bool)
    starts[:1] = True
    for key in [*keys, *PLACE]:
        values = frame[key].to_numpy()
        starts[1:] |= values[1:] != values[:-1]
    first = np.flatnonzero(starts)
    end = np.repeat(np.append(first[1:], n), np.diff(np.append(first, n)))
    own, alone = frame["part_own"].to_numpy(), (frame["part_low"] == frame["part_high"]).to_numpy()
    i, step = np.arange(n), 1
    while len(i := i[i + step < end[i]]):
        across = alone[i] | (own[i] != own[i + step])
        yield i[across], i[across] + step
        step += 1


class Groups:
    """Groups of linked positions; a group is named by its smallest position."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def link(self, i: np.ndarray, j: np.ndarray) -> None:
        label = self.label
        while True:
            a, b = label[i], label[j]
            apart = a != b
            if not apart.any():
                return
            i, j = i[apart], j[apart]
            np.minimum.at(label, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while (label[label] != label).any():
                label[:] = label[label]

    def links(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One link from each node to its group's first, none for the first itself."""
        moved = np.flatnonzero(self.label != np.arange(len(self.label)))
        return nodes[moved], nodes[self.label[moved]]
