"""Hard negatives: rows of another label that score almost as high as a positive.

The vectors are packed into R-trees by the sort-tile-recursive method: sorted
and cut along one coordinate after the other until a leaf's worth of rows is
left. Spark cuts the first slabs, a task packs one slab into a tree.

A box around vectors bounds the inner product with a query: per coordinate the
product with the lower or the upper side. Boxes wait in a queue, the one with
the highest possible score first. A box is passed over by every query whose score
window lies outside its bounds, or whose kth best row so far scores higher.
Queries go through a tree in blocks that share the queue but prune on their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import count
from math import ceil

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.common import saved

LEAF, FANOUT = 128, 16
#: Rows of a tree and queries of a block: what one task holds at most.
TREE_ROWS, BLOCK = 16384, 4096


def _tiles(v: np.ndarray, rows: np.ndarray, at: int = 0) -> Iterator[np.ndarray]:
    """Cut rows into leaves along the coordinates from ``at`` on."""
    pages, left = ceil(len(rows) / LEAF), v.shape[1] - at
    if pages <= 1 or not left:
        yield from np.array_split(rows, max(1, pages))
        return
    slabs = ceil(round(pages ** (1 / left), 9))
    for slab in np.array_split(rows[np.argsort(v[rows, at], kind="stable")], slabs):
        yield from _tiles(v, slab, at + 1)


def _matrix(vectors: pd.Series, scale: float) -> np.ndarray:
    """Vectors as rows of whole numbers; what a shorter one lacks is 0."""
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for row, x in zip(out, vectors):
        row[:len(x)] = x
    return np.floor(scale * out)


def pack(rows: DataFrame, scale: float) -> DataFrame:
    """The leaves of all trees, in order: tree, ids, labels and vectors of the rows in each."""
    trees = ceil(rows.count() / TREE_ROWS) or 1

    def packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slab = pd.concat([pd.DataFrame({"id": [], "label": [], "v": []}), *frames], ignore_index=True)
        if not len(slab):
            return
        v, label, ids = _matrix(slab["v"], scale), slab["label"].to_numpy(np.int64), slab["id"].to_numpy(np.int64)
        labels = min(len(np.unique(label)), ceil(len(v) / LEAF))
        leaves = [leaf for part in np.array_split(np.argsort(label, kind="stable"), labels) for leaf in _tiles(v, part)]
        yield pd.DataFrame({"tree": TaskContext.get().partitionId(), "leaf": range(len(leaves)), "ids": [ids[x] for x in leaves],
                            "labels": [label[x] for x in leaves], "rows": [v[x].tobytes() for x in leaves]})

    slabs = rows.repartitionByRange(trees, "label", F.try_element_at("v", F.lit(1)), "id")
    return slabs.mapInPandas(packed, "tree int, leaf int, ids array<long>, labels array<long>, rows binary")


class Tree:
    """Boxes around the rows of a slab, leaves first, then boxes around ``FANOUT`` of them each."""

    def __init__(self, leaves: pd.DataFrame):
        leaves = leaves.sort_values("leaf")
        sizes = leaves["ids"].map(len).to_numpy()
        self.ids, self.labels = np.concatenate(leaves["ids"].to_list()), np.concatenate(leaves["labels"].to_list())
        self.rows = np.frombuffer(b"".join(leaves["rows"]), np.float64).reshape(len(self.ids), -1)
        self.ends = np.append(0, np.cumsum(sizes))
        low = np.column_stack([self.labels, self.rows])
        boxes = [(np.minimum.reduceat(low, self.ends[:-1]), np.maximum.reduceat(low, self.ends[:-1]))]
        while len(boxes[-1][0]) > 1:
            starts = np.arange(0, len(boxes[-1][0]), FANOUT)
            boxes.append((np.minimum.reduceat(boxes[-1][0], starts), np.maximum.reduceat(boxes[-1][1], starts)))
        self.boxes = boxes

    def search(self, q: np.ndarray, of: np.ndarray, own: np.ndarray, label: np.ndarray, low: np.ndarray, high: np.ndarray,
               same: bool, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(search, id, score) of the k best rows of each search, at most.

        Search ``i`` looks for the vector ``q[of[i]]``, whose id and label are ``own[i]`` and ``label[i]``,
        among rows of the same or of other labels with scores from ``low[i]`` to ``high[i]``.
        """
        up, down = np.maximum(q, 0), np.minimum(q, 0)
        best = np.full((len(of), k), -np.inf)
        found = np.zeros((len(of), k), np.int64)
        number = count()
        waiting = [(-np.inf, next(number), len(self.boxes) - 1, np.array([0]), np.arange(len(of)), np.full((len(of), 1), np.inf))]
        while waiting:
            _, _, level, boxes, asking, top = heappop(waiting)
            still = top[:, 0] >= best[asking, -1]
            asking = asking[still]
            if not len(asking):
                continue
            if level < 0:
                self._score(boxes[0], q, of, own, label, low, high, same, best, found, asking)
                continue
            least, most = (side[boxes] for side in self.boxes[level])
            vectors, mine = np.unique(of[asking], return_inverse=True)
            top = (up[vectors] @ most[:, 1:].T + down[vectors] @ least[:, 1:].T)[mine]
            bottom = (up[vectors] @ least[:, 1:].T + down[vectors] @ most[:, 1:].T)[mine]
            asked = label[asking, None]
            fits = (least[:, 0] <= asked) & (asked <= most[:, 0]) if same else (least[:, 0] != asked) | (asked != most[:, 0])
            fits &= (top >= best[asking, -1:]) & (top >= low[asking, None]) & (bottom <= high[asking, None])
            for i, box in enumerate(boxes):
                some = np.flatnonzero(fits[:, i])
                if len(some):
                    inside = np.array([box]) if not level else np.arange(box * FANOUT, min((box + 1) * FANOUT, len(self.boxes[level - 1][0])))
                    heappush(waiting, (-top[some, i].max(), next(number), level - 1, inside, asking[some], top[some, i:i + 1]))
        search, place = np.nonzero(best > -np.inf)
        return search, found[search, place], best[search, place]

    def _score(self, leaf, q, of, own, label, low, high, same, best, found, asking) -> None:
        """Compare searches with the rows of a leaf and keep the k best of each, equal scores by id."""
        rows = slice(self.ends[leaf], self.ends[leaf + 1])
        vectors, mine = np.unique(of[asking], return_inverse=True)
        score = (q[vectors] @ self.rows[rows].T)[mine]
        hit = (self.labels[rows] == label[asking, None]) == same
        hit &= (self.ids[rows] != own[asking, None]) & (score >= best[asking, -1:])
        hit &= (score >= low[asking, None]) & (score <= high[asking, None])
        at, row = np.nonzero(hit)
        changed, k = np.unique(at), best.shape[1]
        search = np.concatenate([np.repeat(changed, k), at])
        scores = np.concatenate([best[asking[changed]].ravel(), score[at, row]])
        ids = np.concatenate([found[asking[changed]].ravel(), self.ids[rows][row]])
        order = np.lexsort((ids, -scores, search))
        first = np.searchsorted(search[order], changed)
        kept = order[first[:, None] + np.arange(k)]
        best[asking[changed]], found[asking[changed]] = scores[kept], ids[kept]


def nearest(leaves: DataFrame, queries: DataFrame, k: int, same: bool, scale: float) -> DataFrame:
    """(query, part, id, score, rank) of the k rows that score highest with each query, in every part of its windows.

    ``queries`` has id, label, v and ``windows``, an array of (part, low, high): scores are searched from
    low to high. Rows have the query's label if ``same``, else another one. Equal scores go by id.
    """
    trees = leaves.agg(F.max("tree")).first()[0] or 0
    blocks = ceil(queries.count() / BLOCK) or 1

    def searched(tree: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame({"query": [], "part": [], "id": [], "score": []}, dtype=np.int64)
        if not len(tree) or not len(asked):
            return out
        tree, q = Tree(tree), _matrix(asked["v"], scale)
        width = tree.rows.shape[1]
        q = np.pad(q, ((0, 0), (0, max(0, width - q.shape[1]))))[:, :width]
        of = np.repeat(np.arange(len(asked)), asked["windows"].map(len))
        part, low, high = (np.array([w[c] for ws in asked["windows"] for w in ws]) for c in ("part", "low", "high"))
        own, label = asked["id"].to_numpy()[of], asked["label"].to_numpy()[of]
        search, ids, score = tree.search(q, of, own, label, low, high, same, k)
        return pd.DataFrame({"query": own[search], "part": part[search], "id": ids, "score": score.astype(np.int64)})

    blocked = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    asked = blocked.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees))))
    given = leaves.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = given.groupBy("tree", "block").cogroup(asked.groupBy("tree", "block")).applyInPandas(
        searched, "query long, part long, id long, score long")
    order = Window.partitionBy("query", "part").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90),
                   scale: float = 256.0, id_col: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score lower than the positive, but not by far.

    ``anchors`` says which rows are anchors. Components are multiplied by
    ``scale`` and rounded down, so that scores, the inner products with the
    anchor, are whole numbers, exact up to 2^53. An anchor's positives are the
    rows of its label with the highest scores. A negative's score lies within
    ``percent`` of the positive's. Equal scores go by id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score; pairs without a negative don't appear. Rows with a null
    id, label or vector and those with a null, NaN or infinite component take
    no part. A shorter vector is filled up with zeros. Ids should be unique: a
    row with the anchor's own id is never its positive or negative, and of
    anchors that repeat an id one counts. Every anchor meets every tree that
    its bounds don't rule out, so the work grows with both.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("v"), anchors.alias("anchor"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    leaves = saved(pack(rows.drop("anchor"), scale), "vector-trees")
    asked = saved(rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "v")).alias("row")).select("id", "row.*"), "anchors")

    def window(part: Column, low: Column, high: Column) -> Column:
        return F.struct(part.alias("part"), low.cast("double").alias("low"), high.cast("double").alias("high"))

    everything = F.array(window(F.lit(0).cast("long"), F.lit(float("-inf")), F.lit(float("inf"))))
    alike = nearest(leaves, asked.withColumn("windows", everything), positives, True, scale)
    alike = saved(alike.select("query", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    low, high = (F.col("positive_score") * p / 100 for p in percent)
    windows = alike.where(low <= high).groupBy("query").agg(F.collect_list(window(F.col("positive_id"), F.ceil(low), F.floor(high))).alias("windows"))
    others = nearest(leaves, asked.join(windows.withColumnRenamed("query", "id"), "id"), negatives, False, scale)
    return others.withColumnRenamed("part", "positive_id").join(alike, ["query", "positive_id"]).select(
        F.col("query").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
