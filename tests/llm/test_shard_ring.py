"""The ring of shards against a plain walk, row by row, on rows made up for the tests."""

from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from turnstile.llm.queries import document_shards
from turnstile.llm.shard_ring import assign_shards, fill, ring, write_shards


def test_runs_equal_a_walk_row_by_row():
    rng = np.random.default_rng(3)
    for shards, nodes in ((1, 1), (3, 4), (5, 16)):
        place, owner = ring(shards, nodes)
        assert list(place) == sorted(place) and Counter(owner) == {s: nodes for s in range(shards)}
        counts = rng.integers(0, 9, len(owner)) * rng.integers(0, 2, len(owner))
        room = np.full(shards, -(-counts.sum() // shards))
        waiting = [(node, row) for row, node in enumerate(np.repeat(np.arange(len(owner)), counts))]
        held = [[] for _ in range(shards)]
        while waiting:
            later = []
            for node, row in waiting:
                mine = held[owner[node]]
                if len(mine) < room[owner[node]]:
                    mine.append(row)
                else:
                    later.append(((node + 1) % len(owner), row))
            waiting = later
        first, shard, slot = fill(counts, owner, room)
        for row in range(counts.sum()):
            run = np.searchsorted(first, row, side="right") - 1
            assert held[shard[run]][slot[run] + row - first[run]] == row


def test_shards_are_equally_full_and_few_rows_move(spark):
    rows = spark.range(5003).select(F.col("id").alias("doc_id"))
    before, again, more = (
        {r.doc_id: (r.shard, r.slot) for r in assign_shards(df, shards=n).collect()}
        for df, n in ((rows, 16), (rows.repartition(7), 16), (rows, 17)))
    assert before == again
    for found, shards in ((before, 16), (more, 17)):
        slots = [sorted(slot for shard, slot in found.values() if shard == s) for s in range(shards)]
        assert all(s == list(range(len(s))) for s in slots) and len(found) == 5003
        assert max(map(len, slots)) - min(map(len, slots)) <= 1
    moved = sum(before[k][0] != more[k][0] for k in before) / len(before)
    assert moved < 0.3  # numbering shards by remainder would move 94 %


@pytest.mark.parametrize("n", [0, 1, 40])
def test_null_and_repeated_keys_and_clashing_names(spark, n):
    rows = spark.range(n).select(F.when(F.col("id") % 3 > 0, F.col("id") % 2).alias("doc_id"), F.lit("x").alias("shard"), F.col("id").alias("at"))
    found = assign_shards(rows, shards=4)
    assert found.columns == ["doc_id", "at", "shard", "slot"]
    got = found.collect()
    assert sorted(r["at"] for r in got) == list(range(n))
    assert sorted(Counter(r.shard for r in got).values()) == sorted(c for c in (n // 4 + (s < n % 4) for s in range(4)) if c)


def test_written_shards_hold_all_rows_in_order(spark, tmp_path):
    write_shards(spark.range(100).withColumnRenamed("id", "doc_id"), f"{tmp_path}/out", shards=3)
    back = spark.read.parquet(f"{tmp_path}/out")
    assert sorted(r.doc_id for r in back.collect()) == list(range(100))
    assert {r.shard: r["count"] for r in back.groupBy("shard").count().collect()} == {0: 34, 1: 33, 2: 33}


def test_document_shards_describe_whole_texts(spark, tmp_path):
    spark.createDataFrame([(1, "é"), (2, None), (3, "")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in document_shards(spark, str(tmp_path)).collect()}
    assert {k: (r["size"], r.text_crc32) for k, r in found.items()} == {1: (3, crc32("é".encode())), 2: (1, 0), 3: (1, 0)}
    assert {(r.law, r.slot, r.grown_shard) for r in found.values()} == {("rows", 0, None)}
    assert sorted(r.shard for r in found.values()) == [0, 1, 2]
