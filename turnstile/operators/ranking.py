"""Exact global row numbers without funnelling rows through one task.

A window without PARTITION BY (or partitioned by a two-valued label) sends
every row to one or two tasks. Instead, rows are range-partitioned and sorted
on the order key, each partition is counted, the counts (one per partition,
a bounded table) are turned into running offsets on the driver, and every
row adds its partition's offset to its position within the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ranges(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """Range partitions; without a given number Spark joins small ones, as each costs a task and a file in every later step."""
    return df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)


def with_row_index(df: DataFrame, order: list[Column | str], index_col: str = "row_index",
                   partitions: int | None = None) -> DataFrame:
    """Add a 0-based index following ``order`` (ties in arbitrary but fixed order).

    The sorted, tagged rows are checkpointed so both passes (counting and
    numbering) see the same partitioning even if an executor is lost.
    """
    spark = df.sparkSession
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = (
        _ranges(df, order_cols, partitions)
        .sortWithinPartitions(*order_cols)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
    )
    from turnstile.session import checkpoint_root

    checkpoint_root(spark)
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("__pid").count().collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["__pid"]):
        offsets.append((row["__pid"], running))
        running += row["count"]
    off_df = spark.createDataFrame(offsets or [(0, 0)], "__pid int, __offset long")
    within = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(off_df), "__pid")
        .withColumn(index_col, F.col("__offset") + within)
        .drop("__pid", "__mid", "__offset")
    )


def row_hash(cols: list[str], seed: int) -> Column:
    """Seeded 64-bit hash of a row's values, the same on any partitioning."""
    values = [F.col(f"`{c}`") for c in cols]
    # The hash passes over nulls, so their places are hashed too.
    return F.xxhash64(F.lit(seed), *values, *(v.isNull() for v in values))


def with_running_sums(df: DataFrame, order: list[Column | str], value_cols: list[str],
                      partitions: int | None = None, suffix: str = "_cum") -> DataFrame:
    """Add inclusive running sums of ``value_cols`` along ``order`` over all rows.

    Same plan as :func:`with_row_index`: range partitions, per-partition totals
    turned into offsets on the driver (one row per partition), then a running
    sum inside each partition.
    """
    from pyspark.sql import Window

    spark = df.sparkSession
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = (
        _ranges(df, order_cols, partitions)
        .sortWithinPartitions(*order_cols)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
    )
    from turnstile.session import checkpoint_root

    checkpoint_root(spark)
    tagged = tagged.checkpoint(eager=True)
    totals = tagged.groupBy("__pid").agg(*[F.sum(c).alias(c) for c in value_cols]).collect()
    running = {c: 0 for c in value_cols}
    rows = []
    for r in sorted(totals, key=lambda r: r["__pid"]):
        rows.append((r["__pid"], *[running[c] for c in value_cols]))
        for c in value_cols:
            running[c] += r[c] or 0
    schema = "__pid int, " + ", ".join(f"`__off_{c}` double" for c in value_cols)
    off_df = spark.createDataFrame([tuple([p] + [float(v) for v in vals]) for p, *vals in rows] or [tuple([0] + [0.0] * len(value_cols))], schema)
    w = Window.partitionBy("__pid").orderBy("__mid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = tagged.join(F.broadcast(off_df), "__pid")
    out = out.withColumns({c + suffix: F.col(f"__off_{c}") + F.sum(c).over(w) for c in value_cols})
    return out.drop("__pid", "__mid", *[f"__off_{c}" for c in value_cols])
