"""Reading tables and writing intermediate ones where every executor sees them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.session import work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a frame under the shared checkpoint folder and read it back.

    The copy cuts the lineage, survives the loss of executors and tells the
    planner its true size, so that small tables are broadcast and large ones
    are joined by shuffling.
    """
    spark = df.sparkSession
    path = work_dir(spark, "llm", name, fresh=True)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def packed(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each row as the column ``doc``, so that no new column can clash with its own, and its ``text``."""
    return docs.select(F.struct("*").alias("doc"), F.col(f"`{text}`").alias("text"))


def numbered(docs: DataFrame, text: str = "text") -> DataFrame:
    """Packed rows with a number of their own, ``row``; written down, so that every pass sees the same."""
    return saved(packed(docs, text).withColumn("row", F.monotonically_increasing_id()), "numbered")
