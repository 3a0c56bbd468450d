"""Keeping the history of employees while request logs come in, in portions and in any order."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators.serving import clean_raw_input
from turnstile.operators.versions import employee_versions
from turnstile.plans import serving
from turnstile.sources.bucket_store import BucketStore


def _first_received(records: DataFrame) -> DataFrame:
    rest = [c for c in records.columns if c not in ("batch_id", "position")]
    first = records.groupBy("batch_id", "position").agg(F.min(F.struct(*rest)).alias("first"))
    return first.select("batch_id", "position", "first.*").select(records.columns)


def add_requests(spark: SparkSession, root: str, log: DataFrame) -> DataFrame:
    """Add a request log to the history under ``root``, begun if there is none, and return the new history.

    The first delivery of each record is kept, invalid ones too: a portion may bring an earlier
    delivery of a record, or one that lies between two others. Of these records only the buckets of the
    log's batches are rewritten; the history is then worked out from all of them and written anew.
    """
    run = uuid.uuid4().hex
    staged = serving.stage_validated(log, f"{root}/validated/{run}")
    new = clean_raw_input(staged, lead=("batch_id", "position", "received_at", "valid"))
    records = BucketStore(spark, f"{root}/records", key="batch_id")
    if records.latest():
        records.merge(new, lambda stored: _first_received(stored.unionByName(new)))
    else:
        records.create(new)
    path = f"{root}/history/{run}"
    employee_versions(records.read().where("valid").drop("valid")).write.parquet(path)
    return spark.read.parquet(path)
