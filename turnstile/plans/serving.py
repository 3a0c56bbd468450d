"""Scoring request logs: validate, score, update the store, append the audit trail."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile import schemas
from turnstile.operators import audit, store as store_ops
from turnstile.operators.scoring import add_scores
from turnstile.operators.serving import clean_raw_input, request_features
from turnstile.operators.validation import enforce_schema, validate_records
from turnstile.sources.bucket_store import BucketStore
from turnstile.sources.models import LogisticModel
from turnstile.sources.requests import dedupe_deliveries, parse_records

LEAD = ["batch_id", "position", "received_at", "source", "client", "features", "trace_id"]
AUDIT_TABLES = ("model_inputs", "model_outputs", "prediction_traces")


@dataclass
class ScoredLog:
    """Plans derived from one request log (nothing runs until used)."""

    parsed: DataFrame
    rejects: DataFrame
    updates: DataFrame
    scored: DataFrame

    @property
    def predictions(self) -> DataFrame:
        return self.scored.select(*schemas.PREDICTION_COLUMNS)


STAGED_FIELDS = [*schemas.REQUEST_FIELDS, *(f + "__t" for f in schemas.REQUEST_FIELDS),
                 *(f + "__n" for f in schemas.REQUEST_FIELDS if f not in schemas.TEXT_FIELDS)]


def parse_and_validate(log: DataFrame, deduped: bool = False) -> DataFrame:
    """Records with their field texts, JSON types, numbers, payload, ``errors`` and ``valid``."""
    base = log if deduped else dedupe_deliveries(log)
    parsed = validate_records(parse_records(base))
    client = F.col("client") if "client" in log.columns else F.lit(None).cast("string").alias("client")
    return parsed.select(
        "batch_id", "position", "received_at", "source", client, "record", *STAGED_FIELDS,
        audit.validated_payload().alias("features"), "errors", "valid",
    )


def stage_validated(log: DataFrame, path: str, deduped: bool = False, tag: str = "batch") -> DataFrame:
    """Write validated records under ``path`` (partitions ``ingest=tag/valid=...``) and read them back.

    Rejects and valid records become separate partitions, so later steps read
    only what they need, and the parsing is never re-run by a later filter.
    Re-running a tag replaces only that tag's partitions.
    """
    staged = parse_and_validate(log, deduped).withColumn("ingest", F.lit(tag))
    staged.write.mode("overwrite").partitionBy("ingest", "valid").parquet(path)
    # Explicit schema: an empty micro-batch leaves no data files to infer from.
    spark = log.sparkSession
    return spark.read.schema(staged.schema).option("basePath", path).parquet(path).filter(
        F.col("ingest") == tag
    ).drop("ingest")


def score_valid(valid: DataFrame, model: LogisticModel, threshold: float = 0.5) -> tuple[DataFrame, DataFrame]:
    """(cleaned updates, scored rows) for validated records.

    Cleaning, conforming and scoring form one narrow stage.
    """
    cleaned = request_features(clean_raw_input(audit.with_audit_id(valid), lead=tuple(LEAD)))
    conformed = enforce_schema(cleaned, lead=LEAD)
    return cleaned, add_scores(conformed, model, threshold=threshold, band="buffered")


def score_log(log: DataFrame, model: LogisticModel, staging: str, threshold: float = 0.5,
              deduped: bool = False, tag: str = "batch") -> ScoredLog:
    """Validate (staged under ``staging``), then clean, conform and score a request log."""
    staged = stage_validated(log, staging, deduped, tag)
    rejects = staged.filter(~F.col("valid")).select("batch_id", "position", "received_at", "source", "record", "errors")
    cleaned, scored = score_valid(staged.filter(F.col("valid")), model, threshold)
    return ScoredLog(parsed=staged, rejects=rejects, updates=cleaned, scored=scored)


def audit_rows(scored: DataFrame, model_version: str) -> DataFrame:
    """One audit row per scored record with a probability; ids derive from batch and position."""
    return scored.filter(F.col("probability").isNotNull()).select(
        "trace_id",
        F.col("trace_id").alias("input_id"),
        F.col("trace_id").alias("output_id"),
        "id_employee",
        "features",
        F.col("probability").alias("prediction_proba"),
        "risk_category",
        F.col("prediction").alias("prediction_label"),
        "log_odds",
        F.lit(model_version).alias("model_version"),
        F.col("source").alias("prediction_source"),
        F.when(F.col("client").isNotNull(), F.to_json(F.struct("client"))).alias("request_metadata"),
    )


def write_audit(rows: DataFrame, out_dir: str, tag: str, stamp: Column) -> None:
    """Append inputs, outputs and traces under partition ``ingest=tag``.

    Re-running with the same tag replaces that partition only (dynamic
    partition overwrite), so a replayed batch replaces its own rows. Traces
    are written last: a trace implies its input and output exist.
    """
    ts = stamp.cast("timestamp")
    tagged = rows.withColumn("ingest", F.lit(tag))
    tagged.select("input_id", "id_employee", ts.alias("prediction_timestamp"), "features", "ingest").write.mode(
        "overwrite"
    ).partitionBy("ingest").parquet(f"{out_dir}/model_inputs")
    tagged.select(
        "output_id", "prediction_proba", "risk_category", "prediction_label", "log_odds",
        ts.alias("prediction_timestamp"), "ingest",
    ).write.mode("overwrite").partitionBy("ingest").parquet(f"{out_dir}/model_outputs")
    tagged.select(
        "trace_id", "input_id", "output_id", "model_version", "prediction_source",
        "request_metadata", ts.alias("created_at"), "ingest",
    ).write.mode("overwrite").partitionBy("ingest").parquet(f"{out_dir}/prediction_traces")


def read_audit_table(spark: SparkSession, legacy: DataFrame, appended_dir: str) -> DataFrame:
    """Earlier rows plus every appended partition; an appended row replaces an earlier one of its id."""
    try:
        new = spark.read.parquet(appended_dir).drop("ingest").select(legacy.columns)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return legacy
    key = legacy.columns[0]
    return legacy.join(new.select(key), key, "left_anti").unionByName(new)


def log_tag(log: DataFrame) -> str:
    """A name for a request log by what it holds: a replay gets the same one, another log its own."""
    found = log.select("batch_id", "position").distinct().agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("batch_id", "position").cast("decimal(38,0)"))).first()
    return f"log-{found[0]}-{found[1] or 0}"


def run_scoring(spark: SparkSession, log: DataFrame, model: LogisticModel, store: DataFrame,
                out_dir: str, tag: str | None = None, threshold: float = 0.5, stamp: Column | None = None,
                deduped: bool = False, store_version: int | None = None) -> BucketStore:
    """Score a request log and write every result under ``out_dir``.

    Writes rejects, predictions and the audit rows, each partitioned by ``tag``
    so that re-running the same tag is idempotent. By default the tag follows
    from the log, so that two logs both keep their rows. The employee store
    under ``out_dir`` starts as ``store`` and gets a new version, in which only
    the buckets of the scored employees are written anew. Returns that store.
    """
    stamp = stamp if stamp is not None else F.current_timestamp()
    tag = tag or log_tag(log)
    result = score_log(log, model, f"{out_dir}/validated", threshold, deduped=deduped, tag=tag)
    scored = result.scored.persist()
    try:
        rejects = result.rejects.withColumn("ingest", F.lit(tag))
        rejects.write.mode("overwrite").partitionBy("ingest").parquet(f"{out_dir}/rejects")
        scored.select(*schemas.PREDICTION_COLUMNS).withColumn("ingest", F.lit(tag)).write.mode(
            "overwrite"
        ).partitionBy("ingest").parquet(f"{out_dir}/predictions")
        employees = BucketStore(spark, f"{out_dir}/store")
        if not employees.latest():
            employees.create(store_ops.latest_rows(store.select(schemas.STORE_COLUMNS)))
        employees.merge(result.updates, lambda stored: store_ops.upsert(stored, result.updates, stamp), store_version)
        write_audit(audit_rows(scored, model.version), f"{out_dir}/audit", tag, stamp)
    finally:
        scored.unpersist()
    return employees
