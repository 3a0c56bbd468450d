"""Named jobs over a folder of tables.

Each job takes a session and the folder holding the input tables, and returns
a DataFrame. Jobs that persist results write under the shared working folder
(see :mod:`turnstile.session`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile import schemas
from turnstile.functions import text as tx
from turnstile.functions.features import improvement_evaluation as _impr
from turnstile.functions.features import total_satisfaction as _tsat
from turnstile.functions.features import work_mobility as _wmob
from turnstile.functions import scoring as sc
from turnstile.operators import cleaning, explain, metrics, monitoring, replay, segments, store as store_ops, trail as trails, validation
from turnstile.operators.audit import employee_history as _history
from turnstile.operators.audit import integrity_report as _integrity
from turnstile.operators.audit import prediction_lineage as _lineage
from turnstile.operators.features import prepare_features as _prepare
from turnstile.operators.features import training_table
from turnstile.operators.merge import merge_extracts as _merge
from turnstile.operators.ranking import with_row_index
from turnstile.operators.scoring import add_scores, score_current
from turnstile.operators.serving import clean_raw_input as _clean_raw
from turnstile.operators.serving import record_id, request_features
from turnstile.plans import history, serving
from turnstile.session import checkpoint_root, prepare, work_dir
from turnstile.sources import requests as rq
from turnstile.sources.bucket_store import BucketStore
from turnstile.sources.models import LogisticModel, expected_columns, load_model_table, save_model_table
from turnstile.sources.tables import extract_profile, path_exists, persist_extracts, read_extracts, read_table

MODEL_VERSION = "lr-2025.11"


def _now() -> Column:
    """The job's start time in UTC, one literal for every row."""
    return F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")


def _extracts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    f = read_extracts(prepare(spark), data_dir)
    return f["extrait_eval"], f["extrait_sirh"], f["extrait_sondage"]


def _model(spark: SparkSession, data_dir: str, version: str = MODEL_VERSION) -> LogisticModel:
    return LogisticModel.load(read_table(spark, data_dir, "model_coefficients"), version)


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "employee_store")


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "score_requests")


def merged(spark: SparkSession, data_dir: str, how: str = "full") -> DataFrame:
    """Cleaned extracts joined on the employee key (full outer by default)."""
    return _merge(*_extracts(spark, data_dir), how=how)


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged employees with the travel code and the three derived features."""
    return _prepare(merged(spark, data_dir))


def training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table: prepared employees with the 0/1 leaving label."""
    return training_table(merged(spark, data_dir))


# ---------------------------------------------------------------- ingestion


def ingest_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three extracts as text, refuse an incomplete set, keep a raw copy, profile each."""
    frames = read_extracts(prepare(spark), data_dir)
    written = persist_extracts(frames, work_dir(spark, "raw_extracts", fresh=True))
    kept = {name: spark.read.parquet(path) for name, path in written.items()}
    return extract_profile(kept)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request log flattened to one text row per distinct record."""
    return rq.read_requests(_log(spark, data_dir))


def harmonize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overtime, raise and manager-years values under one name each, and whether a variant spelling was used."""
    return rq.harmonize_columns(_log(spark, data_dir))


# ---------------------------------------------------------------- cleaning


def parse_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The evaluation extract's raise text as points and as a fraction."""
    e, _, _ = _extracts(spark, data_dir)
    raw = F.col("augementation_salaire_precedente")
    return e.select(
        "eval_number",
        raw.alias("raw"),
        tx.parse_percent(raw, "points").alias("points"),
        tx.parse_percent(raw, "fraction").alias("fraction"),
    )


def encode_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overtime answer of each evaluation row as 1, 0 or NULL."""
    e, _, _ = _extracts(spark, data_dir)
    raw = F.col("heure_supplementaires")
    return e.select("eval_number", raw.alias("raw"), tx.encode_overtime(raw).alias("heures_supplementaires"))


def encode_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gender text of each HR-system row as 1 (male), 0 (female) or NULL."""
    _, s, _ = _extracts(spark, data_dir)
    return s.select("id_employee", F.col("genre").alias("raw"), tx.encode_gender(F.col("genre")).alias("genre"))


def encode_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """The has-children answer of each survey row as 1, 0 or NULL."""
    _, _, v = _extracts(spark, data_dir)
    raw = F.col("ayant_enfants")
    return v.select("code_sondage", raw.alias("raw"), tx.encode_children(raw).alias("ayant_enfants"))


def encode_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The travel frequency of each survey row as its 0/1/2 code."""
    _, _, v = _extracts(spark, data_dir)
    raw = F.col("frequence_deplacement")
    return v.select("code_sondage", raw.alias("raw"), tx.encode_travel(raw).alias("frequence_deplacement"))


def encode_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The has-left answer of each survey row as the 0/1 label; fails if the column is absent."""
    _, _, v = _extracts(spark, data_dir)
    if schemas.LABEL not in v.columns:
        raise ValueError(f"survey extract has no {schemas.LABEL} column")
    raw = F.col(schemas.LABEL)
    return v.select("code_sondage", raw.alias("raw"), tx.encode_target(raw).alias(schemas.LABEL))


def derive_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric employee key derived from every key text of the three extracts."""
    e, s, v = _extracts(spark, data_dir)
    parts = [
        e.select(F.lit("eval").alias("source"), F.col("eval_number").alias("raw_key")),
        s.select(F.lit("sirh").alias("source"), F.col("id_employee").alias("raw_key")),
        v.select(F.lit("sondage").alias("source"), F.col("code_sondage").alias("raw_key")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.withColumn("id_employee", tx.derive_key(F.col("raw_key")))


def drop_unused(spark: SparkSession, data_dir: str) -> DataFrame:
    """The HR-system extract without the hours-worked column (and any '...' column)."""
    _, s, _ = _extracts(spark, data_dir)
    return cleaning.drop_unused(s)


def normalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey extract with missing markers as NULL, counts typed and text trimmed."""
    _, _, v = _extracts(spark, data_dir)
    texts = ["code_sondage", schemas.LABEL, "domaine_etude", "ayant_enfants", "frequence_deplacement"]
    return cleaning.normalize_missing(v, schemas.SONDAGE_LONGS, texts, order=schemas.SONDAGE_COLUMNS)


def fill_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record gets an id: its own whole-number id, else -1; numbered 1..n when none has one."""
    parsed = rq.parse_records(rq.dedupe_deliveries(_log(spark, data_dir)))
    own = parsed.select("batch_id", "position", record_id().alias("own"))
    if own.filter(F.col("own").isNotNull()).limit(1).count() == 0:
        numbered = with_row_index(own, ["batch_id", "position"], "i")
        return numbered.select(
            "batch_id", "position", (F.col("i") + 1).alias("id_employee"), F.lit(True).alias("filled")
        )
    return own.select(
        "batch_id",
        "position",
        F.coalesce(F.col("own"), F.lit(-1).cast("long")).alias("id_employee"),
        F.col("own").isNull().alias("filled"),
    )


def clean_eval_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The evaluation extract cleaned: numeric key, typed ratings, encoded overtime, raise in points."""
    e, _, _ = _extracts(spark, data_dir)
    return cleaning.clean_eval_extract(e)


def clean_sirh_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The HR-system extract cleaned: numeric key, encoded gender, typed numbers, trimmed text."""
    _, s, _ = _extracts(spark, data_dir)
    return cleaning.clean_sirh_extract(s)


def clean_sondage_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey extract cleaned: numeric key, 0/1 label, typed counts, trimmed text."""
    _, _, v = _extracts(spark, data_dir)
    return cleaning.clean_sondage_extract(v)


def clean_raw_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request records cleaned by the serving rules (no validation)."""
    parsed = rq.parse_records(rq.dedupe_deliveries(_log(spark, data_dir)))
    return _clean_raw(parsed)


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready employee rows: travel code plus the three derived features."""
    return prepared(spark, data_dir)


def improvement_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current minus previous rating of each evaluated employee."""
    e = clean_eval_extract(spark, data_dir)
    return e.select("id_employee", "note_evaluation_actuelle", "note_evaluation_precedente", _impr().alias("improvement_evaluation"))


def total_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product of work, team and work-life satisfaction of each evaluated employee."""
    e = clean_eval_extract(spark, data_dir)
    return e.select("id_employee", _tsat().alias("total_satisfaction"))


def work_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years in role over years in company of each HR-system employee."""
    s = clean_sirh_extract(spark, data_dir)
    return s.select("id_employee", _wmob().alias("work_mobility"))


# ---------------------------------------------------------------- validation


def enforce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned request records conformed to the fixed 32-column serving schema."""
    parsed = rq.parse_records(rq.dedupe_deliveries(_log(spark, data_dir)))
    return validation.enforce_schema(request_features(_clean_raw(parsed)), lead=["batch_id", "position"])


def align_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared employees aligned to the stored model's input columns."""
    model = _model(spark, data_dir)
    return validation.align_to_model(prepared(spark, data_dir), model.numeric_sources, model.categorical_sources)


def range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the merged employees holding values outside their allowed range."""
    return validation.range_report(merged(spark, data_dir))


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid flag and failing fields per record; valid rows and rejects are also written."""
    staged = serving.stage_validated(_log(spark, data_dir), work_dir(spark, "validated_requests", fresh=True))
    return staged.select("batch_id", "position", "valid", "errors")


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate keys, orphaned references and missing required values in the store and audit tables."""
    t = {n: read_table(spark, data_dir, n) for n in ("employee_store", "model_inputs", "model_outputs", "prediction_traces")}
    return _integrity(t["employee_store"], t["model_inputs"], t["model_outputs"], t["prediction_traces"])


# ---------------------------------------------------------------- joins


def merge_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All employees seen in any extract, cleaned and joined."""
    return merged(spark, data_dir, "full")


def merge_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees present in all three extracts, cleaned and joined."""
    return merged(spark, data_dir, "inner")


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The evaluation extract with exact repeat rows kept once."""
    e, _, _ = _extracts(spark, data_dir)
    return e.distinct()


def prediction_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prediction trace with its input, output and stored employee."""
    t = {n: read_table(spark, data_dir, n) for n in ("employee_store", "model_inputs", "model_outputs", "prediction_traces")}
    return _lineage(t["prediction_traces"], t["model_inputs"], t["model_outputs"], t["employee_store"])


def employee_history(spark: SparkSession, data_dir: str, ids: list[int] | None = None) -> DataFrame:
    """Given employees (default id 1) with every recorded model input."""
    return _history(_store(spark, data_dir), read_table(spark, data_dir, "model_inputs"), ids or [1])


def latest_employee_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store collapsed to each employee's latest row."""
    return store_ops.latest_rows(_store(spark, data_dir))


# ---------------------------------------------------------------- scoring current employees


def _scored_current(spark: SparkSession, data_dir: str, threshold: float = 0.5, band: str = "buffered",
                    version: str = MODEL_VERSION) -> DataFrame:
    return score_current(_store(spark, data_dir), _model(spark, data_dir, version), threshold, band)


def predict_proba(spark: SparkSession, data_dir: str, version: str = MODEL_VERSION) -> DataFrame:
    """Probability of leaving for every current employee under model ``version``."""
    return _scored_current(spark, data_dir, version=version).select("id_employee", "probability")


def predict_label(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Leave or Stay for every current employee at threshold ``threshold``."""
    return _scored_current(spark, data_dir, threshold).select("id_employee", "probability", "prediction")


def risk_band_buffered(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """High/Medium/Low around the threshold with a 0.05 buffer and a 0.20 floor."""
    return _scored_current(spark, data_dir, threshold).select("id_employee", "probability", "risk_category")


def risk_band_symmetric(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """High/Medium/Low within 0.1 either side of the threshold."""
    return _scored_current(spark, data_dir, threshold, "symmetric").select("id_employee", "probability", "risk_category")


def risk_band_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """High/Medium/Low by fixed log-odds cut-offs (probabilities 0.3 and 0.7)."""
    return _scored_current(spark, data_dir, band="fixed").select("id_employee", "z", "risk_category")


def log_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped log-odds of every current employee's probability."""
    return _scored_current(spark, data_dir).select("id_employee", "probability", "log_odds")


def prediction_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """One readable sentence per current employee: label, percent risk and band."""
    return _scored_current(spark, data_dir).select("id_employee", "message")


def score_current_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every current employee once and write the scored table."""
    scored = _scored_current(spark, data_dir).select(
        "id_employee", "probability", "prediction", "risk_category", "log_odds", "message"
    )
    out = work_dir(spark, "scored_employees", fresh=True)
    scored.write.parquet(out)
    return spark.read.parquet(out)


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current employees per risk band."""
    return metrics.risk_distribution(_scored_current(spark, data_dir))


def risk_ranking(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """Current employees by falling probability (ties by id), numbered from 1; top n if given."""
    scored = (
        _scored_current(spark, data_dir)
        .filter(F.col("probability").isNotNull())
        .select("id_employee", "probability", "risk_category", "prediction")
    )
    order = [F.col("probability").desc(), F.col("id_employee").asc()]
    if n is not None:
        from pyspark.sql import Window

        top = scored.orderBy(*order).limit(int(n))
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    else:
        ranked = with_row_index(scored, order, "rank").withColumn("rank", F.col("rank") + 1)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "id_employee",
        "probability",
        sc.risk_percent(F.col("probability")).alias("risk_percent"),
        "risk_category",
        "prediction",
    )


# ---------------------------------------------------------------- explanations


def _attributions(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> tuple[DataFrame, LogisticModel]:
    model = _model(spark, data_dir)
    scored = score_current(_store(spark, data_dir), model).filter(F.col("probability").isNotNull())
    attr = explain.attributions(scored, model, store_ops.store_model_input, keep=keep)
    return attr, model


def linear_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact additive attribution of each scored employee's log-odds to every model feature."""
    attr, _ = _attributions(spark, data_dir)
    return explain.linear_shap(attr)


def turnover_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model inputs that drive predicted turnover most, in the company and in each department."""
    attr, model = _attributions(spark, data_dir, keep=("departement",))
    return monitoring.turnover_factors(attr, model)


def attribution_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report table of attributions with each employee's predicted label."""
    attr, _ = _attributions(spark, data_dir, keep=("prediction",))
    return attr.select(F.col("id_employee").alias("Employee_ID"), F.inline("phis"), F.col("prediction").alias("Prediction")).select(
        "Employee_ID", F.col("feature").alias("Feature"), F.col("phi").alias("Coefficient"), "Prediction"
    )


def top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three features pushing each employee's risk most, with a readable name and direction."""
    attr, model = _attributions(spark, data_dir)
    return explain.top_drivers(attr, model)


def top_feature_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten strongest features and their attributions as two '; '-joined lists."""
    attr, _ = _attributions(spark, data_dir)
    return explain.top_feature_lists(attr)


def waterfall_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten steps from the base value to each employee's log-odds."""
    attr, _ = _attributions(spark, data_dir)
    return explain.waterfall_steps(attr)


# ---------------------------------------------------------------- dashboard report and metrics


def _report_rows(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> tuple[DataFrame, LogisticModel]:
    model = _model(spark, data_dir)
    rows = prepared(spark, data_dir)
    scored = add_scores(rows, model, threshold=threshold, band="symmetric")
    return scored, model


def _summary(scored: DataFrame) -> DataFrame:
    return scored.select(
        F.col("id_employee").alias("Employee_ID"),
        F.col("risk_category").alias("Risk_Attrition"),
        F.col("probability").alias("Attrition_Risk_Percentage"),
        F.col("prediction").alias("Prediction"),
        F.coalesce(F.col(schemas.LABEL), F.lit(0)).cast("int").alias("Label"),
    )


def dashboard_scoring_report(spark: SparkSession, data_dir: str, threshold: float = 0.5,
                             fmt: str = "parquet") -> DataFrame:
    """Merge the uploads, score and band them, and write Summary, Features and Metrics tables.

    ``fmt`` is the format of the written tables ('parquet' or 'csv' with a header).
    """
    scored, model = _report_rows(spark, data_dir, threshold)
    scored = scored.persist()
    out = work_dir(spark, "dashboard_report", fresh=True)
    summary = _summary(scored)

    def write(df: DataFrame, name: str) -> None:
        df.write.format(fmt).option("header", True).save(f"{out}/{name}")

    write(summary, "summary")
    valid = scored.filter(F.col("probability").isNotNull())
    attr = explain.attributions(valid, model, F.col, keep=("prediction",))
    features = attr.select(
        F.col("id_employee").alias("Employee_ID"), F.inline("phis"), F.col("prediction").alias("Prediction")
    ).select("Employee_ID", F.col("feature").alias("Feature"), F.col("phi").alias("Coefficient"), "Prediction")
    write(features, "features")
    write(metrics.prediction_summary(summary), "metrics")
    scored.unpersist()
    return spark.read.format(fmt).schema(summary.schema).option("header", True).load(f"{out}/summary")


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, _ = _report_rows(spark, data_dir)
    return metrics.labelled(_summary(scored), "Attrition_Risk_Percentage", "Label")


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Confusion cells of the report's labelled, scored rows at a threshold."""
    return metrics.confusion_matrix(_labelled(spark, data_dir), threshold)


def confusion_normalized(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Confusion shares per actual class."""
    return metrics.confusion_normalized(_labelled(spark, data_dir), threshold)


def classification_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Accuracy, precision, recall, F1 and flagged count at a threshold."""
    return metrics.classification_metrics(_labelled(spark, data_dir), threshold)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells and metrics at every threshold from 0 to 1 in steps of 0.01."""
    return metrics.threshold_sweep(_labelled(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision of the report's probability ranking."""
    return metrics.average_precision(_labelled(spark, data_dir))


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric/Value rows: employees processed, predicted to leave and to stay."""
    scored, _ = _report_rows(spark, data_dir)
    return metrics.prediction_summary(_summary(scored))


# ---------------------------------------------------------------- store maintenance


def _store_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared(spark, data_dir)


def initial_store_load(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Load the merged extracts into an empty store; write nothing if it already holds rows."""
    target = store_path or work_dir(spark, "employee_store", fresh=True)
    empty = not path_exists(spark, target) or spark.read.parquet(target).isEmpty()
    rows = store_ops.initial_load(_store_candidates(spark, data_dir), empty, _now())
    if not empty:
        return rows
    rows.write.mode("append").parquet(target)
    return spark.read.parquet(target)


def insert_missing_employees(spark: SparkSession, data_dir: str, reset: bool = False) -> DataFrame:
    """The employee store with those not stored yet added; stored rows stay as they are."""
    new = store_ops.new_employees(_store_candidates(spark, data_dir), _now()).withColumn("inserted", F.lit(True))
    stored = _store(spark, data_dir).select(schemas.STORE_COLUMNS).withColumn("inserted", F.lit(False))
    employees = BucketStore(spark, work_dir(spark, "employee_store_versions", fresh=True))
    employees.create(stored.limit(0) if reset else stored)
    employees.append(new)
    return employees.read()


def upsert_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employee store with the latest valid request record of each employee applied."""
    staged = serving.stage_validated(_log(spark, data_dir), work_dir(spark, "validated_requests", fresh=True))
    updates = request_features(_clean_raw(staged.filter(F.col("valid")), lead=("batch_id", "position", "received_at")))
    stamp = _now()
    employees = BucketStore(spark, work_dir(spark, "employee_store_versions", fresh=True))
    employees.create(store_ops.latest_rows(_store(spark, data_dir).select(schemas.STORE_COLUMNS)))
    employees.merge(updates, lambda stored: store_ops.upsert(stored, updates, stamp))
    return employees.read()


def score_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request log: rejects, predictions, new store version and audit rows are written."""
    prepare(spark)
    model = _model(spark, data_dir)
    out = work_dir(spark, "request_scoring", fresh=True)
    serving.run_scoring(spark, _log(spark, data_dir), model, _store(spark, data_dir), out)
    return spark.read.parquet(f"{out}/predictions").select(*schemas.PREDICTION_COLUMNS)


def _audited(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Score the request log and append to the audit trail: the new rows, and the whole trail by table."""
    prepare(spark)
    model = _model(spark, data_dir)
    out = work_dir(spark, "audit", fresh=True)
    result = serving.score_log(_log(spark, data_dir), model, f"{out}/validated")
    rows = serving.audit_rows(result.scored, model.version).checkpoint()
    serving.write_audit(rows, out, "batch", _now())
    return rows, {n: serving.read_audit_table(spark, read_table(spark, data_dir, n), f"{out}/{n}") for n in serving.AUDIT_TABLES}


def audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append an input, an output and a trace per scored record; return the new traces."""
    rows, trail = _audited(spark, data_dir)
    new = trail["prediction_traces"].join(rows.select("trace_id"), "trace_id", "left_semi")
    return new.select("trace_id").join(rows, "trace_id").select(
        "trace_id", "input_id", "output_id", "id_employee", "features", "prediction_proba", "risk_category",
        "prediction_label", "log_odds", "model_version", "prediction_source",
    )


def client_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who asked for predictions, over the audit trail with the request log's own predictions added."""
    _, trail = _audited(spark, data_dir)
    return trails.client_usage(trail["prediction_traces"], trail["model_inputs"], trail["model_outputs"])


def employee_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state that the data of employees sent for scoring have been in, and since when."""
    log = _log(spark, data_dir)
    return history.add_requests(spark, work_dir(spark, "employee_history", fresh=True), log)


def _trail(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    inputs, outputs, traces = (read_table(prepare(spark), data_dir, n) for n in serving.AUDIT_TABLES)
    return traces, inputs, outputs


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded predictions against who really left, per model version."""
    return trails.prediction_outcomes(*_trail(spark, data_dir), _extracts(spark, data_dir)[2])


def rising_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose risk band rose with their latest prediction, and what changed since the one before."""
    checkpoint_root(spark)
    return trails.rising_risk(*_trail(spark, data_dir))


def erase_former_employees(spark: SparkSession, data_dir: str, ids: list[int] | None = None) -> DataFrame:
    """Write the store and the audit trail anew without employees who left (or those given), and count what went."""
    traces, inputs, outputs = _trail(spark, data_dir)
    store = _store(spark, data_dir)
    gone = trails.survey_outcomes(_extracts(spark, data_dir)[2]).where("left").select("id_employee") if ids is None else (
        spark.createDataFrame([(i,) for i in sorted(set(ids))], "id_employee long"))
    out = work_dir(spark, "erased", fresh=True)
    before = {"employee_store": store, "model_inputs": inputs, "model_outputs": outputs, "prediction_traces": traces}
    counts = []
    for name, kept in trails.without_employees(gone, store, inputs, outputs, traces).items():
        kept.write.parquet(f"{out}/{name}")
        rows, left = before[name].count(), spark.read.parquet(f"{out}/{name}").count()
        counts.append((name, rows, rows - left, left))
    return spark.createDataFrame(counts, "table_name string, rows_before long, rows_removed long, rows_after long")


def turnover_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which circumstances, alone and in pairs, go with people really leaving."""
    checkpoint_root(spark)
    return segments.turnover_segments(merged(spark, data_dir))


def model_switch_impact(spark: SparkSession, data_dir: str, old: str = "lr-2025.06", new: str = MODEL_VERSION) -> DataFrame:
    """How each current employee's risk changes between two model versions, and which factor causes most of it."""
    current = store_ops.latest_rows(_store(spark, data_dir))
    return explain.model_switch(current, _model(spark, data_dir, old), _model(spark, data_dir, new), store_ops.store_model_input)


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by month, how far scored requests have moved from the model's training data."""
    staged = serving.stage_validated(_log(spark, data_dir), work_dir(spark, "validated_requests", fresh=True))
    records = request_features(_clean_raw(staged.filter(F.col("valid")), lead=("received_at",)))
    month = F.trunc(F.col("received_at").cast("date"), "month")
    return monitoring.input_drift(validation.enforce_schema(records, lead=["received_at"]), _model(spark, data_dir), month)


def audit_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recorded prediction scored again from its stored input and model version."""
    inputs, outputs, traces = (read_table(prepare(spark), data_dir, n) for n in serving.AUDIT_TABLES)
    path = work_dir(spark, "decoded_inputs", fresh=True)
    replay.decoded_inputs(inputs).write.parquet(path)
    return replay.replay(traces, spark.read.parquet(path), outputs, read_table(spark, data_dir, "model_coefficients"))


# ---------------------------------------------------------------- models


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every stored model version as a table, reload it and list its expected inputs."""
    coef = read_table(spark, data_dir, "model_coefficients")
    out = work_dir(spark, "models", fresh=True)
    save_model_table(coef, out)
    back = load_model_table(spark, out)
    key = ["model_version", "feature"]
    cmp = coef.alias("a").join(back.alias("b"), key, "full").select(
        F.coalesce(F.col("a.source_column"), F.col("b.source_column")).alias("source_column"),
        "model_version",
        (
            F.col("a.weight").eqNullSafe(F.col("b.weight"))
            & F.col("a.center").eqNullSafe(F.col("b.center"))
            & F.col("a.scale").eqNullSafe(F.col("b.scale"))
            & F.col("a.category").eqNullSafe(F.col("b.category"))
            & F.col("a.source_column").eqNullSafe(F.col("b.source_column"))
        ).alias("same"),
    )
    same = cmp.groupBy("model_version").agg(F.bool_and("same").alias("weights_equal"))
    return expected_columns(back).join(same, "model_version").select(
        "model_version", "input_column", "role", "n_encoded", "weights_equal"
    )


def jdbc_store_roundtrip(spark: SparkSession, data_dir: str, url: str | None = None) -> DataFrame:
    """Copy the store and the three audit tables to a relational database and read them back."""
    from turnstile.sources.jdbc import roundtrip

    keys = {
        "employee_store": "id_employee",
        "model_inputs": "input_id",
        "model_outputs": "output_id",
        "prediction_traces": "trace_id",
    }
    tables = {name: (read_table(prepare(spark), data_dir, name), key) for name, key in keys.items()}
    return roundtrip(spark, tables, url)


def generate_extracts(spark: SparkSession, data_dir: str, bad_values: bool = False) -> DataFrame:
    """Derive three joinable raw extracts from the customer table, write them, and profile them."""
    from turnstile.sources.generate import generate_extracts as _generate

    frames = _generate(read_table(prepare(spark), data_dir, "customer"), bad_values=bad_values)
    written = persist_extracts(frames, work_dir(spark, "generated_extracts", fresh=True))
    return extract_profile({name: spark.read.parquet(path) for name, path in written.items()})
