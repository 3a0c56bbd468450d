"""Reports and erasure over the audit trail: traces, each linking a recorded input and output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions import scoring as sc
from turnstile.functions import text as tx
from turnstile.operators.replay import recorded_fields
from turnstile.operators.serving import CLEAN_COLUMNS, clean_raw_input


def survey_outcomes(survey: DataFrame) -> DataFrame:
    """One row per employee with survey rows; ``left`` if any of them says so."""
    rows = survey.select(tx.derive_key("code_sondage").alias("id_employee"), (tx.encode_target("a_quitte_l_entreprise") == 1).alias("left"))
    return rows.where("id_employee is not null").groupBy("id_employee").agg(F.max("left").alias("left"))


def prediction_outcomes(traces: DataFrame, inputs: DataFrame, outputs: DataFrame, survey: DataFrame) -> DataFrame:
    """How the last prediction for each employee compares with what happened, per model version.

    Traces without a version count as a version of their own; those with a missing input or
    output don't count. Employees without survey rows are unknown and enter no metric.
    """
    linked = traces.join(inputs.select("input_id", "id_employee"), "input_id").join(
        outputs.select("output_id", "prediction_label", "prediction_proba"), "output_id")
    last = linked.groupBy("model_version", "id_employee").agg(
        F.max(F.struct("created_at", "trace_id", "prediction_label", "prediction_proba")).alias("last"))
    rows = last.join(survey_outcomes(survey), "id_employee", "left")
    leave, left = F.col("last.prediction_label").eqNullSafe("Leave"), F.col("left")
    counts = rows.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("employees"), F.count_if(left.isNull()).alias("unknown"),
        F.count_if(~leave & ~left).alias("tn"), F.count_if(leave & ~left).alias("fp"),
        F.count_if(~leave & left).alias("fn"), F.count_if(leave & left).alias("tp"),
        F.avg(F.when(left.isNotNull(), F.col("last.prediction_proba"))).alias("mean_probability"),
        F.avg(left.cast("double")).alias("leave_rate"))

    def share(of: str) -> Column:
        return F.when(F.col("tp") + F.col(of) > 0, F.col("tp") / (F.col("tp") + F.col(of))).otherwise(0.0)

    return counts.select("model_version", "employees", "unknown", "tn", "fp", "fn", "tp", share("fp").alias("precision"),
                         share("fn").alias("recall"), "mean_probability", "leave_rate")


def client_usage(traces: DataFrame, inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Per client named in the traces' metadata: predictions, different employees, and predicted leavers.

    Traces that name no client, or hold something other than text in its place, form one row.
    """
    client = F.expr("try_variant_get(try_parse_json(request_metadata), '$.client', 'variant')")
    named = F.when(F.schema_of_variant(client) == "STRING", F.variant_get(client, "$", "string"))
    rows = traces.select("input_id", "output_id", named.alias("client")).join(
        inputs.select("input_id", "id_employee"), "input_id", "left").join(
        outputs.select("output_id", "prediction_label"), "output_id", "left")
    # By employee first: an employee with very many predictions is summed up before rows are exchanged.
    each = rows.groupBy("client", "id_employee").agg(
        F.count(F.lit(1)).alias("predictions"), F.count_if(F.col("prediction_label") == "Leave").alias("leavers"))
    return each.groupBy("client").agg(F.sum("predictions").alias("predictions"), F.count("id_employee").alias("employees"),
                                      F.sum("leavers").alias("leavers"))


def _level(band: str) -> Column:
    return F.when(F.col(band) == "High", 3).when(F.col(band) == "Medium", 2).when(F.col(band) == "Low", 1)


def rising_risk(traces: DataFrame, inputs: DataFrame, outputs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Employees whose last prediction has a higher risk band than the one before, and what changed in between.

    Bands are worked out anew from the recorded probabilities, as stored ones follow different
    rules. ``changed_fields`` compares the cleaned inputs; one that is no JSON object has no fields.
    """
    linked = traces.join(inputs.select("input_id", "id_employee"), "input_id").join(
        outputs.select("output_id", F.col("prediction_proba").alias("probability")), "output_id")
    # Spark keeps two rows per employee and task before it exchanges them.
    newest = Window.partitionBy("id_employee").orderBy(F.desc("created_at"), F.desc("trace_id"))
    two = linked.withColumn("age", F.row_number().over(newest)).where("age <= 2")
    two = two.withColumn("risk_category", sc.risk_band_buffered(F.col("probability"), threshold))
    values = F.struct("trace_id", "input_id", "probability", "risk_category", "model_version")
    pairs = two.groupBy("id_employee").agg(F.max(F.when(F.col("age") == 1, values)).alias("now"), F.max(F.when(F.col("age") == 2, values)).alias("before"))
    rising = pairs.where(_level("now.risk_category") > _level("before.risk_category")).checkpoint()

    sides = rising.select(F.col("id_employee").alias("employee"), F.explode(F.array(
        F.struct(F.lit(True).alias("is_now"), F.col("now.input_id")), F.struct(F.lit(False).alias("is_now"), F.col("before.input_id")))).alias("side"))
    records = recorded_fields(sides.select("employee", "side.*").join(inputs.select("input_id", "features"), "input_id"))
    fields = [c for c in CLEAN_COLUMNS if c != "id_employee"]
    cleaned = clean_raw_input(records, lead=("employee", "is_now")).select("employee", "is_now", F.struct(*fields).alias("fields"))
    both = cleaned.groupBy("employee").agg(F.first(F.when(F.col("is_now"), F.col("fields")), True).alias("new"),
                                           F.first(F.when(~F.col("is_now"), F.col("fields")), True).alias("old"))
    changed = F.array_compact(F.array(*(F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in sorted(fields))))
    return rising.join(both.select(F.col("employee").alias("id_employee"), changed.alias("changed_fields")), "id_employee").select(
        "id_employee", F.col("before.trace_id").alias("previous_trace_id"), "now.trace_id",
        F.col("before.probability").alias("previous_probability"), "now.probability",
        F.col("before.risk_category").alias("previous_category"), "now.risk_category",
        (~F.col("now.model_version").eqNullSafe(F.col("before.model_version"))).alias("model_changed"), "changed_fields")


def without_employees(ids: DataFrame, store: DataFrame, inputs: DataFrame, outputs: DataFrame, traces: DataFrame) -> dict[str, DataFrame]:
    """The four tables without the personal data of the employees in ``ids`` (one column, ``id_employee``).

    Their stored rows and inputs go, with the traces of those inputs and the outputs that
    only such traces point to. Everything else stays, broken links included.
    """
    gone_inputs = inputs.join(ids, "id_employee", "left_semi").select("input_id")
    gone_traces = traces.join(gone_inputs, "input_id", "left_semi")
    kept_traces = traces.join(gone_inputs, "input_id", "left_anti")
    gone_outputs = gone_traces.select("output_id").distinct().join(kept_traces, "output_id", "left_anti")
    return {"employee_store": store.join(ids, "id_employee", "left_anti").select(store.columns),
            "model_inputs": inputs.join(ids, "id_employee", "left_anti").select(inputs.columns),
            "model_outputs": outputs.join(gone_outputs, "output_id", "left_anti").select(outputs.columns),
            "prediction_traces": kept_traces.select(traces.columns)}
