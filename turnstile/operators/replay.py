"""Scoring recorded predictions again, each with the model version that made it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile import schemas
from turnstile.functions import scoring as sc
from turnstile.functions.text import strip_ws
from turnstile.operators.serving import clean_raw_input, request_features
from turnstile.operators.validation import enforce_schema
from turnstile.sources.models import source_of
from turnstile.sources.requests import parse_records

#: Probabilities this close count as the same.
TOLERANCE = 1e-6


def model_rows(coefficients: DataFrame) -> DataFrame:
    """One row per model version: its intercept and an array of terms, in a fixed order."""
    term = F.struct("feature", source_of().alias("source"), "category", F.coalesce("center", F.lit(0.0)).alias("center"),
                    F.when(F.col("scale") != 0, F.col("scale")).otherwise(1.0).alias("scale"), "weight")
    return coefficients.where("model_version is not null").groupBy("model_version").agg(
        F.coalesce(F.sum(F.when(F.col("feature") == "intercept", F.col("weight"))), F.lit(0.0)).alias("intercept"),
        F.array_sort(F.collect_list(F.when(F.col("feature") != "intercept", term))).alias("terms"))


def _score(numbers: Column, texts: Column) -> Column:
    """Linear predictor of a row by the terms beside it; null if a numeric input is."""
    def add(z: Column, t: Column) -> Column:
        matched = F.when(F.element_at(texts, t["source"]) == t["category"], t["weight"]).otherwise(0.0)
        return z + F.when(t["category"].isNotNull(), matched).otherwise(t["weight"] * (F.element_at(numbers, t["source"]) - t["center"]) / t["scale"])

    return F.aggregate("terms", F.col("intercept"), add)


def recorded_fields(inputs: DataFrame) -> DataFrame:
    """Recorded inputs with their fields parsed like those of requests; other columns stay.

    Some were encoded twice: JSON text within a JSON string.
    """
    value = F.expr("try_parse_json(features)")
    inner = F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string")).otherwise(F.col("features"))
    return parse_records(inputs.withColumn("record", inner).drop("features"))


def decoded_inputs(inputs: DataFrame) -> DataFrame:
    """Recorded inputs as rows of the serving schema; ``is_record`` tells whether they hold a JSON object."""
    parsed = recorded_fields(inputs.select("input_id", "features"))
    is_object = F.coalesce(F.schema_of_variant(F.expr("try_parse_json(record)")).startswith("OBJECT"), F.lit(False))
    lead = ("input_id", "is_record")
    return enforce_schema(request_features(clean_raw_input(parsed.withColumn("is_record", is_object), lead=lead)), lead=list(lead))


def replay(traces: DataFrame, decoded: DataFrame, outputs: DataFrame, coefficients: DataFrame) -> DataFrame:
    """One row per trace: the recorded and the replayed probability, and whether they agree.

    ``decoded`` comes from :func:`decoded_inputs`, best written down first. Model versions are
    joined as data, so that any number of them can be mixed.
    """
    types = {f.name: f.dataType.simpleString() for f in schemas.SERVING_SCHEMA.fields if f.name != "id_employee"}
    numbers = F.create_map(*(x for c, t in types.items() if t != "string" for x in (F.lit(c), F.col(c).cast("double"))))
    texts = F.create_map(*(x for c, t in types.items() if t == "string" for x in (F.lit(c), strip_ws(F.col(c)))))
    rows = decoded.select("input_id", "is_record", numbers.alias("numbers"), texts.alias("texts"))
    recorded = outputs.select("output_id", "prediction_proba", "risk_category", F.lit(True).alias("has_output"))
    joined = traces.select("trace_id", "input_id", "output_id", "model_version").join(rows, "input_id", "left").join(
        recorded, "output_id", "left").join(model_rows(coefficients), "model_version", "left")
    p, known = F.col("prediction_proba"), F.col("terms").isNotNull()
    linked = F.col("is_record").isNotNull() & F.col("has_output").isNotNull()
    replayed = sc.sigmoid(_score(F.col("numbers"), F.col("texts")))
    scored = joined.withColumn("replayed_probability", F.when(linked & known & F.col("is_record"), replayed))
    status = F.when(~linked, "broken link").when(~known, "unknown model").when(F.col("replayed_probability").isNull(), "not scorable").when(
        F.abs(F.col("replayed_probability") - p) <= TOLERANCE, "reproduced").otherwise("different")
    return scored.select("trace_id", "model_version", p.alias("recorded_probability"), "replayed_probability", status.alias("status"),
                         (F.col("risk_category") == sc.risk_band_buffered(p, 0.5)).alias("band_agrees"))
