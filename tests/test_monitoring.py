"""Drift, factors and replayed predictions on a few employees made up for the tests, with results worked out by hand."""

import json
import math

import pytest
from pyspark.sql import functions as F

from turnstile.operators import explain
from turnstile.operators.monitoring import input_drift, turnover_factors
from turnstile.operators.replay import decoded_inputs, replay
from turnstile.plans import jobs
from turnstile.sources.models import CategoryTerm, COEFFICIENT_SCHEMA, LogisticModel, NumericTerm
from turnstile.sources.tables import read_table

MODEL = LogisticModel("m", 0.5, [NumericTerm("num__age", "age", 40.0, 10.0, 2.0)],
                      [CategoryTerm("cat__poste_A", "poste", "A", 1.0), CategoryTerm("cat__poste_B", "poste", "B", -1.0)])


def test_drift_by_month(spark):
    rows = [("2025-01", 50.0, " A "), ("2025-01", 60.0, "a"), ("2025-01", None, None), ("2025-02", None, None)]
    records = spark.createDataFrame(rows, "month string, age double, poste string")
    found = {(r.month, r.input_column): (r.records, r.shift, r.unseen_share) for r in input_drift(records, MODEL, F.col("month")).collect()}
    assert found == {("2025-01", "age"): (2, 1.5, None), ("2025-01", "poste"): (2, None, 0.5),
                     ("2025-02", "age"): (0, None, None), ("2025-02", "poste"): (0, None, None)}


def test_factors_of_company_and_departments(spark):
    # mean age 40, A and B on half of the rows each: phi(age) = 2 * (age - 40) / 10, phi(poste) = +-0.5 twice
    composed, decomposed = "Qualité", " qualité\t"
    rows = [(1, 30, "A", composed), (2, 50, "B", decomposed), (3, 40, "A", None), (4, 40, "B", " ")]
    staff = spark.createDataFrame(rows, "id_employee long, age long, poste string, departement string")
    found = turnover_factors(explain.attributions(staff, MODEL, F.col, keep=("departement",)), MODEL)
    got = {(r.level, r.department, r.factor): (r.employees, r.strength, r.push, r["rank"]) for r in found.collect()}
    assert got == {
        ("company", None, "age"): (4, 1.0, None, 1), ("company", None, "poste"): (4, 1.0, None, 2),
        ("department", "qualité", "age"): (2, 2.0, 0.0, 1), ("department", "qualité", "poste"): (2, 1.0, 0.0, 2),
        ("department", "unknown", "age"): (2, 0.0, 0.0, 2), ("department", "unknown", "poste"): (2, 1.0, 0.0, 1)}


def test_each_trace_is_replayed_with_its_own_model(spark):
    coefficients = spark.createDataFrame(
        [("m1", "intercept", None, None, None, None, 0.5), ("m1", "num__age", None, None, 40.0, 10.0, 2.0), ("m1", "cat__poste_A", "poste", "A", None, None, 1.0),
         ("m2", "intercept", None, None, None, None, 0.0), ("m2", "num__age", "age", None, None, None, 0.1)], COEFFICIENT_SCHEMA)
    record = {"age": 50, "poste": " A "}
    inputs = spark.createDataFrame([(1, json.dumps(record)), (2, json.dumps(json.dumps(record))), (3, "[1]"), (4, json.dumps({"poste": "A"}))], "input_id long, features string")

    def p(z):
        return 1 / (1 + math.exp(-z))

    outputs = spark.createDataFrame([(1, p(3.5), "High"), (2, p(5.0), "Low"), (3, 0.5, "Medium")], "output_id long, prediction_proba double, risk_category string")
    traces = [(10, 1, 1, "m1"), (11, 2, 2, "m2"), (12, 1, 2, "m1"), (13, 1, 1, None), (14, 1, 1, "m9"), (15, 3, 3, "m1"), (16, 4, 3, "m1"), (17, 9, 1, "m1"), (18, 1, 9, "m1")]
    found = replay(spark.createDataFrame(traces, "trace_id long, input_id long, output_id long, model_version string"), decoded_inputs(inputs), outputs, coefficients)
    got = {r.trace_id: r for r in found.collect()}
    assert {k: r.status for k, r in got.items()} == {
        10: "reproduced", 11: "reproduced", 12: "different", 13: "unknown model", 14: "unknown model", 15: "not scorable", 16: "not scorable",
        17: "broken link", 18: "broken link"}
    assert got[11].replayed_probability == pytest.approx(p(5.0)) and got[12].replayed_probability == pytest.approx(p(3.5))
    assert {k for k, r in got.items() if r.replayed_probability is None} == {13, 14, 15, 16, 17, 18}
    assert got[10].band_agrees and not got[11].band_agrees and got[18].band_agrees is None and got[18].recorded_probability is None


def test_replay_equals_scoring_with_the_compiled_model(spark, small_dir):
    found = jobs.audit_replay(spark, small_dir).cache()
    assert found.count() == read_table(spark, small_dir, "prediction_traces").count()
    rows = decoded_inputs(read_table(spark, small_dir, "model_inputs")).join(read_table(spark, small_dir, "prediction_traces").drop("created_at"), "input_id")
    for version in ("lr-2025.06", "lr-2025.11"):
        z = LogisticModel.load(read_table(spark, small_dir, "model_coefficients"), version).linear_predictor(F.col)
        both = rows.where(F.col("model_version") == version).select("trace_id", (1 / (1 + F.exp(-z))).alias("p")).join(found, "trace_id")
        assert both.where("replayed_probability is not null").count() > 10
        assert both.where("abs(p - replayed_probability) > 1e-9").isEmpty()
