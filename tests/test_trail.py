"""Reports on an audit trail and on leavers, made up for the tests, with results worked out by hand."""

import json

import pytest
from pyspark.sql import functions as F

from turnstile.operators import explain, segments, trail
from turnstile.plans import jobs
from turnstile.sources.models import CategoryTerm, LogisticModel, NumericTerm

TRACE = "trace_id long, input_id long, output_id long, model_version string, created_at int, request_metadata string"
INPUT = "input_id long, id_employee long, features string"
OUTPUT = "output_id long, prediction_label string, prediction_proba double"


def test_last_prediction_of_each_version_meets_the_survey(spark):
    inputs = [(i, e, "{}") for i, e in enumerate((1, 1, 2, 3, 4, 1))]
    outputs = [(0, "Stay", 0.1), (1, "Leave", 0.9), (2, "Leave", 0.7), (3, "Stay", 0.2), (4, "Stay", 0.3), (5, "Stay", 0.4)]
    traces = [(10, 0, 0, "a", 5, None), (11, 1, 1, "a", 5, None), (12, 2, 2, "a", 1, None), (13, 3, 3, "a", 1, None), (14, 4, 4, "a", 1, None),
              (15, 5, 5, None, 9, None), (16, 99, 1, "b", 1, None), (17, 1, 99, "b", 1, None)]
    survey = [("E_1", "Non"), ("1", "oui"), ("2", "Non"), ("2", "Non"), ("3", "?"), ("x", "Oui")]
    found = trail.prediction_outcomes(spark.createDataFrame(traces, TRACE), spark.createDataFrame(inputs, INPUT), spark.createDataFrame(outputs, OUTPUT),
                                      spark.createDataFrame(survey, "code_sondage string, a_quitte_l_entreprise string"))
    rows = {r.model_version: tuple(r)[1:] for r in found.collect()}
    assert rows["a"] == (4, 1, 1, 1, 0, 1, 0.5, 1.0, pytest.approx(0.6), pytest.approx(1 / 3))
    assert rows[None] == (1, 0, 0, 0, 1, 0, 0.0, 0.0, 0.4, 1.0)
    assert set(rows) == {"a", None}


def test_clients_are_taken_as_written(spark):
    metadata = ['{"client": "web"}', '{"client": "web", "x": 1}', '{"client": "Web "}', '{"client": 7}', "[]", "{}", "no json", None, '"web"']
    traces = [(k, 0 if k else 1, 0 if k != 1 else 9, "m", k, m) for k, m in enumerate(metadata)] + [(20, 9, 0, "m", 0, metadata[0])]
    found = trail.client_usage(spark.createDataFrame(traces, TRACE), spark.createDataFrame([(0, 5, ""), (1, 6, "")], INPUT),
                               spark.createDataFrame([(0, "Leave", 0.9)], OUTPUT))
    assert {tuple(r) for r in found.collect()} == {("web", 3, 2, 2), ("Web ", 1, 1, 1), (None, 6, 1, 6)}


def test_rising_bands_name_what_changed(spark):
    old, new = {"age": 30, "poste": "A", "genre": "F"}, {"age": "31", "poste": " A ", "genre": "M"}
    inputs = [(1, 1, json.dumps(old)), (2, 1, json.dumps(json.dumps(new))), (3, 2, "[1]"), (4, 2, json.dumps({"age": 5})), (5, 3, "{}"), (6, 4, "{}"), (7, 4, "{}")]
    outputs = [(k, "Stay", p) for k, p in enumerate((0.1, 0.2, 0.5, 0.5, 0.6, 0.9, 0.9, 0.1))]
    traces = [(1, 1, 1, "a", 1, None), (2, 2, 2, None, 1, None), (9, 1, 5, "a", 0, None), (3, 3, 3, "a", 1, None), (4, 4, 4, "a", 2, None), (5, 5, 5, "a", 1, None),
              (6, 6, 6, "a", 1, None), (7, 7, 7, "a", 2, None), (8, 1, 99, "a", 7, None)]
    tables = (spark.createDataFrame(traces, TRACE), spark.createDataFrame(inputs, INPUT), spark.createDataFrame(outputs, OUTPUT))
    assert {tuple(r[:-1]) + (tuple(r[-1]),) for r in trail.rising_risk(*tables).collect()} == {
        (1, 1, 2, 0.2, 0.5, "Low", "Medium", True, ("age", "genre")), (2, 3, 4, 0.5, 0.6, "Medium", "High", False, ("age",))}
    assert trail.rising_risk(tables[0].limit(0), *tables[1:]).count() == 0


def test_erasing_keeps_what_others_need(spark):
    inputs = spark.createDataFrame([(1, 1, ""), (2, 2, ""), (3, 1, "")], INPUT)
    outputs = spark.createDataFrame([(k, "Stay", 0.5) for k in (1, 2, 3, 4)], OUTPUT)
    # output 2 serves an erased and a kept trace, output 4 none; trace 14 was broken before
    traces = spark.createDataFrame([(11, 1, 1, "m", 0, None), (12, 2, 2, "m", 0, None), (13, 3, 2, "m", 0, None), (14, 9, 3, "m", 0, None)], TRACE)
    store = spark.createDataFrame([(1, "a"), (2, "b"), (1, "c")], "id_employee long, poste string")
    ids = spark.createDataFrame([(1,), (7,)], "id_employee long")
    kept = trail.without_employees(ids, store, inputs, outputs, traces)
    keys = {name: sorted(r[0] for r in rows.collect()) for name, rows in kept.items()}
    assert keys == {"employee_store": [2], "model_inputs": [2], "model_outputs": [2, 3, 4], "prediction_traces": [12, 14]}
    again = trail.without_employees(ids, *kept.values())
    assert {name: sorted(r[0] for r in rows.collect()) for name, rows in again.items()} == keys


def test_segments_by_tenths_and_composed_text(spark):
    rows = [(k, k, "Qualité" if k % 2 else " qualité\t", int(k > 10)) for k in range(1, 21)] + [(21, None, " ", 1), (22, 3, "x", None)]
    found = segments.turnover_segments(spark.createDataFrame(rows, "id_employee long, age long, poste string, a_quitte_l_entreprise int"))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in found.collect()}
    assert got["poste", "qualité", None, None] == (20, 10, 0.5, pytest.approx(0.5 * 21 / 11))
    assert got["age", "unknown", "poste", "unknown"] == (1, 1, 1.0, pytest.approx(21 / 11))
    assert [got["age", str(k), None, None][0] for k in range(1, 11)] == [2] * 10 and len(got) == 10 + 1 + 2 + 10 + 1


def test_segments_without_leavers_have_no_lift(spark):
    rows = spark.createDataFrame([(1, 5, 0)], "id_employee long, age long, a_quitte_l_entreprise int")
    assert [tuple(r) for r in segments.turnover_segments(rows).collect()] == [("age", "1", None, None, 1, 0, 0.0, None)]
    assert segments.turnover_segments(rows.limit(0)).count() == 0


def test_switch_names_the_factor_behind_most_of_the_change(spark):
    old = LogisticModel("a", 0.0, [NumericTerm("num__age", "age", 40.0, 10.0, 1.0)], [CategoryTerm("cat__poste_A", "poste", "A", 1.0), CategoryTerm("cat__poste_B", "poste", "B", 1.0)])
    new = LogisticModel("b", 0.5, [NumericTerm("num__genre", "genre", 0.0, 1.0, -0.5)], [CategoryTerm("cat__poste_A", "poste", "A", -2.0)])
    staff = spark.createDataFrame([(1, 50, 1, "A"), (2, 60, 0, "B"), (3, 40, 1, None), (4, None, 1, "A")], "id_employee long, age long, genre long, poste string")
    got = {r.id_employee: (r.old_category, r.new_category, r.main_factor, r.main_shift) for r in explain.model_switch(staff, old, new, F.col).collect()}
    assert got == {1: ("High", "Low", "poste", -3.0), 2: ("High", "High", "age", -2.0), 3: ("Medium", "Medium", "genre", -0.5)}
    back = explain.model_switch(staff, new, old, F.col).where("id_employee = 1").first()
    assert (back.old_category, back.new_category, back.main_factor, back.main_shift) == ("Low", "High", "poste", 3.0)


def test_switch_uses_the_probabilities_of_each_version(spark, small_dir):
    found = jobs.model_switch_impact(spark, small_dir).cache()
    for version, column in (("lr-2025.06", "old_probability"), ("lr-2025.11", "new_probability")):
        both = found.join(jobs.predict_proba(spark, small_dir, version), "id_employee")
        assert both.count() == found.count() > 10
        assert both.where(F.abs(F.col(column) - F.col("probability")) > 1e-12).isEmpty()


def test_usage_adds_up_to_old_and_new_traces(spark, small_dir):
    found = jobs.client_usage_report(spark, small_dir).agg(F.sum("predictions")).first()[0]
    assert found == spark.read.parquet(f"{small_dir}/prediction_traces.parquet").count() + jobs.audit_log(spark, small_dir).count()
