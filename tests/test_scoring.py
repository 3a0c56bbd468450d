import math

import pytest
from pyspark.sql import functions as F

from turnstile.functions import scoring as sc


def apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "p double")
    return [r[0] for r in df.select(fn(F.col("p"))).collect()]


def test_buffered_band_edges(spark):
    vals = [0.0, 0.19, 0.44, 0.45, 0.5, 0.54, 0.55, 1.0, 0.8, None]
    assert apply(spark, vals, lambda p: sc.risk_band_buffered(p, 0.5)) == [
        "Low", "Low", "Low", "Medium", "Medium", "Medium", "High", "High", "High", None,
    ]


def test_buffered_band_floor_and_label_disagreement(spark):
    # at a low threshold the 0.20 floor still makes 0.15 Low
    assert apply(spark, [0.15, 0.52], lambda p: sc.risk_band_buffered(p, 0.1)) == ["Low", "High"]
    assert apply(spark, [0.52], lambda p: sc.risk_band_buffered(p, 0.5)) == ["Medium"]
    assert apply(spark, [0.52], lambda p: sc.predict_label(p, 0.5)) == ["Leave"]


def test_symmetric_band(spark):
    assert apply(spark, [0.4, 0.5, 0.6, None], lambda p: sc.risk_band_symmetric(p, 0.5)) == ["Low", "Medium", "High", None]
    # edges in double precision: 0.3 is not <= 0.4 - 0.1 in doubles
    assert apply(spark, [0.3], lambda p: sc.risk_band_symmetric(p, 0.4)) == ["Medium" if 0.3 > 0.4 - 0.1 else "Low"]


def test_fixed_band_on_log_odds(spark):
    lo, hi = math.log(0.3 / 0.7), math.log(0.7 / 0.3)
    assert apply(spark, [lo - 1e-9, lo, hi - 1e-9, hi, None], sc.risk_band_fixed) == ["Low", "Medium", "Medium", "High", None]


def test_label(spark):
    assert apply(spark, [0.8, 0.5, 0.49, None], lambda p: sc.predict_label(p, 0.5)) == ["Leave", "Leave", "Stay", None]


def test_log_odds_clip(spark):
    got = apply(spark, [0.0, 1.0, 0.5, 0.8, None], sc.log_odds)
    assert got[0] == pytest.approx(math.log(1e-10 / (1 - 1e-10)))
    assert got[1] == pytest.approx(math.log((1 - 1e-10) / 1e-10))
    assert got[2] == 0.0 and got[3] == pytest.approx(math.log(4.0)) and got[4] is None


def test_message_and_percent_text(spark):
    df = spark.createDataFrame([(12345, 0.78), (7, 0.0625), (8, None)], "id long, p double")
    msg = df.select(
        sc.prediction_message(F.col("id"), sc.predict_label(F.col("p")), F.col("p"), sc.risk_band_buffered(F.col("p")))
    ).collect()
    assert msg[0][0] == "Employee 12345 is predicted to Leave with 78.00% attrition risk (Risk: High)."
    assert msg[1][0] == "Employee 7 is predicted to Stay with 6.25% attrition risk (Risk: Low)."
    assert msg[2][0] is None
    pct = df.select(sc.risk_percent(F.col("p"))).collect()
    assert [r[0] for r in pct] == ["78.0%", "6.3%", None]


def test_rounded_text(spark):
    vals = [0.12344, -0.05, 0.0, 0.00012, 3.0, -0.00004, 1.23456]
    assert apply(spark, vals, sc.rounded_text) == ["0.1234", "-0.05", "0.0", "0.0001", "3.0", "-0.0", "1.2346"]


def test_nan_input_is_unscorable(spark):
    from turnstile.operators.scoring import add_scores
    from turnstile.sources.models import LogisticModel, NumericTerm

    model = LogisticModel("t", 0.0, [NumericTerm("num__x", "x", 0.0, 1.0, 1.0)], [])
    df = spark.createDataFrame([(1, float("nan")), (2, 2.0)], "id_employee long, x double")
    out = {r["id_employee"]: r for r in add_scores(df, model).collect()}
    assert out[1]["probability"] is None and out[1]["prediction"] is None and out[1]["risk_category"] is None
    assert out[2]["prediction"] == "Leave"
