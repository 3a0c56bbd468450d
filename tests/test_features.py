import pytest

from turnstile.functions import features as fe
from turnstile.functions.features import add_derived_features


def test_improvement_evaluation(spark):
    df = spark.createDataFrame([(4, 3), (3, 3), (5, 4), (2, 3), (None, 3)], "cur long, prev long")
    got = [r[0] for r in df.select(fe.improvement_evaluation("cur", "prev")).collect()]
    assert got == [1, 0, 1, -1, None]


def test_total_satisfaction_is_a_product(spark):
    df = spark.createDataFrame([(4, 5, 3), (3, 4, 2), (1, None, 2)], "a long, b long, c long")
    assert [r[0] for r in df.select(fe.total_satisfaction("a", "b", "c")).collect()] == [60, 24, None]


def test_work_mobility(spark):
    df = spark.createDataFrame([(2, 5), (1, 3), (0, 0), (3, 0), (None, 4), (6, 4), (-2, 4)], "r long, c long")
    got = [r[0] for r in df.select(fe.work_mobility("r", "c")).collect()]
    assert got == pytest.approx([0.4, 1 / 3, 0.0, 0.0, 0.0, 1.5, -0.5])


def test_absent_inputs_give_zero_or_skip(spark):
    df = spark.createDataFrame([(1,)], "id_employee long")
    zero = add_derived_features(df, "zero").first()
    assert zero["improvement_evaluation"] == 0 and zero["total_satisfaction"] == 0 and zero["work_mobility"] == 0.0
    assert add_derived_features(df, "skip").columns == ["id_employee"]
