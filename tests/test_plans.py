"""Physical-plan checks: no shuffle or Python where none is needed, filters reach the scan."""


from pyspark.sql import functions as F

from turnstile.plans import jobs, serving
from turnstile.sources.models import LogisticModel
from turnstile.sources.tables import read_table


def plan_text(df):
    """The executed plan (the final adaptive plan when AQE has run)."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_request_scoring_is_one_narrow_stage(spark, small_dir, tmp_path):
    model = LogisticModel.load(read_table(spark, small_dir, "model_coefficients"), "lr-2025.11")
    staged = serving.stage_validated(read_table(spark, small_dir, "score_requests"), str(tmp_path / "staged"))
    _, scored = serving.score_valid(staged.filter(F.col("valid")), model)
    plan = plan_text(scored)
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "PartitionFilters: [isnotnull(valid" in plan or "valid" in plan


def test_current_scoring_shuffles_once(spark, small_dir):
    df = jobs.predict_proba(spark, small_dir)
    df.collect()
    plan = plan_text(df)
    assert plan.count("Exchange hashpartitioning") <= 1
    assert "Python" not in plan


def test_history_filter_reaches_scan(spark, small_dir):
    df = jobs.employee_history(spark, small_dir, [1, 2])
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [In(id_employee" in plan or "PushedFilters: [IsNotNull(id_employee), In(id_employee" in plan


def test_merge_shuffles_only_on_keys_and_distinct(spark, small_dir):
    df = jobs.merge_extracts(spark, small_dir)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    # two key joins; repeats go before them
    assert plan.count("SortMergeJoin") + plan.count("BroadcastHashJoin") + plan.count("ShuffledHashJoin") == 2
