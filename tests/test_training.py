import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from turnstile.operators.ranking import with_row_index, with_running_sums


@pytest.fixture(scope="module")
def table(spark):
    rows = [(i % 37, float(i % 5), "A" if i % 3 else "B", 1 if i % 7 == 0 else 0) for i in range(203)]
    # repeated rows and a null id
    rows += [rows[0], rows[0], (None, 1.0, "A", 1)]
    return spark.createDataFrame(rows, "id_employee long, x double, c string, a_quitte_l_entreprise int")


def numpy_elastic_net(X, y, C, r, iters=200000, tol=1e-13):
    """Reference solver: proximal gradient on the stated objective."""
    n, d = X.shape
    s = np.where(y == 1, 1.0, -1.0)
    Xa = np.hstack([X, np.ones((n, 1))])
    L = C * np.linalg.norm(Xa, 2) ** 2 / 4 + (1 - r)
    step = 1.0 / L
    theta = np.zeros(d + 1)
    for _ in range(iters):
        m = s * (Xa @ theta)
        g = -C * Xa.T @ (s / (1 + np.exp(m)))
        g[:d] += (1 - r) * theta[:d]
        new = theta - step * g
        new[:d] = np.sign(new[:d]) * np.maximum(np.abs(new[:d]) - step * r, 0.0)
        if np.max(np.abs(new - theta)) < tol:
            theta = new
            break
        theta = new
    return theta[:d], theta[d]


@pytest.fixture(scope="module")
def employees(spark):
    """Made-up employees, 30 of whom left, with incomes whose sums depend on the order of adding."""
    from turnstile import schemas

    numbers = [((F.col("id") * (31 + i)) % (7 + i) / 3.0 + F.rand(i)).alias(c) for i, c in enumerate(schemas.NUMERIC_INPUTS)]
    words = [F.concat(F.lit("w"), F.col("id") % 3).alias(c) for c in schemas.CATEGORICALS]
    rows = spark.range(0, 120, numPartitions=1).select(
        F.col("id").alias("id_employee"), *numbers, *words, (F.col("id") % 4 == 0).cast("int").alias(schemas.LABEL))
    return rows.checkpoint()


def test_search_reports_and_refits_the_best(spark, employees, monkeypatch):
    from turnstile.plans import training as plans

    monkeypatch.setattr(plans, "training", lambda spark, folder: employees)
    found = plans.random_search(spark, "", n_iter=2, folds=2).collect()
    best = [r for r in found if r["best"]]
    assert len(found) == 2 and len(best) == 1
    assert best[0]["mean_recall"] == max(r["mean_recall"] for r in found)
    assert all(0 <= r["mean_train_recall"] <= 1 for r in found)
    weights = spark.read.parquet(best[0]["model_path"])
    assert weights.where("feature = 'intercept'").count() == 1
    assert [r["model_path"] for r in found if not r["best"]] == [None]


def test_holdout_cells_cover_the_test_split(spark, employees, monkeypatch):
    from turnstile.plans import training as plans

    monkeypatch.setattr(plans, "training", lambda spark, folder: employees)
    for r in plans.holdout_evaluation(spark, "").collect():
        assert r["tn"] + r["fp"] + r["fn"] + r["tp"] == 30
        assert r["flagged"] == r["fp"] + r["tp"]


def test_the_manifest_of_a_run_names_its_data_parameters_and_model(spark, small_dir):
    from turnstile.plans import training as plans
    from turnstile.sources.models import load_model_table

    row = plans.training_run_manifest(spark, small_dir, n_iter=2, folds=2).first()
    out = row.model_artifact.removesuffix("/model")
    train = spark.read.parquet(f"{out}/splits/split=train")
    whole = plans.training(spark, small_dir).count()
    assert row.row_count == train.count() == whole - -(-whole // 4)
    assert row.feature_count == len(train.columns) - 2 and row.target == "a_quitte_l_entreprise"
    search = spark.read.parquet(f"{out}/search").collect()
    best = max(search, key=lambda r: r.mean_recall)
    assert len(search) == 2 and [r.candidate for r in search if r.best and r.mean_recall == best.mean_recall]
    winner = next(r for r in search if r.best)
    assert row.best_params == {"C": repr(winner.C), "l1_ratio": repr(winner.l1_ratio), "class_weight": winner.class_weight, "k_neighbors": str(winner.k)}
    model = load_model_table(spark, row.model_artifact).collect()
    assert row.model_rows == len(model) and sum(r.feature == "intercept" for r in model) == 1
    assert sum(r.category is None for r in model) == 28


def test_few_rows_are_numbered_in_few_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        numbered = with_row_index(spark.range(1000).selectExpr("id * 7 % 1000 as v"), ["v"])
        assert numbered.rdd.getNumPartitions() < 50
        assert numbered.where("v = row_index").count() == 1000
        summed = with_running_sums(spark.range(1000).selectExpr("id * 7 % 1000 as v"), ["v"], ["v"])
        assert summed.rdd.getNumPartitions() < 50
        assert summed.where("v_cum = v * (v + 1) / 2").count() == 1000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
