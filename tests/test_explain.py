import pytest
from pyspark.sql import functions as F

from turnstile.operators import explain
from turnstile.operators.scoring import add_scores
from turnstile.sources.models import CategoryTerm, LogisticModel, NumericTerm


@pytest.fixture(scope="module")
def model():
    numeric = [NumericTerm(f"num__x{i}", f"x{i}", 1.0 * i, 2.0, 0.1 * (i + 1) * (-1) ** i) for i in range(12)]
    cats = [CategoryTerm("cat__d_A", "d", "A", 0.3), CategoryTerm("cat__d_B", "d", "B", -0.2)]
    return LogisticModel("t", -0.5, numeric, cats)


@pytest.fixture(scope="module")
def rows(spark, model):
    data = [(i, *[float((i * 7 + j * 3) % 11) for j in range(12)], ["A", " B ", None][i % 3]) for i in range(30)]
    schema = "id_employee long, " + ", ".join(f"x{j} double" for j in range(12)) + ", d string"
    return add_scores(spark.createDataFrame(data, schema), model)


def test_additivity(rows, model):
    attr = explain.attributions(rows, model, F.col)
    long = explain.linear_shap(attr)
    sums = long.groupBy("id_employee").agg(F.sum("phi").alias("s"), F.first("base_value").alias("b"))
    z = {r["id_employee"]: r["z"] for r in rows.select("id_employee", "z").collect()}
    for r in sums.collect():
        assert r["s"] + r["b"] == pytest.approx(z[r["id_employee"]], abs=1e-9)
    assert long.count() == 30 * 14


def test_waterfall_ends_at_log_odds(rows, model):
    attr = explain.attributions(rows, model, F.col)
    steps = explain.waterfall_steps(attr)
    last = {r["id_employee"]: r["cumulative"] for r in steps.filter(F.col("step") == 10).collect()}
    z = {r["id_employee"]: r["z"] for r in rows.select("id_employee", "z").collect()}
    for k, v in last.items():
        assert v == pytest.approx(z[k], abs=1e-9)
    assert steps.groupBy("id_employee").count().filter("count != 10").count() == 0


def test_top_drivers_order_and_names(rows, model):
    attr = explain.attributions(rows, model, F.col)
    top = explain.top_drivers(attr, model).filter(F.col("id_employee") == 4).orderBy("rank").collect()
    mags = [abs(r["phi"]) for r in top]
    assert mags == sorted(mags, reverse=True) and [r["rank"] for r in top] == [1, 2, 3]
    for r in top:
        assert r["direction"] == ("increasing" if r["phi"] > 0 else "decreasing")
    lists = explain.top_feature_lists(attr).filter(F.col("id_employee") == 4).first()
    assert len(lists["top_features"].split("; ")) == 10 and len(lists["top_values"].split("; ")) == 10
    assert lists["top_features"].split("; ")[:3] == [r["feature"] for r in top]


def test_title_case():
    assert explain.title_case("num__age") == "Num  Age"
    assert explain.title_case("cat__departement_R&D") == "Cat  Departement R&D"
    assert explain.title_case("cat__poste_Responsable d'équipe") == "Cat  Poste Responsable D'Équipe"
