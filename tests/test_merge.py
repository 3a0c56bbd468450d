
from pyspark.sql import functions as F

from turnstile.operators.merge import merge_extracts


def extracts(spark, eval_ids, sirh_ids, survey_ids):
    e = spark.createDataFrame(
        [(f"E_{i}" if i is not None else "abc", "3", "2", "4", "Oui", "11 %") for i in eval_ids],
        "eval_number string, note_evaluation_actuelle string, note_evaluation_precedente string, "
        "satisfaction_employee_environnement string, heure_supplementaires string, augementation_salaire_precedente string",
    )
    s = spark.createDataFrame([(str(i), "35", "F", "Ventes") for i in sirh_ids], "id_employee string, age string, genre string, departement string")
    v = spark.createDataFrame([(str(i), "Oui", "Y") for i in survey_ids], "code_sondage string, a_quitte_l_entreprise string, ayant_enfants string")
    return e, s, v


def test_full_outer_merge_example(spark):
    e, s, v = extracts(spark, [1, 2, 3, 4], [1, 2, 3, 5], [1, 2, 4, 5])
    out = merge_extracts(e, s, v).collect()
    assert sorted(r["id_employee"] for r in out) == [1, 2, 3, 4, 5]
    three = [r for r in out if r["id_employee"] == 3][0]
    assert three["a_quitte_l_entreprise"] is None and three["ayant_enfants"] is None
    one = [r for r in out if r["id_employee"] == 1][0]
    assert one["ayant_enfants"] == 1 and one["genre"] == 0 and one["heures_supplementaires"] == 1
    assert one["augementation_salaire_precedente"] == 11.0


def test_inner_merge_example(spark):
    e, s, v = extracts(spark, [1, 2, 3, 4], [1, 2, 3, 5], [1, 2, 4, 5])
    out = merge_extracts(e, s, v, how="inner").collect()
    assert sorted(r["id_employee"] for r in out) == [1, 2]


def test_null_keys_never_match_and_repeats_pair(spark):
    # two eval rows with junk keys, and a repeated sirh key
    e, s, v = extracts(spark, [None, None, 7], [7, 7], [7])
    s = s.union(spark.createDataFrame([("7", "36", "M", "Ventes")], s.schema))
    out = merge_extracts(e, s, v).collect()
    nulls = [r for r in out if r["id_employee"] is None]
    sevens = [r for r in out if r["id_employee"] == 7]
    # the two junk-key eval rows are identical, so they collapse to one
    assert len(nulls) == 1
    # 7 pairs with both distinct sirh rows; the exact repeat collapses
    assert len(sevens) == 2


def test_empty_and_partial_inputs(spark):
    e = spark.createDataFrame([], "eval_number string")
    s = spark.createDataFrame([], "id_employee string")
    v = spark.createDataFrame([], "other string")
    out = merge_extracts(e, s, v)
    assert out.count() == 0
    assert "a_quitte_l_entreprise" in out.columns


def test_null_safe_option_and_strict_encoding(spark):
    import pytest

    e, s, v = extracts(spark, [None, 1], [1], [1])
    s = s.union(spark.createDataFrame([("abc", "40", "F", "Ventes")], s.schema))
    default = merge_extracts(e, s, v).collect()
    paired = merge_extracts(e, s, v, match_null_keys=True).collect()
    assert len([r for r in default if r["id_employee"] is None]) == 2
    nulls = [r for r in paired if r["id_employee"] is None]
    assert len(nulls) == 1 and nulls[0]["age"] == 40 and nulls[0]["note_evaluation_actuelle"] == 3
    bad = s.union(spark.createDataFrame([("9", "40", "X", "Ventes")], s.schema))
    assert merge_extracts(e, bad, v).filter("id_employee = 9").first()["genre"] is None
    with pytest.raises(Exception, match="unmapped gender"):
        merge_extracts(e, bad, v, strict=True).collect()


def test_hot_ids_are_joined_in_pieces_with_the_same_result(spark):
    """Made-up rows: id 1 holds a tenth of the first part, 2 stands in one part only, 3 is hot in two."""
    from collections import Counter

    from turnstile.operators.merge import _join_all

    def part(name, counts):
        return spark.createDataFrame([(k, f"{name}{k}-{i}") for k, n in counts.items() for i in range(n)], f"id_employee long, {name} string")

    others = {k: 1 for k in range(10, 460)}
    parts = [part("a", {1: 50, 3: 30, **others}), part("b", {1: 2, 2: 40, 3: 25, 11: 2}), part("c", {1: 1, 3: 1, 4: 30, 12: 1})]
    whole = [tuple(r) for r in _join_all(parts, "full").select("id_employee", "a", "b", "c").collect()]
    split = _join_all(parts, "full", hot_rows=10).select("id_employee", "a", "b", "c")
    assert Counter(tuple(r) for r in split.collect()) == Counter(whole) and len(whole) == 100 + 750 + 40 + 30 + 451


def test_no_task_gets_most_rows_of_a_hot_id(spark):
    from turnstile.operators.merge import _split_join

    left = spark.range(4000).selectExpr("1L as id_employee", "id as a")
    right = spark.createDataFrame([(1, "x"), (1, "y")], "id_employee long, b string")
    hot = spark.createDataFrame([(1, 4000, 2)], "id_employee long, l long, r long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        met = _split_join(left, right, hot, most=100)
        tasks = met.where("a is not null").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(r["count"] for r in tasks) == 8000 and max(r["count"] for r in tasks) < 4000
