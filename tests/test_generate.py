from pyspark.sql import functions as F

from turnstile.operators.merge import merge_extracts
from turnstile.sources.generate import generate_extracts, h


def test_hash_check_value(spark):
    assert spark.range(1).select(h(F.lit(7), "42")).first()[0] == 1409445407


def test_generated_extracts_join_with_gaps(spark):
    keyed = spark.range(0, 200).select(
        F.col("id").alias("c_custkey"), F.lit("BUILDING").alias("c_mktsegment"), (F.col("id") * 10.5).alias("c_acctbal")
    )
    fr = generate_extracts(keyed, bad_values=True)
    assert fr["extrait_eval"].count() == 200 - 4 + 5  # 4 gaps (k % 50 == 1), 5 repeats (k % 40 == 0)
    assert fr["extrait_sirh"].filter("id_employee = '2'").count() == 0
    merged = merge_extracts(fr["extrait_eval"], fr["extrait_sirh"], fr["extrait_sondage"])
    assert merged.count() == 200
    assert merged.filter("id_employee = 89").first()["age"] == 100
    assert merged.filter("id_employee = 97").first()["augementation_salaire_precedente"] is None
    assert merged.filter("id_employee = 3").first()["a_quitte_l_entreprise"] is None
