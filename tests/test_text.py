import pytest
from pyspark.sql import functions as F

from turnstile.functions import text as tx


def one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_percent_points_and_fraction(spark):
    vals = ["10%", "5,5%", "0%", "invalid", "11 %", "11", " 11,5%\t", "%", "NA", "12 pts", None, "nan"]
    assert one(spark, vals, lambda c: tx.parse_percent(c, "points")) == [
        10.0, 5.5, 0.0, None, 11.0, 11.0, 11.5, None, None, None, None, None,
    ]
    frac = one(spark, ["10%", "5,5%", "0%", "invalid"], lambda c: tx.parse_percent(c, "fraction"))
    assert frac[0] == pytest.approx(0.10) and frac[1] == pytest.approx(0.055) and frac[2] == 0.0 and frac[3] is None


def test_encode_overtime(spark):
    vals = ["Oui", "Non", "true", "false", " YES ", "\tno", "N/A", "?", "", None, "oui non"]
    assert one(spark, vals, tx.encode_overtime) == [1, 0, 1, 0, 1, 0, None, None, None, None, None]


def test_encode_gender(spark):
    vals = ["M", "F", "m", "f", "Homme", "Femme", " male", "FEMALE\t", "X", "n/a", "", None]
    assert one(spark, vals, tx.encode_gender) == [1, 0, 1, 0, 1, 0, 1, 0, None, None, None, None]


def test_encode_children(spark):
    vals = ["Y", "n", "Oui", "NON", "1", "0", " y ", "maybe", "", None, "2"]
    assert one(spark, vals, tx.encode_children) == [1, 0, 1, 0, 1, 0, 1, None, None, None, None]


def test_encode_travel(spark):
    vals = ["Rarement", "frequently", "Très fréquemment", "tres frequemment", "oui", "NON", "2", " 1 ",
            "Occasionnel", "Frequent", "Aucun", "", None, "Very Frequently"]
    assert one(spark, vals, tx.encode_travel) == [0, 1, 2, 2, 1, 0, 2, 1, 0, 0, 0, 0, 0, 2]


def test_derive_key(spark):
    vals = ["E_12", "E_E_12", "E_12.0", "00012", " 12", "e_12", "EMP-12", "E_12x", "abc", "E_12.5", "", None, "E_12345", "E_abc"]
    assert one(spark, vals, tx.derive_key) == [12, 12, 12, 12, 12, None, None, None, None, None, None, None, 12345, None]


def test_encode_target(spark):
    vals = ["Oui", "oui", "OUI", "Non", "non", "NON", " Oui ", "1", "0", "oUi", "?", "inconnu", "", None]
    assert one(spark, vals, tx.encode_target) == [1, 1, 1, 0, 0, 0, 1, 1, 0, 0, 0, 0, 0, 0]


def test_parse_long_truncates_and_rejects_junk(spark):
    vals = [" 3 ", "3.0", "3.9", "-2.7", "NA", "nan", "NaN", "", "1d", "Infinity", "4 478", "\t7\t"]
    assert one(spark, vals, tx.parse_long) == [3, 3, 3, -2, None, None, None, None, None, None, None, 7]


def test_clean_text_keeps_case_and_unicode(spark):
    nfd = "Marié(e)"
    vals = ["  Ventes ", "NA", "", "\tR&D", nfd, None]
    assert one(spark, vals, tx.clean_text) == ["Ventes", None, None, "R&D", nfd, None]


def test_long_keys_keep_every_digit(spark):
    from turnstile.functions.text import derive_key

    rows = spark.createDataFrame([("E_9007199254740993",), (" 12 ",), ("12.0",), ("99999999999999999999",)], "k string")
    assert [r[0] for r in rows.select(derive_key("k")).collect()] == [9007199254740993, 12, 12, None]
