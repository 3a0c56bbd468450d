import math
import os

import pytest
from pyspark.sql import functions as F

from turnstile.plans import jobs, training
from turnstile.sources.models import LogisticModel, load_model_table, save_model_table
from turnstile.sources.tables import IncompleteExtractsError, read_extracts, read_table


def write_extracts(spark, folder, drop=None, keyless=None, fmt="parquet"):
    tables = {
        "extrait_eval": spark.createDataFrame([("E_1", "3"), ("E_2", "4")], "eval_number string, note_evaluation_actuelle string"),
        "extrait_sirh": spark.createDataFrame([("1", "35")], "id_employee string, age string"),
        "extrait_sondage": spark.createDataFrame([("1", "Oui")], "code_sondage string, a_quitte_l_entreprise string"),
    }
    if keyless:
        tables[keyless] = tables[keyless].drop(tables[keyless].columns[0]).withColumn("other", F.lit("x"))
    for name, df in tables.items():
        if name == drop:
            continue
        if fmt == "csv":
            df.write.option("header", True).csv(os.path.join(folder, f"{name}.csv"))
        else:
            df.write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_incomplete_set_is_refused_naming_the_extract(spark, tmp_path):
    write_extracts(spark, str(tmp_path / "a"), drop="extrait_sirh")
    with pytest.raises(IncompleteExtractsError, match="extrait_sirh"):
        read_extracts(spark, str(tmp_path / "a"))
    write_extracts(spark, str(tmp_path / "b"), keyless="extrait_sondage")
    with pytest.raises(IncompleteExtractsError, match="code_sondage"):
        read_extracts(spark, str(tmp_path / "b"))


def test_csv_extracts_read_as_text(spark, tmp_path):
    write_extracts(spark, str(tmp_path), fmt="csv")
    frames = read_extracts(spark, str(tmp_path), fmt="csv")
    assert dict(frames["extrait_eval"].dtypes)["note_evaluation_actuelle"] == "string"
    assert frames["extrait_eval"].count() == 2


def test_snapshot_hash_ignores_order_and_partitioning(spark, tmp_path):
    df = spark.createDataFrame([(i, float(i) / 3, None if i % 4 else "x", i % 2) for i in range(50)],
                               "id_employee long, v double, t string, a_quitte_l_entreprise int")
    a = training.snapshot(spark, df, "t", str(tmp_path / "a")).first()
    b = training.snapshot(spark, df.repartition(7).orderBy(F.rand(3)), "t", str(tmp_path / "b")).first()
    c = training.snapshot(spark, df.withColumn("v", F.when(F.col("id_employee") == 3, 0.0).otherwise(F.col("v"))), "t",
                          str(tmp_path / "c")).first()
    assert a["content_hash"] == b["content_hash"] != c["content_hash"]
    assert a["row_count"] == 50 and a["feature_count"] == 2 and a["target"] == "a_quitte_l_entreprise"
    # swapping a NULL between columns changes the hash
    d1 = spark.createDataFrame([(1, None, "x")], "id_employee long, a string, b string")
    d2 = spark.createDataFrame([(1, "x", None)], "id_employee long, a string, b string")
    h1 = training.snapshot(spark, d1, "t", str(tmp_path / "d1")).first()["content_hash"]
    h2 = training.snapshot(spark, d2, "t", str(tmp_path / "d2")).first()["content_hash"]
    assert h1 != h2


def test_split_tables_laws(spark, small_dir):
    back = training.split_tables(spark, small_dir)
    table = jobs.training(spark, small_dir)
    cols = table.columns
    assert back.select(cols).exceptAll(table).count() == 0 and table.exceptAll(back.select(cols)).count() == 0
    n = table.count()
    assert back.filter("split = 'test'").count() == math.ceil(n / 4)


def test_model_table_roundtrip(spark, small_dir, tmp_path):
    coef = read_table(spark, small_dir, "model_coefficients")
    save_model_table(coef, str(tmp_path / "m"))
    back = load_model_table(spark, str(tmp_path / "m"))
    assert back.exceptAll(coef.select(back.columns)).count() == 0
    model = LogisticModel.load(back, "lr-2025.11")
    assert len(model.numeric) == 27 and len(model.categorical) == coef.filter(
        "model_version = 'lr-2025.11' AND category IS NOT NULL").count()
    rows = {(r["input_column"]): r for r in jobs.model_roundtrip(spark, small_dir).filter("model_version = 'lr-2025.11'").collect()}
    assert sum(r["n_encoded"] for r in rows.values()) + 1 == coef.filter("model_version = 'lr-2025.11'").count()
    assert all(r["weights_equal"] for r in rows.values())


def test_columns_are_read_by_name_and_damaged_lines_set_aside(spark, tmp_path):
    """Made-up uploads: other column orders, a missing column, and lines with a field too few or too many."""
    from turnstile.sources.tables import load_uploads

    texts = {
        "extrait_eval": 'note_evaluation_actuelle,eval_number,extra\n3,E_1,\n"a ""b"",\nc",E_2,""\n4,E_3\n5,E_4,x,y\n',
        "extrait_sirh": "age,id_employee\n 35\t,1\n",
        "extrait_sondage": "code_sondage\n1\n",
    }
    for name, text in texts.items():
        (tmp_path / f"{name}.csv").write_text(text)
    assert read_extracts(spark, str(tmp_path), "csv")["extrait_eval"].count() == 2
    frames, rejects = load_uploads(spark, str(tmp_path), str(tmp_path / "out"))
    rows = frames["extrait_eval"].select("eval_number", "note_evaluation_actuelle", "extra", "heure_supplementaires").collect()
    assert {tuple(r) for r in rows} == {("E_1", "3", None, None), ("E_2", 'a "b",\nc', "", None)}
    assert [tuple(r) for r in frames["extrait_sirh"].select("id_employee", "age").collect()] == [("1", " 35\t")]
    assert sorted((r.extract, r.damaged_line.strip()) for r in rejects.collect()) == [("extrait_eval", "4,E_3"), ("extrait_eval", "5,E_4,x,y")]
    (tmp_path / "extrait_sirh.csv").write_text("age\n35\n")
    with pytest.raises(IncompleteExtractsError, match="extrait_sirh"):
        load_uploads(spark, str(tmp_path), str(tmp_path / "more"))
    assert not (tmp_path / "more").exists()
