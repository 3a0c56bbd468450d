"""Stages of the corpus pipeline on texts made up for the tests."""

import random

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES, drop_benchmark, drop_toxic, keep_known_language, keep_one_copy

SCHEMA = "doc_id long, text string, lang string, score int, lang_pred string, row int, doc string, toxicity int"
ITEM = "Which of the seven small rivers in the old valley never reaches the open sea in summer?"


def table(spark, rows):
    """Rows of id, text and language, with columns named like those that the stages use."""
    return spark.createDataFrame([(i, t, lang, 1, "a", 2, "b", 3) for i, t, lang in rows], SCHEMA)


def ids_and_texts(df):
    assert df.schema.simpleString() == table(df.sparkSession, []).schema.simpleString()
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, 0, int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def documents(seed=1):
    rng = random.Random(seed)
    words = {"aa": ["kato", "miru", "tomika", "ruto", "kami", "mito"], "bb": ["schlung", "einach", "achung", "schlein", "ungein", "einung"]}
    rows = []
    for k in range(200):
        lang = "aa" if k % 2 else "bb"
        text = rng.choices(words[lang], k=40)
        rows.append((k, " ".join(text + ["grobian"] * (k % 5 == 0) + rng.choices(words[lang], k=9)), lang))
    return rows


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    copied, unique, other = "one two three four five six", "a wholly different text about rivers", "seven small boats on a green lake"
    docs = table(spark, [(i, t, None) for i, t in [(2, copied), (1, copied), (1, copied), (None, copied), (2, unique), (None, other), (None, other), (7, None), (8, "")]])
    assert ids_and_texts(keep_one_copy(spark, docs, "")) == sorted([(1, copied), (2, unique), (None, other), (7, None)], key=str)


def test_benchmark_copies_go_whatever_their_id(spark, folder):
    clean = "a harmless text that only shares its number with another one"
    docs = table(spark, [(i, t, None) for i, t in [(None, f"Read this. {ITEM}"), (1, ITEM), (1, clean), (None, clean), (3, None), (4, "")]])
    assert ids_and_texts(drop_benchmark(spark, docs, folder)) == sorted([(1, clean), (None, clean), (3, None), (4, "")], key=str)


def test_toxic_documents_go_only_if_there_is_something_to_learn_from(spark, folder, tmp_path):
    rows = [*documents(), (None, "kato miru grobian tomika", "aa"), (None, None, None), (1005, "", None)]
    left = ids_and_texts(drop_toxic(spark, table(spark, rows), folder))
    assert left == sorted(((i, t) for i, t, _ in rows if "grobian" not in (t or "")), key=str)
    for name, labels in (("empty", []), ("one", [(1, 0, 0), (2, 0, None)])):
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert len(ids_and_texts(drop_toxic(spark, table(spark, rows), f"{tmp_path}/{name}"))) == len(rows)


def test_documents_without_a_language_go_only_if_one_is_known(spark):
    rows = [*documents(), (1, None, None), (None, "½ ² Ⅷ 12", None), (None, "kato miru kato", None)]
    assert len(ids_and_texts(keep_known_language(spark, table(spark, rows), ""))) == len(rows) - 2
    unknown = table(spark, [(i, t, None) for i, t, _ in rows])
    assert len(ids_and_texts(keep_known_language(spark, unknown, ""))) == len(rows)


def test_every_stage_takes_an_empty_table(spark, folder):
    for name, stage in STAGES:
        assert stage(spark, table(spark, []), folder).collect() == [], name


def test_run_from_documents_to_token_ids(spark, folder):
    rows = [*documents(), (500, documents()[1][1], "aa"), (501, ITEM + " " + documents()[3][1], "aa"), (502, "12 + 12", None), (None, documents(2)[1][1], "aa")]
    table(spark, rows).write.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == [*table(spark, []).columns, "token_ids"]
    left = {r.doc_id: len(r.token_ids) for r in found.collect()}
    assert set(left) == {i for i, _, _ in documents() if i % 5} | {None} and min(left.values()) > 20
