import datetime as dt
import json

from pyspark.sql import functions as F

from turnstile import schemas
from turnstile.operators import store as store_ops


def store_rows(spark, rows):
    """rows: (id, age, departement, stamp) -> full store layout."""
    base = spark.createDataFrame(rows, "id_employee long, age long, departement string, date_ingestion timestamp")
    cols = [
        F.col(f.name) if f.name in base.columns else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schemas.STORE_SCHEMA.fields
    ]
    return base.select(cols)


T0 = dt.datetime(2025, 1, 1)
T1 = dt.datetime(2025, 2, 1)


def test_latest_rows(spark):
    s = store_rows(spark, [(1, 30, "A", T0), (1, 31, "B", T1), (2, 40, None, T0)])
    got = {r["id_employee"]: (r["age"], r["departement"]) for r in store_ops.latest_rows(s).collect()}
    assert got == {1: (31, "B"), 2: (40, None)}


def test_upsert_last_record_wins_and_keeps_other_columns(spark):
    s = store_rows(spark, [(1, 30, "A", T0), (2, 40, "B", T0)])
    s = s.withColumn("ayant_enfants", F.lit(1).cast("long"))
    upd = spark.createDataFrame(
        [(1, T0, 5, 0, 50, "X", 2), (1, T1, 5, 1, 51, "Y", 1), (3, T0, 1, 0, 20, "Z", None)],
        "id_employee long, received_at timestamp, batch_id long, position int, age long, departement string, frequence_deplacement long",
    )
    stamp = F.lit(dt.datetime(2025, 6, 1)).cast("timestamp")
    out = {r["id_employee"]: r for r in store_ops.upsert(s, upd, stamp).collect()}
    assert set(out) == {1, 2, 3}
    assert out[1]["age"] == 51 and out[1]["departement"] == "Y" and out[1]["frequence_deplacement"] == "1"
    assert out[1]["ayant_enfants"] == 1  # not carried by records: stored value kept
    assert out[1]["date_ingestion"] == dt.datetime(2025, 6, 1)
    assert out[2]["age"] == 40 and out[2]["date_ingestion"] == T0
    assert out[3]["age"] == 20 and out[3]["ayant_enfants"] is None
    again = {r["id_employee"]: tuple(r) for r in store_ops.upsert(s, upd.union(upd), stamp).collect()}
    assert again == {k: tuple(v) for k, v in out.items()}


def test_new_employees_have_one_row_each(spark):
    cand = spark.createDataFrame([(1, 99), (2, 40), (2, 41), (None, 50)], "id_employee long, age long")
    rows = store_ops.new_employees(cand, F.lit(T1).cast("timestamp")).collect()
    assert sorted((r["id_employee"], r["age"], r["date_ingestion"]) for r in rows) == [(1, 99, T1), (2, 41, T1)]


def test_traces_name_the_client(spark):
    from turnstile.plans.serving import audit_rows

    scored = spark.createDataFrame(
        [(1, 7, "{}", 0.5, "High", "Leave", 0.0, "api", "desk \"2\""), (2, 8, "{}", 0.5, "High", "Leave", 0.0, "api", None)],
        "trace_id long, id_employee long, features string, probability double, risk_category string, prediction string, "
        "log_odds double, source string, client string")
    found = {r["trace_id"]: r["request_metadata"] for r in audit_rows(scored, "m").collect()}
    assert found == {1: '{"client":"desk \\"2\\""}', 2: None}
