"""Histories of employees made up for the tests, and of a request log taken in by portions."""

from pyspark.sql import functions as F

from turnstile.operators.versions import employee_versions
from turnstile.plans.history import add_requests
from turnstile.session import prepare, work_dir
from turnstile.sources.tables import read_table


def test_a_return_to_earlier_values_is_a_new_version(spark):
    rows = [(1, 10, 1, 0, 30, "A"), (1, 11, 1, 0, 30, "A"), (1, 12, 1, 0, 31, None), (1, 12, 1, 1, 31, None), (1, 13, 1, 0, 30, "A"),
            (2, 5, 1, 0, None, "a"), (2, 5, 2, 0, None, "A"), (None, 1, 1, 0, 1, "x"), (None, 2, 1, 0, 1, "x")]
    records = spark.createDataFrame(rows, "id_employee long, received_at int, batch_id long, position int, age long, poste string")
    found = {tuple(r)[:5] + (tuple(r.changed), r.age, r.poste) for r in employee_versions(records.repartition(3)).collect()}
    assert found == {
        (1, 1, 10, 12, 2, (), 30, "A"), (1, 2, 12, 13, 2, ("age", "poste"), 31, None), (1, 3, 13, None, 1, ("age", "poste"), 30, "A"),
        (2, 1, 5, 5, 1, (), None, "a"), (2, 2, 5, None, 1, ("poste",), None, "A"), (None, 1, 1, None, 2, (), 1, "x")}
    assert employee_versions(records.limit(0)).count() == 0


def test_portions_in_any_order_give_the_same_history(spark, small_dir):
    log = read_table(prepare(spark), small_dir, "score_requests")
    later = log.withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 1 HOUR"))  # every batch delivered again
    whole = add_requests(spark, work_dir(spark, "history-test", fresh=True), log)
    root, even = work_dir(spark, "history-test", fresh=True), F.col("batch_id") % 2 == 0
    add_requests(spark, root, later.where(~even).unionByName(log.where(even)))
    parts = add_requests(spark, root, log.where(~even).unionByName(later.where(even)))
    assert whole.count() == parts.count() > whole.select("id_employee").distinct().count() > 10
    assert whole.exceptAll(parts).isEmpty()
