"""Every state an employee's data has been in, from the records sent for scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.operators.ranking import with_row_index

ORDER = ["id_employee", "received_at", "batch_id", "position"]


def employee_versions(records: DataFrame) -> DataFrame:
    """One row per run of neighbouring records of an employee that are equal in every value.

    ``records`` has the columns of ``ORDER`` and the values. Records are numbered in order over all
    employees and meet their neighbours by number, so that an employee with very many records is
    no burden for one task. A null id is an employee like any other.
    """
    values = [c for c in records.columns if c not in ORDER]
    rows = with_row_index(records, ORDER, "n").checkpoint()
    before = rows.select((F.col("n") + 1).alias("n"), F.struct("id_employee", *values).alias("before"))
    met = rows.join(before, "n", "left")
    same = F.col("before").isNotNull() & F.col("id_employee").eqNullSafe(F.col("before.id_employee"))
    differing = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in sorted(values))))
    met = met.withColumn("changed", F.when(same, differing).otherwise(F.array().cast("array<string>"))).withColumn("first", ~same).drop("before")
    starts = with_row_index(met.where(F.col("first") | (F.size("changed") > 0)), ["n"], "k").checkpoint()
    after = starts.select((F.col("k") - 1).alias("k"), F.struct("n", "first", "received_at").alias("after"))
    firsts = starts.where("first").select("id_employee", F.col("k").alias("first_k"))
    found = starts.join(after, "k", "left").alias("s").join(firsts.alias("f"), F.col("s.id_employee").eqNullSafe(F.col("f.id_employee")))
    return found.select(
        "s.id_employee", (F.col("k") - F.col("first_k") + 1).cast("int").alias("version"), F.col("s.received_at").alias("valid_from"),
        F.when(~F.col("after.first"), F.col("after.received_at")).alias("valid_to"),
        (F.coalesce("after.n", F.lit(rows.count())) - F.col("n")).alias("records"), "changed", *values)
