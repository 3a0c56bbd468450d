"""Which circumstances go with people leaving, counted from the merged extracts without a model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile import schemas
from turnstile.operators.monitoring import group_name


def tenth_cuts(rows: DataFrame, columns: list[str]) -> dict[str, list[float]]:
    """Per number column the nine values that cut its non-null values into tenths.

    Cut i is the smallest value that at least i tenths of the values don't exceed. Equal
    values are counted first, so what is sorted are different values only.
    """
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in columns)))
    counts = rows.select(values.alias("v")).select("v.*").where("value is not null").groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))
    upto, whole = F.sum("n").over(Window.partitionBy("name").orderBy("value")), F.sum("n").over(Window.partitionBy("name"))
    placed = counts.select("name", "value", upto.alias("upto"), whole.alias("whole"))
    cuts = placed.groupBy("name").agg(F.array(*(F.min(F.when(F.col("upto") * 10 >= F.col("whole") * i, F.col("value"))) for i in range(1, 10))).alias("cuts"))
    return {r["name"]: r["cuts"] for r in cuts.collect()}


def turnover_segments(merged: DataFrame, label: str = schemas.LABEL, id_col: str = "id_employee") -> DataFrame:
    """Employees, leavers, leave rate and lift of each group of employees and of each pair of groups.

    Every column but the label and the id is a factor: texts form groups by their composed,
    lower-case form, numbers by tenths. Missing values form the group 'unknown'. Rows without a label don't count.
    """
    rows = merged.where(F.col(label).isNotNull()).drop(id_col).checkpoint()
    types = {f.name: f.dataType for f in rows.schema.fields if f.name != label}
    cuts = tenth_cuts(rows, [c for c, t in types.items() if not isinstance(t, T.StringType)])

    def group(c: str) -> Column:
        if isinstance(types[c], T.StringType):
            return group_name(c)
        above = sum((F.when(F.col(c) > cut, 1).otherwise(0) for cut in cuts.get(c, [])), F.lit(1))
        return F.when(F.col(c).isNull(), "unknown").otherwise(above.cast("string"))

    names = sorted(types)
    left = (F.col(label) == 1).cast("int").alias("left")
    groups = rows.select(left, *(group(c).alias(f"g{i}") for i, c in enumerate(names)))
    # Rows equal in a pair of groups are counted within each task, before anything is exchanged.
    single = [F.struct(F.lit(i).alias("a"), F.col(f"g{i}").alias("group_a"), F.lit(None).cast("int").alias("b"), F.lit(None).cast("string").alias("group_b"))
              for i in range(len(names))]
    pairs = [F.struct(F.lit(i).alias("a"), F.col(f"g{i}").alias("group_a"), F.lit(j).alias("b"), F.col(f"g{j}").alias("group_b"))
             for i in range(len(names)) for j in range(i + 1, len(names))]
    found = groups.select("left", F.inline(F.array(*single, *pairs))).groupBy("a", "group_a", "b", "group_b").agg(
        F.count(F.lit(1)).alias("employees"), F.sum("left").alias("leavers"))
    everyone, leavers = rows.agg(F.count(F.lit(1)), F.count_if(F.col(label) == 1)).first()
    name = F.array(*map(F.lit, names))
    rate = F.col("leavers") / F.col("employees")
    lift = rate / F.lit(leavers / everyone) if leavers else F.lit(None).cast("double")
    return found.select(F.get(name, F.col("a")).alias("factor_a"), "group_a", F.get(name, F.col("b")).alias("factor_b"), "group_b", "employees", "leavers",
                        rate.alias("leave_rate"), lift.alias("lift"))
