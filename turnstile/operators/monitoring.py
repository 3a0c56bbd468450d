"""How scored data and drivers of turnover look from afar: per month and per department."""

from __future__ import annotations

import sys
from unicodedata import normalize

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.functions.text import strip_ws
from turnstile.sources.models import LogisticModel

# Python workers may not have this package installed: ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def input_drift(records: DataFrame, model: LogisticModel, month: Column) -> DataFrame:
    """How far each model input has moved from the data the model was trained on, by month.

    ``shift`` is the distance of the month's mean from the training mean, in
    training deviations; ``unseen_share`` the share of texts that are none of the model's
    categories. All columns are summed up in one pass; nulls count for neither.
    """
    numeric = {t.source: t for t in model.numeric}
    known = {c: [t.category for t in model.categorical if t.source == c] for c in model.categorical_sources}
    sums = []
    for i, c in enumerate([*numeric, *known]):
        present = F.col(c).isNotNull()
        unseen = F.count_if(present & ~strip_ws(F.col(c)).isin(known[c])) if c in known else F.lit(None).cast("long")
        mean = F.avg(F.col(c).cast("double")) if c in numeric else F.lit(None).cast("double")
        sums += [F.count_if(present).alias(f"n{i}"), mean.alias(f"mean{i}"), unseen.alias(f"unseen{i}")]
    wide = records.groupBy(month.alias("month")).agg(*sums)
    columns = []
    for i, c in enumerate([*numeric, *known]):
        shift = (F.col(f"mean{i}") - numeric[c].center) / numeric[c].scale if c in numeric else F.lit(None).cast("double")
        share = F.when(F.col(f"n{i}") > 0, F.col(f"unseen{i}") / F.col(f"n{i}"))
        columns.append(F.struct(F.lit(c).alias("input_column"), F.col(f"n{i}").alias("records"), shift.alias("shift"), share.cast("double").alias("unseen_share")))
    return wide.select("month", F.inline(F.array(*columns)))


@F.pandas_udf(T.StringType())
def group_name(texts: pd.Series) -> pd.Series:
    """A department or other category as it is shown: trimmed, in lower case and composed characters; blank ones are unknown."""
    return texts.map(lambda x: normalize("NFC", (x or "").strip(" \t").lower()) or "unknown")


def turnover_factors(attributed: DataFrame, model: LogisticModel, department: str = "departement") -> DataFrame:
    """Rank model inputs by how much they drive predicted turnover, in the company and in each department.

    ``attributed`` comes from :func:`turnstile.operators.explain.attributions`, with the column
    ``department`` kept. Contributions are added up by the departments' texts as stored
    first, so that only these few sums have their names put right.
    """
    sources = [t.source for t in [*model.numeric, *model.categorical]]
    factors = list(dict.fromkeys(sources))

    def by_factor(phis: Column) -> Column:
        return F.array(*(sum((phis[i]["phi"] for i, s in enumerate(sources) if s == f), F.lit(0.0)) for f in factors))

    # The transform over one element has the attributions computed once, not once per factor.
    rows = attributed.select(F.col(department).alias("stored"), F.transform(F.array("phis"), by_factor)[0].alias("factor"))
    sums = rows.groupBy("stored").agg(
        F.count(F.lit(1)).alias("employees"), *(F.sum(F.abs(F.col("factor")[i])).alias(f"size{i}") for i in range(len(factors))),
        *(F.sum(F.col("factor")[i]).alias(f"push{i}") for i in range(len(factors))))
    long = sums.select(group_name("stored").alias("department"), "employees", F.inline(F.array(*(
        F.struct(F.lit(f).alias("factor"), F.col(f"size{i}").alias("size"), F.col(f"push{i}").alias("push")) for i, f in enumerate(factors)))))
    found = long.groupingSets([["factor"], ["factor", "department"]], "factor", "department").agg(
        F.grouping("department").alias("whole"), F.sum("employees").alias("employees"), F.sum("size").alias("size"), F.sum("push").alias("push"))
    company = F.col("whole") == 1
    found = found.select(
        F.when(company, "company").otherwise("department").alias("level"), "department", "factor", "employees",
        (F.col("size") / F.col("employees")).alias("strength"), F.when(~company, F.col("push") / F.col("employees")).alias("push"))
    order = Window.partitionBy("level", "department").orderBy(F.desc("strength"), "factor")
    return found.withColumn("rank", F.row_number().over(order))
