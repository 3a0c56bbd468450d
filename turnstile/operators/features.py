"""Model-ready features from merged employee rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile import schemas
from turnstile.functions import text as tx
from turnstile.functions.features import add_derived_features


def prepare_features(df: DataFrame, on_missing: str = "zero") -> DataFrame:
    """Travel text -> 0/1/2 code, then the three derived features.

    Row order, repeats and other columns are unchanged.
    """
    if "frequence_deplacement" in df.columns:
        df = df.withColumn("frequence_deplacement", tx.encode_travel(F.col("frequence_deplacement")))
    return add_derived_features(df, on_missing)


def training_table(merged: DataFrame) -> DataFrame:
    """Prepared rows with the 0/1 label; a missing survey answer counts as 0."""
    out = prepare_features(merged)
    return out.withColumn(schemas.LABEL, F.coalesce(F.col(schemas.LABEL), F.lit(0)).cast("int"))


def fit_rows(training: DataFrame) -> DataFrame:
    """Training rows whose 27 numeric model inputs are all present."""
    cond = None
    for c in schemas.NUMERIC_INPUTS:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return training.filter(cond)
