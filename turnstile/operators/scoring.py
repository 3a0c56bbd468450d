"""Scoring employees with a stored logistic model.

Scoring is a projection: the model becomes one expression, so a scored table
is produced in the same stage that reads its input, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions import scoring as sc
from turnstile.operators.store import latest_rows, store_model_input
from turnstile.sources.models import LogisticModel


def _plain(name: str) -> Column:
    return F.col(name)


def add_scores(df: DataFrame, model: LogisticModel, resolve: Callable[[str], Column] = _plain,
               id_col: str = "id_employee", threshold: float = 0.5, band: str = "buffered") -> DataFrame:
    """Add z, probability, prediction, risk_category, log_odds and message.

    A NULL (or NaN) numeric input gives a NULL score and NULL derived columns.
    """
    z = model.linear_predictor(resolve)
    # A NaN input would give a NaN score, which Spark orders above every number
    # (so it would read as Leave); such rows are unscorable like NULL ones.
    df = df.withColumn("z", F.when(~F.isnan(z), z)).withColumn("probability", sc.sigmoid(F.col("z")))
    p = F.col("probability")
    banding = {
        "buffered": lambda: sc.risk_band_buffered(p, threshold),
        "symmetric": lambda: sc.risk_band_symmetric(p, threshold),
        "fixed": lambda: sc.risk_band_fixed(F.col("z")),
    }[band]
    return df.withColumns(
        {
            "prediction": sc.predict_label(p, threshold),
            "risk_category": banding(),
            "log_odds": sc.log_odds(p),
        }
    ).withColumn(
        "message", sc.prediction_message(F.col(id_col), F.col("prediction"), p, F.col("risk_category"))
    )


def current_employees(store: DataFrame) -> DataFrame:
    """The store collapsed to each employee's latest row."""
    return latest_rows(store)


def score_current(store: DataFrame, model: LogisticModel, threshold: float = 0.5, band: str = "buffered") -> DataFrame:
    """Score every current employee of the store."""
    return add_scores(current_employees(store), model, store_model_input, threshold=threshold, band=band)
