"""Scoring expressions: label, risk bands, log-odds and report text.

All thresholds are doubles and every rule returns NULL for a NULL score, so
an employee that cannot be scored is never banded or labelled by accident.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

CLIP = 1e-10
# Fixed log-odds cut-offs equal to probabilities 0.3 and 0.7.
LOW_LOG_ODDS = math.log(0.3 / 0.7)
HIGH_LOG_ODDS = math.log(0.7 / 0.3)


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def predict_label(p: Column, threshold: float = 0.5) -> Column:
    """'Leave' if p >= t, else 'Stay'; NULL for a NULL score."""
    return F.when(p.isNull(), F.lit(None).cast("string")).when(p >= F.lit(float(threshold)), "Leave").otherwise("Stay")


def risk_band_buffered(p: Column, threshold: float = 0.5, buffer: float = 0.05, floor: float = 0.20) -> Column:
    """High from t + buffer; Low below t - buffer or below the floor; else Medium."""
    t = F.lit(float(threshold))
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p >= t + F.lit(float(buffer)), "High")
        .when((p < t - F.lit(float(buffer))) | (p < F.lit(float(floor))), "Low")
        .otherwise("Medium")
    )


def risk_band_symmetric(p: Column, threshold: float = 0.5, width: float = 0.1) -> Column:
    """High from t + width; Low up to t - width; else Medium."""
    t = F.lit(float(threshold))
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p >= t + F.lit(float(width)), "High")
        .when(p <= t - F.lit(float(width)), "Low")
        .otherwise("Medium")
    )


def risk_band_fixed(z: Column, low: float = LOW_LOG_ODDS, high: float = HIGH_LOG_ODDS) -> Column:
    """Bands on log-odds with fixed cut-offs; no threshold involved."""
    return (
        F.when(z.isNull(), F.lit(None).cast("string"))
        .when(z < F.lit(low), "Low")
        .when(z >= F.lit(high), "High")
        .otherwise("Medium")
    )


def log_odds(p: Column, clip: float = CLIP) -> Column:
    """ln(q / (1 - q)) with q = p clipped to [clip, 1 - clip]; NULL for NULL."""
    q = F.least(F.greatest(p, F.lit(clip)), F.lit(1.0 - clip))
    return F.when(p.isNotNull(), F.ln(q / (F.lit(1.0) - q)))


def rounded_text(v: Column, places: int = 4) -> Column:
    """Round half away from zero to ``places`` and print in shortest form.

    The text is built from the scaled integer, so it never switches to
    scientific notation: 0.00012 gives '0.0001', -0.05 gives '-0.05', and at
    least one decimal digit is always written ('3.0').
    """
    scale = 10 ** places
    k = F.floor(F.abs(v) * F.lit(float(scale)) + F.lit(0.5)).cast("long")
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit(""))
    whole = F.floor(k / F.lit(scale)).cast("long").cast("string")
    digits = F.regexp_replace(F.lpad(F.pmod(k, F.lit(scale)).cast("string"), places, "0"), "0+$", "")
    frac = F.when(digits == "", F.lit("0")).otherwise(digits)
    return F.when(v.isNotNull(), F.concat(sign, whole, F.lit("."), frac))


def _percent(p: Column, decimals: int) -> Column:
    """Probability as a percent: floor(10^(2+d) * p + 0.5) / 10^d with d decimals."""
    scale = 10 ** decimals
    k = F.floor(p * F.lit(float(100 * scale)) + F.lit(0.5)).cast("long")
    whole = F.floor(k / F.lit(scale)).cast("long").cast("string")
    frac = F.lpad(F.pmod(k, F.lit(scale)).cast("string"), decimals, "0")
    return F.concat(whole, F.lit("."), frac)


def prediction_message(employee_id: Column, label: Column, p: Column, band: Column) -> Column:
    """'Employee <id> is predicted to <label> with <pct>% attrition risk (Risk: <band>).'"""
    return F.when(
        p.isNotNull(),
        F.concat(
            F.lit("Employee "),
            employee_id.cast("string"),
            F.lit(" is predicted to "),
            label,
            F.lit(" with "),
            _percent(p, 2),
            F.lit("% attrition risk (Risk: "),
            band,
            F.lit(")."),
        ),
    )


def risk_percent(p: Column) -> Column:
    """Display percent with one decimal, e.g. '9.0%'."""
    return F.when(p.isNotNull(), F.concat(_percent(p, 1), F.lit("%")))
