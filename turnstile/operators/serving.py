"""Serving rules: request records -> cleaned, conformed, scored rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile import schemas
from turnstile.functions import text as tx
from turnstile.functions.features import add_derived_features
from turnstile.sources.requests import is_string

CLEAN_COLUMNS = [f.name for f in schemas.SERVING_SCHEMA.fields if f.name not in schemas.DERIVED]


def record_id() -> Column:
    """The record's own id when it is a whole number (JSON number or numeric text)."""
    return tx.whole_number(tx.parse_decimal(F.col("id_employee")))


def _number(parsed: DataFrame, name: str) -> Column:
    """A field's number, as parsed with the record if it was."""
    return F.col(name + "__n") if name + "__n" in parsed.columns else tx.parse_decimal(name)


def clean_raw_input(parsed: DataFrame, lead: tuple[str, ...] = ("batch_id", "position")) -> DataFrame:
    """Serving cleaning of parsed records (no validation).

    id: the record's whole-number id, else from ``eval_number``; gender,
    overtime and travel encoded; raise parsed in points; other numbers typed
    (long columns truncate); text trimmed with case and Unicode kept.
    """
    cols: list[Column] = [F.col(c) for c in lead]
    for name in CLEAN_COLUMNS:
        if name == "id_employee":
            c = F.coalesce(record_id(), tx.derive_key(F.col("eval_number")))
        elif name == "genre":
            c = tx.encode_gender(F.col("genre"))
        elif name == "heures_supplementaires":
            c = tx.encode_overtime(F.col("heures_supplementaires"))
        elif name == "frequence_deplacement":
            c = tx.encode_travel(F.col("frequence_deplacement"))
        elif name == "augementation_salaire_precedente":
            c = tx.parse_percent(F.col(name), "points")
        elif name in schemas.CATEGORICALS:
            c = F.when(is_string(name), tx.strip_ws(F.col(name)))
        else:
            c = tx.truncate_to_long(_number(parsed, name))
        cols.append(c.alias(name))
    return parsed.select(cols)


def request_features(cleaned: DataFrame) -> DataFrame:
    """Cleaned records plus the three derived features."""
    return add_derived_features(cleaned, on_missing="zero")
