"""Batch cleaning of the three raw extracts.

Each cleaner is a single projection over its extract: no shuffle, no Python
per row. A cleaning step whose input column is absent is skipped, so renamed
or partial layouts pass through without error, and empty input gives empty
output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile import schemas
from turnstile.functions import text as tx


def _find(df: DataFrame, name: str) -> str | None:
    for s in schemas.EXTRACT_SPELLINGS.get(name, [name]):
        if s in df.columns:
            return s
    return None


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _checked(raw: Column, encoded: Column, name: str, strict: bool) -> Column:
    """With ``strict``, a non-blank answer outside the vocabulary fails the job."""
    if not strict:
        return encoded
    unmapped = encoded.isNull() & raw.isNotNull() & (tx.strip_ws(raw) != "")
    return F.when(unmapped, F.raise_error(F.concat(F.lit(f"unmapped {name}: "), raw))).otherwise(encoded)


def clean_eval_extract(df: DataFrame, raise_unit: str = "points", strict: bool = False) -> DataFrame:
    """Evaluation extract -> typed rows keyed by employee id.

    id from ``eval_number`` (every 'E_' removed), ratings as longs, overtime
    encoded 1/0/NULL, the raise parsed from its percent text.
    """
    cols: list[Column] = []
    if "eval_number" in df.columns:
        cols.append(tx.derive_key(_c("eval_number")).alias("id_employee"))
    for c in schemas.EVAL_RATINGS:
        if c in df.columns:
            cols.append(tx.parse_long(_c(c)).alias(c))
    ot = _find(df, "heures_supplementaires")
    if ot:
        cols.append(_checked(_c(ot), tx.encode_overtime(_c(ot)), "overtime", strict).alias("heures_supplementaires"))
    rs = _find(df, "augementation_salaire_precedente")
    if rs:
        cols.append(tx.parse_percent(_c(rs), raise_unit).alias("augementation_salaire_precedente"))
    return df.select(cols)


def clean_sirh_extract(df: DataFrame, strict: bool = False) -> DataFrame:
    """HR-system extract -> numeric key, encoded gender, typed numbers, trimmed text.

    Hours worked and any column literally named '...' are dropped.
    """
    cols: list[Column] = []
    if "id_employee" in df.columns:
        cols.append(tx.derive_key(_c("id_employee")).alias("id_employee"))
    if "age" in df.columns:
        cols.append(tx.parse_long(_c("age")).alias("age"))
    if "genre" in df.columns:
        cols.append(_checked(_c("genre"), tx.encode_gender(_c("genre")), "gender", strict).alias("genre"))
    if "revenu_mensuel" in df.columns:
        cols.append(tx.parse_decimal(_c("revenu_mensuel")).alias("revenu_mensuel"))
    for c in schemas.SIRH_TEXTS:
        if c in df.columns:
            cols.append(tx.clean_text(_c(c)).alias(c))
    for c in schemas.SIRH_LONGS[1:]:
        if c in df.columns:
            cols.append(tx.parse_long(_c(c)).alias(c))
    return df.select(cols)


def clean_sondage_extract(df: DataFrame) -> DataFrame:
    """Survey extract -> key from the survey code, 0/1 label, typed counts, trimmed text."""
    cols: list[Column] = []
    if "code_sondage" in df.columns:
        cols.append(tx.derive_key(_c("code_sondage")).alias("id_employee"))
    if schemas.LABEL in df.columns:
        cols.append(tx.encode_target(_c(schemas.LABEL)).alias(schemas.LABEL))
    for c in schemas.SONDAGE_LONGS[:5]:
        if c in df.columns:
            cols.append(tx.parse_long(_c(c)).alias(c))
    for c in schemas.SONDAGE_TEXTS:
        if c in df.columns:
            cols.append(tx.clean_text(_c(c)).alias(c))
    for c in schemas.SONDAGE_LONGS[5:]:
        src = _find(df, c)
        if src:
            cols.append(tx.parse_long(_c(src)).alias(c))
    return df.select(cols)


def normalize_missing(df: DataFrame, numeric: list[str], text: list[str],
                      order: list[str] | None = None) -> DataFrame:
    """Missing markers to NULL, numbers typed as long, text trimmed.

    Listed columns absent from the input are added as NULL; other columns are
    dropped. ``order`` fixes the output column order.
    """
    exprs = {}
    for c in numeric:
        exprs[c] = tx.parse_long(_c(c)) if c in df.columns else F.lit(None).cast("long")
    for c in text:
        exprs[c] = (
            tx.clean_text(_c(c), ["", "NA", "NaN", "nan"]) if c in df.columns else F.lit(None).cast("string")
        )
    names = order or (numeric + text)
    return df.select([exprs[c].alias(c) for c in names])


def drop_unused(df: DataFrame, columns: tuple[str, ...] = ("nombre_heures_travailless", "...")) -> DataFrame:
    """Drop unused columns (hours worked, a column named '...'); a missing one is no error."""
    return df.select([_c(c) for c in df.columns if c not in columns])


def conform(df: DataFrame, schema) -> DataFrame:
    """Project onto a schema: present columns cast, absent ones NULL of their type."""
    return df.select(
        [
            (_c(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )
