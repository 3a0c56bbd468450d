"""Rows of the employee store: latest ones, first loads and upserts.

How they are kept is the matter of :mod:`turnstile.sources.bucket_store`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile import schemas
from turnstile.functions import text as tx
from turnstile.functions.features import improvement_evaluation, total_satisfaction, work_mobility


def latest_rows(store: DataFrame, key: str = "id_employee", stamp: str = "date_ingestion") -> DataFrame:
    """One row per key: the row with the greatest stamp.

    A single aggregation with map-side combining: each task keeps only its
    latest row per key before the shuffle, so a key repeated many times costs
    one row of shuffle per task, not one per repeat.
    """
    others = [c for c in store.columns if c not in (key,)]
    packed = F.struct(*[F.col(c) for c in [stamp] + [c for c in others if c != stamp]])
    latest = store.groupBy(key).agg(F.max(packed).alias("__row"))
    return latest.select(key, *[F.col(f"__row.{c}").alias(c) for c in others]).select(store.columns)


def store_model_input(name: str) -> Column:
    """Model input ``name`` read from stored columns.

    Travel is stored as text and coded here; the raise is read from either
    spelling; the three derived features are recomputed from their inputs.
    """
    if name == "frequence_deplacement":
        return tx.encode_travel(F.col("frequence_deplacement")).cast("double")
    if name == "augementation_salaire_precedente":
        return F.coalesce(F.col("augementation_salaire_precedente"), F.col("augmentation_salaire_precedente"))
    if name == "improvement_evaluation":
        return improvement_evaluation()
    if name == "total_satisfaction":
        return total_satisfaction()
    if name == "work_mobility":
        return work_mobility()
    return F.col(name)


def to_store_layout(df: DataFrame, stamp: Column) -> DataFrame:
    """Project cleaned employee rows onto the 36-column store schema.

    Travel is kept as the text of its code; columns the rows lack are NULL.
    """
    cols = []
    for f in schemas.STORE_SCHEMA.fields:
        if f.name == "date_ingestion":
            cols.append(stamp.cast("timestamp").alias(f.name))
        elif f.name == "frequence_deplacement" and f.name in df.columns:
            cols.append(F.col(f.name).cast("long").cast("string").alias(f.name))
        elif f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(cols)


def one_row_per_id(df: DataFrame, key: str = "id_employee") -> DataFrame:
    """Drop NULL keys and keep one row per key (the greatest row, deterministic)."""
    others = [c for c in df.columns if c != key]
    picked = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(*others)).alias("__row"))
    return picked.select(key, *[F.col(f"__row.{c}").alias(c) for c in others])


def new_employees(candidates: DataFrame, stamp: Column) -> DataFrame:
    """Store rows for employees seen for the first time: one per non-NULL id, stamped once."""
    return to_store_layout(one_row_per_id(candidates), stamp)


def initial_load(candidates: DataFrame, store_is_empty: bool, stamp: Column) -> DataFrame:
    """Store rows for an empty store; none if it already holds rows."""
    rows = new_employees(candidates, stamp)
    return rows if store_is_empty else rows.limit(0)


# Store columns a cleaned request record carries (others keep stored values).
RECORD_STORE_COLUMNS = [
    c
    for c in schemas.STORE_COLUMNS
    if c
    not in (
        "id_employee",
        "date_ingestion",
        "ayant_enfants",
        "nombre_heures_travailless",
        "augmentation_salaire_precedente",
    )
]


def upsert(store: DataFrame, updates: DataFrame, stamp: Column,
           order_cols: tuple[str, ...] = ("received_at", "batch_id", "position")) -> DataFrame:
    """Insert or update stored employees from cleaned records.

    Per id the last record wins in ``order_cols`` order (a map-side-combined
    max over a struct, no window). Updated ids take the record's value for
    every store column it carries and keep the stored value elsewhere; the
    stamp is renewed. Ids without update keep their latest stored row.
    """
    current = latest_rows(store.select(schemas.STORE_COLUMNS))
    carried = [c for c in RECORD_STORE_COLUMNS if c in updates.columns]
    rec = updates.filter(F.col("id_employee").isNotNull()).select(
        "id_employee",
        F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in carried]).alias("__rec"),
    )
    winners = rec.groupBy("id_employee").agg(F.max("__rec").alias("__rec"))
    s = current.alias("s")
    u = winners.alias("u")
    joined = s.join(u, "id_employee", "full")
    cols = []
    for f in schemas.STORE_SCHEMA.fields:
        name = f.name
        if name == "id_employee":
            cols.append(F.col("id_employee"))
        elif name == "date_ingestion":
            cols.append(F.when(F.col("u.__rec").isNotNull(), stamp.cast("timestamp")).otherwise(F.col("s.date_ingestion")).alias(name))
        elif name in carried:
            new_val = F.col(f"u.__rec.{name}")
            if name == "frequence_deplacement":
                new_val = new_val.cast("long").cast("string")
            cols.append(
                F.when(F.col("u.__rec").isNotNull(), new_val.cast(f.dataType)).otherwise(F.col(f"s.{name}")).alias(name)
            )
        else:
            cols.append(F.col(f"s.{name}").alias(name))
    return joined.select(cols)
