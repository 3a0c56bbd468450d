"""Request logs: one row per employee record of a scoring request batch.

Each record is a JSON object. It is parsed twice, both natively: to a
string map (values exactly as written, for cleaning) and to a variant (for
the JSON type of each value, for validation).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile import schemas
from turnstile.functions.text import parse_decimal

LOG_COLUMNS = ["batch_id", "position", "received_at", "sent_at", "source", "client", "record"]
UNPARSABLE = "<unparsable>"


def dedupe_deliveries(log: DataFrame) -> DataFrame:
    """One row per (batch_id, position); a redelivered batch keeps its earliest arrival.

    One aggregation with map-side combining on the (batch, position) key.
    """
    rest = [c for c in LOG_COLUMNS if c in log.columns and c not in ("batch_id", "position", "received_at")]
    first = log.groupBy("batch_id", "position").agg(
        F.min(F.struct("received_at", *rest)).alias("__d")
    )
    return first.select("batch_id", "position", *[F.col(f"__d.{c}").alias(c) for c in ["received_at", *rest]])


def _path(spelling: str) -> str:
    return '$["' + spelling.replace('"', '\\"') + '"]'


def parse_records(df: DataFrame, record_col: str = "record") -> DataFrame:
    """Add per canonical field: its text ``f``, JSON type ``f__t`` and spelling index ``f__i``.

    Fields that may hold numbers also get ``f__n``, the number: a column of its own, so that
    the rules that use it don't each read the text again. The first spelling present in the record wins. ``__ok`` tells whether the
    record is a JSON object; ``unknown_fields`` lists other keys, sorted.
    """
    m = F.from_json(F.col(record_col), "map<string,string>")
    df = df.withColumn("__m", m).withColumn("__v", F.expr(f"try_parse_json({record_col})"))
    cols = {}
    for f in schemas.REQUEST_FIELDS:
        spellings = schemas.FIELD_SPELLINGS.get(f, [f])
        text = idx = typ = None
        for i, s in enumerate(spellings):
            present = F.map_contains_key(F.col("__m"), F.lit(s))
            t_expr = F.expr(f"schema_of_variant(variant_get(__v, '{_path(s)}'))")
            v_expr = F.col("__m").getItem(s)
            if len(spellings) == 1:  # null if absent
                text, idx, typ = v_expr, F.when(present, F.lit(i)), t_expr
            elif text is None:
                text, idx, typ = F.when(present, v_expr), F.when(present, F.lit(i)), F.when(present, t_expr)
            else:
                text, idx, typ = text.when(present, v_expr), idx.when(present, F.lit(i)), typ.when(present, t_expr)
        cols[f] = text
        cols[f + "__i"] = idx
        cols[f + "__t"] = typ
    known = F.array(*[F.lit(s) for s in schemas.ALL_SPELLINGS])
    cols["unknown_fields"] = F.when(
        F.col("__m").isNull(), F.array(F.lit(UNPARSABLE))
    ).otherwise(F.array_sort(F.array_except(F.map_keys(F.col("__m")), known)))
    cols["__ok"] = F.col("__m").isNotNull()
    numbers = {f + "__n": parse_decimal(f) for f in schemas.REQUEST_FIELDS if f not in schemas.TEXT_FIELDS}
    return df.withColumns(cols).withColumns(numbers)


def is_string(f: str) -> Column:
    """The field holds a JSON string (unknown type counts as string)."""
    t = F.col(f + "__t")
    return F.col(f).isNotNull() & (t.isNull() | (t == "STRING"))


def is_integer(f: str) -> Column:
    """The field holds a JSON integer."""
    t = F.col(f + "__t")
    return F.col(f).isNotNull() & (t != "STRING") & F.col(f).rlike(r"^-?[0-9]+$")


def read_requests(log: DataFrame) -> DataFrame:
    """Flatten a request log: one row per distinct record, every field as its JSON text."""
    parsed = parse_records(dedupe_deliveries(log))
    return parsed.select(
        "batch_id", "position", "received_at", "source", *schemas.REQUEST_FIELDS, "unknown_fields"
    )


def harmonize_columns(log: DataFrame) -> DataFrame:
    """Canonical overtime, raise and manager-years fields, and whether one was only found under another name."""
    parsed = parse_records(dedupe_deliveries(log))
    renamed = None
    for f in schemas.FIELD_SPELLINGS:
        term = F.coalesce(F.col(f + "__i").isNotNull() & ~F.map_contains_key("__m", F.lit(f)), F.lit(False))
        renamed = term if renamed is None else renamed | term
    return parsed.select("batch_id", "position", *schemas.FIELD_SPELLINGS.keys(), renamed.alias("renamed"))
