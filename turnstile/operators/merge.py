"""Joining the cleaned extracts into one employee table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile import schemas
from turnstile.functions import text as tx
from turnstile.operators import cleaning
from turnstile.session import checkpoint_root

MERGED_SCHEMA = T.StructType(
    schemas.CLEAN_EVAL_SCHEMA.fields
    + schemas.CLEAN_SIRH_SCHEMA.fields[1:]
    + [
        f if f.name != "ayant_enfants" else T.StructField("ayant_enfants", T.LongType())
        for f in schemas.CLEAN_SONDAGE_SCHEMA.fields[1:]
    ]
)
MERGED_COLUMNS = [f.name for f in MERGED_SCHEMA.fields]
KEY = "id_employee"


def _pad(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(
        [F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def _null_safe_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join where NULL keys match each other (all such rows meet in one partition)."""
    joined = left.alias("l").join(right.alias("r"), F.col(f"l.{KEY}").eqNullSafe(F.col(f"r.{KEY}")), how)
    key = F.coalesce(F.col(f"l.{KEY}"), F.col(f"r.{KEY}")) if how == "full" else F.col(f"l.{KEY}")
    rest = [F.col(f"l.{c}") for c in left.columns if c != KEY] + [F.col(f"r.{c}") for c in right.columns if c != KEY]
    return joined.select(key.alias(KEY), *rest)


def _hot_keys(parts: list[DataFrame], most: int) -> DataFrame:
    """Keys that stand on more than ``most`` rows of a part, with their rows in each as ``n0``, ``n1`` and so on."""
    keys = reduce(DataFrame.union, (p.select(KEY, F.lit(i).alias("part")) for i, p in enumerate(parts)))
    counts = keys.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        *(F.count_if(F.col("part") == i).alias(f"n{i}") for i in range(len(parts))))
    return counts.where(F.greatest(*(f"n{i}" for i in range(len(parts)))) > most)


def _split_join(left: DataFrame, right: DataFrame, hot: DataFrame, most: int) -> DataFrame:
    """Full outer join of the rows of hot keys, each key cut into pieces of ``most`` rows a side.

    ``hot`` holds the rows per key on both sides as ``l`` and ``r``. Every piece of one side
    meets every piece of the other; a key that one side lacks has nothing to meet.
    """
    pieces = hot.select(KEY, "l", "r", F.ceil(F.col("l") / most).cast("int").alias("ls"), F.ceil(F.col("r") / most).cast("int").alias("rs"))

    def side(rows: DataFrame, own: str, other: str) -> DataFrame:
        placed = rows.join(pieces, KEY).withColumn(own, F.pmod(F.xxhash64(*rows.columns), F.col(own + "s")).cast("int"))
        return placed.where(f"{other}s > 0").withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other + "s") - 1))).drop("ls", "rs")

    met = side(left, "l", "r").join(side(right, "r", "l"), [KEY, "l", "r"]).drop("l", "r")
    for rows, lacking in ((left, "r"), (right, "l")):
        alone = rows.join(hot.where(f"{lacking} = 0").select(KEY), KEY, "left_semi")
        met = met.unionByName(_pad(alone, met.schema))
    return met


def _outer(parts: list[DataFrame], most: int) -> DataFrame:
    """Full outer join of parts without NULL keys, left to right, in which no task gets all rows of a hot key."""
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, KEY, "full")
    checkpoint_root(out.sparkSession)
    hot = _hot_keys(parts, most).checkpoint()
    if hot.isEmpty():
        return out
    cold = [p.join(hot.select(KEY), KEY, "left_anti") for p in parts]
    out, split, seen = cold[0], parts[0].join(hot.select(KEY), KEY, "left_semi"), F.col("n0")
    for i, p in enumerate(parts[1:], 1):
        out = out.join(cold[i], KEY, "full")
        split = _split_join(split, p, hot.select(KEY, seen.alias("l"), F.col(f"n{i}").alias("r")), most)
        seen = F.when(seen + F.col(f"n{i}") > 0, F.greatest(seen, F.lit(1)) * F.greatest(f"n{i}", F.lit(1))).otherwise(0)
    return out.unionByName(split)


def _join_all(parts: list[DataFrame], how: str, match_null_keys: bool = False, dedupe: bool = False,
              hot_rows: int = 100_000) -> DataFrame:
    """Equi-join on the employee key, left to right, where NULL keys never match.

    For outer joins the NULL-key rows of every input are set aside before the
    shuffles and appended once at the end: they cannot match anything, and
    left in they would all hash to one partition. A full outer join of
    non-NULL keys never yields a NULL key, so nothing else needs splitting.
    Spark splits hot keys of inner joins by itself; for outer ones, keys on more
    than ``hot_rows`` rows are joined in pieces.
    """
    if how not in ("full", "inner"):
        raise ValueError("how must be 'full' or 'inner'")
    if match_null_keys:
        out = parts[0]
        for p in parts[1:]:
            out = _null_safe_join(out, p, how)
        return out
    if how == "inner":
        out = parts[0]
        for p in parts[1:]:
            out = out.join(p, KEY, "inner")
        return out
    out = _outer([p.filter(F.col(KEY).isNotNull()) for p in parts], hot_rows)
    keyless = [_pad(p.filter(F.col(KEY).isNull()), out.schema) for p in parts]
    keyless = reduce(DataFrame.unionByName, keyless)
    return out.unionByName(keyless.distinct() if dedupe else keyless)


def clean_all(eval_df: DataFrame, sirh_df: DataFrame, sondage_df: DataFrame,
              strict: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clean each extract and conform it to its typed layout (absent columns NULL)."""
    e = cleaning.conform(cleaning.clean_eval_extract(eval_df, strict=strict), schemas.CLEAN_EVAL_SCHEMA)
    s = cleaning.conform(cleaning.clean_sirh_extract(sirh_df, strict=strict), schemas.CLEAN_SIRH_SCHEMA)
    v = cleaning.conform(cleaning.clean_sondage_extract(sondage_df), schemas.CLEAN_SONDAGE_SCHEMA)
    return e, s, v


def merge_extracts(eval_df: DataFrame, sirh_df: DataFrame, sondage_df: DataFrame,
                   how: str = "full", dedupe: bool = True, match_null_keys: bool = False,
                   strict: bool = False, hot_rows: int = 100_000) -> DataFrame:
    """Clean the three raw extracts and join them on the employee key.

    ``how='full'`` keeps every employee seen in any extract (columns of a
    missing side are NULL); ``how='inner'`` keeps only employees present in
    all three. Repeated keys pair every matching row. Exact repeats are kept
    once; they go before the joins, which would multiply them.

    ``match_null_keys`` pairs rows whose keys are both NULL (off by default:
    it joins unrelated people). ``strict`` fails on an unmapped gender or
    overtime answer instead of leaving it NULL.
    """
    e, s, v = clean_all(eval_df, sirh_df, sondage_df, strict)
    parts = [e, s, v.withColumn("ayant_enfants", tx.encode_children(F.col("ayant_enfants")))]
    if dedupe:
        parts = [p.distinct() for p in parts]
    # Distinct rows of a key join to distinct rows; only rows joined to nothing for want of a key may be equal.
    return _join_all(parts, how, match_null_keys, dedupe, hot_rows).select(MERGED_COLUMNS)


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column (NULLs equal) kept once."""
    return df.distinct()
