"""Cleaning expressions for raw text values.

Every builder returns a native Spark ``Column``; nothing runs in Python per row.
Unparseable values become NULL rather than raising, so a dirty row never fails
a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits with an optional fraction, optional
# exponent. Guards the cast, which would otherwise accept 'nan', 'Infinity' or '1d'.
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Trim spaces and tabs from both ends (Spark's ``trim`` keeps tabs)."""
    return F.btrim(col_of(c), F.lit(" \t"))


def parse_decimal(c: str | Column) -> Column:
    """Text of a decimal number -> double; blank, NA-like or junk -> NULL."""
    s = strip_ws(col_of(c).cast("string"))
    return F.when(s.rlike(_DECIMAL_PATTERN), s.try_cast("double"))


def parse_long(c: str | Column) -> Column:
    """Text of a decimal number -> long, truncated toward zero."""
    return truncate_to_long(parse_decimal(c))


def truncate_to_long(d: Column) -> Column:
    """Double -> long truncating toward zero; out of range -> NULL."""
    return d.try_cast("long")


def whole_number(d: Column) -> Column:
    """Double -> long when it is a whole number, else NULL."""
    return F.when(d == F.floor(d), truncate_to_long(d))


def clean_text(c: str | Column, null_tokens: list[str] | None = None) -> Column:
    """Trim spaces and tabs; blank or a missing marker becomes NULL.

    Case and Unicode form are kept, so composed and decomposed spellings of a
    category stay distinct.
    """
    tokens = ["", "NA"] if null_tokens is None else null_tokens
    s = strip_ws(col_of(c).cast("string"))
    return F.when(~s.isin(tokens), s)


def derive_key(c: str | Column) -> Column:
    """Employee key from a raw key text.

    Removes every 'E_' (case matters), trims, and keeps a whole decimal number:
    'E_12', 'E_E_12', 'E_12.0', '00012' and ' 12' all give 12; 'e_12',
    'EMP-12', 'E_12x' and 'abc' give NULL.
    """
    s = F.replace(col_of(c).cast("string"), F.lit("E_"), F.lit(""))
    digits = strip_ws(s)
    # Straight to long: a double would change ids above 2^53.
    return F.when(digits.rlike("^[0-9]+$"), digits.try_cast("long")).otherwise(whole_number(parse_decimal(s)))


def parse_percent(c: str | Column, unit: str = "points") -> Column:
    """Raise text -> number: drops every '%', reads ',' as the decimal point.

    ``unit='points'`` gives '11,5%' -> 11.5; ``unit='fraction'`` gives 0.115.
    """
    s = F.replace(F.replace(col_of(c).cast("string"), F.lit("%"), F.lit("")), F.lit(","), F.lit("."))
    points = parse_decimal(s)
    if unit == "points":
        return points
    if unit == "fraction":
        return points / F.lit(100.0)
    raise ValueError(f"unit must be 'points' or 'fraction', not {unit!r}")


def _lookup(c: str | Column, mapping: dict[str, int], lower: bool = True) -> Column:
    s = strip_ws(col_of(c).cast("string"))
    if lower:
        s = F.lower(s)
    out = None
    for code in sorted(set(mapping.values())):
        keys = [k for k, v in mapping.items() if v == code]
        cond = s.isin(keys)
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out


# Accepted answers, lower-cased, and their codes.
OVERTIME_CODES = {"oui": 1, "yes": 1, "true": 1, "non": 0, "no": 0, "false": 0}
GENDER_CODES = {"m": 1, "homme": 1, "male": 1, "f": 0, "femme": 0, "female": 0}
CHILDREN_CODES = {"y": 1, "oui": 1, "1": 1, "n": 0, "non": 0, "0": 0}
# Travel frequency map of the serving rules; values outside it code as 0.
TRAVEL_CODES = {
    "rarement": 0,
    "rarely": 0,
    "non": 0,
    "fréquemment": 1,
    "frequemment": 1,
    "frequently": 1,
    "oui": 1,
    "très fréquemment": 2,
    "tres frequemment": 2,
    "very frequently": 2,
}


def encode_overtime(c: str | Column, codes: dict[str, int] = OVERTIME_CODES) -> Column:
    """'oui'/'yes'/'true' -> 1, 'non'/'no'/'false' -> 0, any case; else NULL."""
    return _lookup(c, codes).cast("long")


def encode_gender(c: str | Column, codes: dict[str, int] = GENDER_CODES) -> Column:
    """'m'/'homme'/'male' -> 1, 'f'/'femme'/'female' -> 0, any case; else NULL."""
    return _lookup(c, codes).cast("long")


def encode_children(c: str | Column, codes: dict[str, int] = CHILDREN_CODES) -> Column:
    """'y'/'oui'/'1' -> 1, 'n'/'non'/'0' -> 0, any case; else NULL."""
    return _lookup(c, codes).cast("long")


def encode_travel(c: str | Column, codes: dict[str, int] = TRAVEL_CODES) -> Column:
    """Travel frequency -> 0/1/2 by the map, a whole number passes through, else 0."""
    s = F.lower(strip_ws(col_of(c).cast("string")))
    return F.coalesce(
        _lookup(s, codes, lower=False).cast("long"),
        whole_number(parse_decimal(s)),
        F.lit(0).cast("long"),
    )


def encode_target(c: str | Column) -> Column:
    """Has-left answer -> 0/1 label; unknown or missing answers count as 0."""
    s = strip_ws(col_of(c).cast("string"))
    return F.coalesce(
        F.when(s.isin("Oui", "oui", "OUI"), F.lit(1)).when(s.isin("Non", "non", "NON"), F.lit(0)),
        whole_number(parse_decimal(s)).try_cast("int"),
        F.lit(0),
    ).cast("int")
