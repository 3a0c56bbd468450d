"""Finding licence statements in texts with ordered signature rules.

All of it is built from Spark's own functions. A text is brought to its
lower-case words, each with one space around it. Texts without any licence
marker are done; in the others a rule runs only where its keyword occurs. Of
detections that overlap, one contained in another goes, and of two that merely
cross, the one of higher priority stays.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.license_rules import MARKERS, rules

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that always count, whatever the rules make of the place: label and words.
PHRASES = [("apache", "apache license"), ("gpl", "general public license"), ("mit", "mit license")]

DETECTION = "array<struct<start:int,back:int,priority:int,label:string,confidence:double>>"


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _phrase(words: Column, phrase: str) -> dict[str, Column]:
    """Number of places, first and last start of a phrase among spaced words."""
    around = F.split(words, f" {phrase}(?= )", -1)
    places = F.size(around) - 1
    last = _spaces(words) - 1 - (_spaces(F.element_at(around, -1)) - 1) - len(phrase.split())
    return {"n": places, "first": F.when(places > 0, _spaces(around[0])), "last": F.when(places > 0, last)}


def _detections(words: Column) -> Column:
    """Every match of every rule whose keyword occurs, as word intervals in order."""
    table = F.array(*(F.struct(F.lit(r.keyword).alias("keyword"), F.lit(f" (?:{r.pattern})(?= )").alias("pattern"),
                               F.lit(r.priority).alias("priority"), F.lit(r.label).alias("label"),
                               F.lit(r.confidence).alias("confidence")) for r in rules()))
    gated = F.filter(table, lambda r: F.contains(words, r["keyword"]))

    def matches(r: Column) -> Column:
        found = F.regexp_extract_all(words, r["pattern"], F.lit(0))
        gaps = F.slice(F.split(words, r["pattern"], -1), F.lit(1), F.size(found))
        sizes = F.zip_with(gaps, found, lambda g, f: F.struct(_spaces(g).alias("gap"), _spaces(f).alias("length")))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(DETECTION).alias("spans"))

        def add(state: Column, size: Column) -> Column:
            begin = state["at"] + size["gap"]
            end = begin + size["length"]
            span = F.struct(begin.alias("start"), (-end).alias("back"), r["priority"].alias("priority"),
                            r["label"].alias("label"), r["confidence"].alias("confidence"))
            return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

        return F.aggregate(sizes, start, add, lambda state: state["spans"])

    return F.array_sort(F.flatten(F.transform(gated, matches)))


def _resolved(found: Column) -> Column:
    """Detections left when contained ones are suppressed and crossing ones settled by priority."""

    def settle(kept: Column, new: Column) -> Column:
        last = F.element_at(kept, -1)
        return (F.when(F.size(kept) == 0, F.array(new))
                .when(new["start"] >= -last["back"], F.array_append(kept, new))
                .when((new["back"] < last["back"]) & (new["priority"] < last["priority"]),
                      F.array_append(F.slice(kept, F.lit(1), F.size(kept) - 1), new))
                .otherwise(kept))

    return F.aggregate(found, F.array().cast(DETECTION), settle)


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add what a text says about licences to each row.

    Adds ``n_words``; ``n_base``, ``first_word`` and ``last_word`` (number of
    places of the base phrases, smallest and largest start, else null);
    ``base_labels``; ``licenses``, an array of (label, start, end, confidence)
    with words counted from 0; ``labels``, base labels and those of the rules;
    and ``score``, the highest confidence (0 if nothing was found). Columns of
    these names are replaced. A null text counts as empty.
    """
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    spaced = F.regexp_replace(F.concat(F.lit(" "), lowered, F.lit(" ")), NO_WORD, " ")
    kept = [c for c in docs.columns if c not in {"n_words", "n_base", "first_word", "last_word", "base_labels",
                                                 "licenses", "labels", "score"}]
    rows = docs.select(*kept, spaced.alias("spaced_words"))
    words = F.col("spaced_words")
    marked = reduce(or_, (F.contains(words, F.lit(m)) for m in MARKERS))
    rows = rows.select("*", (_spaces(words) - 1).cast("long").alias("n_words"),
                       F.when(marked, F.struct(*(F.struct(*(c.alias(k) for k, c in _phrase(words, p).items())).alias(label)
                                                 for label, p in PHRASES))).alias("base"),
                       F.when(marked, _resolved(_detections(words))).alias("found"))
    names = [label for label, _ in PHRASES]
    base = F.array_compact(F.array(*(F.when(F.col(f"base.{x}.n") > 0, F.lit(x)) for x in names)))
    found = F.coalesce("found", F.array().cast(DETECTION))
    rows = rows.select(*kept, "n_words", "base", found.alias("found"), F.coalesce(base, F.array().cast("array<string>")).alias("base_found"))
    least = F.when(F.size("base_found") > 0, F.lit(0.8)).otherwise(F.lit(0.0))
    return rows.select(
        *kept, "n_words",
        sum((F.coalesce(f"base.{x}.n", F.lit(0)) for x in names), F.lit(0)).cast("long").alias("n_base"),
        F.least(*(f"base.{x}.first" for x in names)).cast("long").alias("first_word"),
        F.greatest(*(f"base.{x}.last" for x in names)).cast("long").alias("last_word"),
        F.array_join("base_found", ",").alias("base_labels"),
        F.transform("found", lambda d: F.struct(d["label"].alias("label"), d["start"].alias("start"),
                                                (-d["back"]).alias("end"), d["confidence"].alias("confidence"))).alias("licenses"),
        F.array_join(F.array_sort(F.array_union("base_found", F.transform("found", lambda d: d["label"]))), ",").alias("labels"),
        F.greatest(least, F.coalesce(F.array_max(F.transform("found", lambda d: d["confidence"])), F.lit(0.0))).alias("score"))
