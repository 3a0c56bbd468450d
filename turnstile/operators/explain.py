"""Additive explanations of a linear model's log-odds.

For a linear model the exact Shapley value of encoded feature j against a
background population is ``w_j * (x_j - mean_j)``, with base value
``b + sum_j w_j * mean_j``. The background means are one aggregation (one
value per feature, a model-sized vector); attributions are then a
projection, and per-employee rankings sort a short array inside each row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.scoring import risk_band_buffered, rounded_text, sigmoid
from turnstile.sources.models import LogisticModel


def attributions(scored: DataFrame, model: LogisticModel, resolve: Callable[[str], Column],
                 background: DataFrame | None = None, id_col: str = "id_employee",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Per row: ``phis`` (array of (feature, phi)), ``base_value`` and ``z``.

    ``background`` (default: the scored rows) supplies the feature means.
    """
    enc = model.encoded(resolve)
    bg = background if background is not None else scored
    means_row = bg.agg(*[F.avg(x).alias(f"m{i}") for i, (_, x, _) in enumerate(enc)]).collect()[0]
    means = [float(means_row[f"m{i}"]) if means_row[f"m{i}"] is not None else 0.0 for i in range(len(enc))]
    base = model.intercept + sum(w * m for (_, _, w), m in zip(enc, means))
    phis = F.array(
        *[
            F.struct(F.lit(name).alias("feature"), (F.lit(w) * (x - F.lit(m))).alias("phi"))
            for (name, x, w), m in zip(enc, means)
        ]
    )
    return scored.select(
        F.col(id_col), *[F.col(c) for c in keep], phis.alias("phis"), F.lit(base).alias("base_value"),
        model.linear_predictor(resolve).alias("z"),
    )


def linear_shap(attr: DataFrame, id_col: str = "id_employee") -> DataFrame:
    """Long table: one row per (employee, feature) with phi and the base value."""
    return attr.select(F.col(id_col), F.inline("phis"), "base_value").select(id_col, "feature", "phi", "base_value")


def _ranked(phis: Column) -> Column:
    """Attributions ordered by |phi| descending, then feature name ascending."""
    keyed = F.transform(phis, lambda s: F.struct((-F.abs(s["phi"])).alias("k"), s["feature"].alias("feature"), s["phi"].alias("phi")))
    return F.array_sort(keyed)


def title_case(name: str) -> str:
    """'_' -> ' ', then the first letter of each run of letters upper, the rest lower."""
    out, prev_letter = [], False
    for ch in name.replace("_", " "):
        if ch.isalpha():
            out.append(ch.lower() if prev_letter else ch.upper())
            prev_letter = True
        else:
            out.append(ch)
            prev_letter = False
    return "".join(out)


def top_drivers(attr: DataFrame, model: LogisticModel, k: int = 3, id_col: str = "id_employee") -> DataFrame:
    """The k largest |phi| per employee with a display name and direction."""
    names = model.feature_names
    display = F.create_map(*[x for n in names for x in (F.lit(n), F.lit(title_case(n)))])
    top = attr.select(F.col(id_col), F.posexplode(F.slice(_ranked(F.col("phis")), 1, k)).alias("pos", "d"))
    return top.select(
        F.col(id_col),
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("d.feature").alias("feature"),
        F.element_at(display, F.col("d.feature")).alias("display_name"),
        F.col("d.phi").alias("phi"),
        F.when(F.col("d.phi") > 0, "increasing").otherwise("decreasing").alias("direction"),
    )


def top_feature_lists(attr: DataFrame, k: int = 10, places: int = 4, id_col: str = "id_employee") -> DataFrame:
    """Names and rounded values of the k strongest features, each joined with '; '."""
    top = F.slice(_ranked(F.col("phis")), 1, k)
    return attr.select(
        F.col(id_col),
        F.array_join(F.transform(top, lambda s: s["feature"]), "; ").alias("top_features"),
        F.array_join(F.transform(top, lambda s: rounded_text(s["phi"], places)), "; ").alias("top_values"),
    )


def waterfall_steps(attr: DataFrame, k: int = 9, id_col: str = "id_employee") -> DataFrame:
    """k largest attributions then one remainder; cumulative from the base value."""
    ranked = _ranked(F.col("phis"))
    head = F.slice(ranked, 1, k)
    rest = F.slice(ranked, k + 1, 1 << 20)
    remainder = F.aggregate(rest, F.lit(0.0), lambda acc, s: acc + s["phi"])
    steps = F.concat(
        F.transform(head, lambda s: F.struct(s["feature"].alias("feature"), s["phi"].alias("contribution"))),
        F.array(F.struct(F.lit("remainder").alias("feature"), remainder.alias("contribution"))),
    )
    # One pass over the ten steps carrying the running total, so the sorted
    # attributions are computed once per row.
    step_type = "array<struct<step:int,feature:string,contribution:double,cumulative:double>>"
    with_cum = attr.select(
        F.col(id_col),
        "base_value",
        F.aggregate(
            steps,
            F.struct(F.col("base_value").alias("s"), F.array().cast(step_type).alias("a")),
            lambda acc, x: F.struct(
                (acc["s"] + x["contribution"]).alias("s"),
                F.array_append(
                    acc["a"],
                    F.struct(
                        (F.size(acc["a"]) + 1).cast("int").alias("step"),
                        x["feature"].alias("feature"),
                        x["contribution"].alias("contribution"),
                        (acc["s"] + x["contribution"]).alias("cumulative"),
                    ),
                ).alias("a"),
            ),
            lambda acc: acc["a"],
        ).alias("s"),
    )
    return with_cum.select(F.col(id_col), F.inline("s"), "base_value").select(
        id_col, "step", "feature", "contribution", "cumulative", "base_value"
    )


def _factor_shifts(old: LogisticModel, new: LogisticModel, resolve: Callable[[str], Column]) -> Column:
    """(factor, shift) of each input column of either model: its part of the new log-odds less that of the old."""
    parts: dict[str, list[Column]] = {"intercept": [F.lit(new.intercept - old.intercept)]}
    for model, sign in ((old, -1.0), (new, 1.0)):
        terms = [*model.numeric, *model.categorical]
        for term, (_, x, w) in zip(terms, model.encoded(resolve), strict=True):
            parts.setdefault(term.source, []).append(F.lit(sign * w) * x)
    return F.array(*(F.struct(F.lit(f).alias("factor"), sum(p[1:], p[0]).alias("shift")) for f, p in parts.items()))


def model_switch(employees: DataFrame, old: LogisticModel, new: LogisticModel, resolve: Callable[[str], Column],
                 threshold: float = 0.5, id_col: str = "id_employee") -> DataFrame:
    """How each employee's risk changes from one model to another, and the input column behind most of it.

    All categories of a text column count as one factor. Employees whom one of the models can't score are left out.
    """
    scored = employees.select(id_col, old.linear_predictor(resolve).alias("old_z"), new.linear_predictor(resolve).alias("new_z"),
                              _factor_shifts(old, new, resolve).alias("shifts")).where("old_z is not null and new_z is not null and not isnan(old_z + new_z)")
    largest = F.array_min(F.transform("shifts", lambda s: F.struct((-F.abs(s["shift"])).alias("k"), s["factor"].alias("factor"), s["shift"].alias("shift"))))
    out = scored.select(id_col, sigmoid(F.col("old_z")).alias("old_probability"), sigmoid(F.col("new_z")).alias("new_probability"), largest.alias("main"))
    return out.select(id_col, "old_probability", "new_probability", risk_band_buffered(F.col("old_probability"), threshold).alias("old_category"),
                      risk_band_buffered(F.col("new_probability"), threshold).alias("new_category"),
                      F.col("main.factor").alias("main_factor"), F.col("main.shift").alias("main_shift"))
