"""Derived features: rating change, satisfaction product, role mobility."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def improvement_evaluation(current: str | Column = "note_evaluation_actuelle",
                           previous: str | Column = "note_evaluation_precedente") -> Column:
    """Current rating minus previous rating; NULL if either is NULL."""
    cur = F.col(current) if isinstance(current, str) else current
    prev = F.col(previous) if isinstance(previous, str) else previous
    return cur - prev


def total_satisfaction(work: str | Column = "satisfaction_employee_nature_travail",
                       team: str | Column = "satisfaction_employee_equipe",
                       balance: str | Column = "satisfaction_employee_equilibre_pro_perso") -> Column:
    """Product of work, team and work-life satisfaction (environment left out)."""
    cols = [F.col(c) if isinstance(c, str) else c for c in (work, team, balance)]
    return cols[0] * cols[1] * cols[2]


def work_mobility(role_years: str | Column = "annees_dans_le_poste_actuel",
                  company_years: str | Column = "annees_dans_l_entreprise") -> Column:
    """Years in role over years in company; 0.0 if either is NULL or the divisor is 0."""
    r = (F.col(role_years) if isinstance(role_years, str) else role_years).cast("double")
    c = (F.col(company_years) if isinstance(company_years, str) else company_years).cast("double")
    return F.coalesce(F.try_divide(r, F.when(c != 0, c)), F.lit(0.0))


_INPUTS = {
    "improvement_evaluation": ["note_evaluation_actuelle", "note_evaluation_precedente"],
    "total_satisfaction": [
        "satisfaction_employee_nature_travail",
        "satisfaction_employee_equipe",
        "satisfaction_employee_equilibre_pro_perso",
    ],
    "work_mobility": ["annees_dans_le_poste_actuel", "annees_dans_l_entreprise"],
}


def add_derived_features(df: DataFrame, on_missing: str = "zero") -> DataFrame:
    """Add the three derived features.

    With an input column absent altogether, ``on_missing='zero'`` emits 0 and
    ``on_missing='skip'`` leaves the feature out.
    """
    builders = {
        "improvement_evaluation": improvement_evaluation,
        "total_satisfaction": total_satisfaction,
        "work_mobility": work_mobility,
    }
    out = {}
    for name, inputs in _INPUTS.items():
        if all(c in df.columns for c in inputs):
            out[name] = builders[name]()
        elif on_missing == "zero":
            out[name] = F.lit(0.0) if name == "work_mobility" else F.lit(0).cast("long")
        elif on_missing != "skip":
            raise ValueError("on_missing must be 'zero' or 'skip'")
    return df.withColumns(out) if out else df
