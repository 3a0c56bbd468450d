"""Stored logistic models: coefficient tables in, Column expressions out.

A model version is a few dozen coefficient rows (intercept, standardised
numeric inputs, one-hot categories). It is small by construction, so it is
read to the driver once, size-checked, and turned into a single native
expression: scoring then needs no join, no shuffle and no Python per row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.functions.text import strip_ws

MAX_MODEL_ROWS = 100_000

COEFFICIENT_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("source_column", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("center", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
        T.StructField("weight", T.DoubleType()),
    ]
)


@dataclass
class NumericTerm:
    feature: str
    source: str
    center: float
    scale: float
    weight: float


@dataclass
class CategoryTerm:
    feature: str
    source: str
    category: str
    weight: float


@dataclass
class LogisticModel:
    version: str
    intercept: float
    numeric: list[NumericTerm] = field(default_factory=list)
    categorical: list[CategoryTerm] = field(default_factory=list)

    @classmethod
    def from_rows(cls, version: str, rows: list) -> LogisticModel:
        """Build from coefficient rows.

        A row lacking its source column gets it from the feature name
        ('num__<column>' or 'cat__<column>_<category>'); a missing centre is 0
        and a missing or zero scale is 1.
        """
        intercept, numeric, categorical = 0.0, [], []
        for r in rows:
            d = r.asDict() if hasattr(r, "asDict") else dict(r)
            if d["feature"] == "intercept":
                intercept = float(d["weight"])
            elif d.get("category") is not None:
                source = d.get("source_column")
                if source is None:
                    source = d["feature"].removeprefix("cat__").removesuffix("_" + d["category"])
                categorical.append(CategoryTerm(d["feature"], source, d["category"], float(d["weight"])))
            else:
                if d.get("source_column") is None:
                    d["source_column"] = d["feature"].removeprefix("num__")
                scale = d.get("scale")
                numeric.append(
                    NumericTerm(
                        d["feature"],
                        d["source_column"],
                        float(d.get("center") or 0.0),
                        float(scale) if scale not in (None, 0.0) else 1.0,
                        float(d["weight"]),
                    )
                )
        return cls(version, intercept, numeric, categorical)

    @classmethod
    def load(cls, coefficients: DataFrame, version: str) -> LogisticModel:
        """Read one version from a coefficient table, refusing an oversized one."""
        rows = (
            coefficients.filter(F.col("model_version") == version)
            .select("feature", "source_column", "category", "center", "scale", "weight")
            .limit(MAX_MODEL_ROWS + 1)
            .collect()
        )
        if not rows:
            raise ValueError(f"model version {version!r} not found")
        if len(rows) > MAX_MODEL_ROWS:
            raise ValueError(f"model version {version!r} has more than {MAX_MODEL_ROWS} coefficients")
        model = cls.from_rows(version, rows)
        model.order_terms()
        return model

    def order_terms(self) -> None:
        """Numeric terms in serving column order, then categories by column and code point."""
        from turnstile.schemas import CATEGORICALS, NUMERIC_INPUTS

        def rank(names: list[str], name: str) -> tuple:
            return (names.index(name), "") if name in names else (len(names), name)

        self.numeric.sort(key=lambda t: (rank(NUMERIC_INPUTS, t.source), t.feature))
        self.categorical.sort(key=lambda t: (rank(CATEGORICALS, t.source), t.category, t.feature))

    @property
    def feature_names(self) -> list[str]:
        return [t.feature for t in self.numeric] + [t.feature for t in self.categorical]

    @property
    def numeric_sources(self) -> list[str]:
        out = []
        for t in self.numeric:
            if t.source not in out:
                out.append(t.source)
        return out

    @property
    def categorical_sources(self) -> list[str]:
        out = []
        for t in self.categorical:
            if t.source not in out:
                out.append(t.source)
        return out

    def encoded(self, resolve: Callable[[str], Column]) -> list[tuple[str, Column, float]]:
        """(feature, encoded value, weight) for every non-intercept feature.

        Numeric: (x - center) / scale, NULL when x is NULL. Categorical: 1.0 when
        the trimmed text equals the category exactly, else 0.0 (NULL matches none).
        """
        out = []
        for t in self.numeric:
            x = resolve(t.source).cast("double")
            out.append((t.feature, (x - F.lit(t.center)) / F.lit(t.scale), t.weight))
        for t in self.categorical:
            s = strip_ws(resolve(t.source).cast("string"))
            out.append((t.feature, F.when(s == F.lit(t.category), F.lit(1.0)).otherwise(F.lit(0.0)), t.weight))
        return out

    def linear_predictor(self, resolve: Callable[[str], Column]) -> Column:
        """z = intercept + sum of weight * encoded value; NULL if a numeric input is NULL."""
        z = F.lit(self.intercept)
        for t in self.numeric:
            z = z + F.lit(t.weight) * ((resolve(t.source).cast("double") - F.lit(t.center)) / F.lit(t.scale))
        # One look-up per run of categories of a column, of which a text equals one at most.
        for source, terms in groupby(self.categorical, lambda t: t.source):
            weights: dict[str, float] = {}
            for t in terms:
                weights[t.category] = weights.get(t.category, 0.0) + t.weight
            place = F.array_position(F.lit(list(weights)), strip_ws(resolve(source).cast("string"))).cast("int")
            z = z + F.coalesce(F.get(F.lit(list(weights.values())), place - 1), F.lit(0.0))
        return z

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(self.version, "intercept", None, None, None, None, self.intercept)]
        rows += [(self.version, t.feature, t.source, None, t.center, t.scale, t.weight) for t in self.numeric]
        rows += [(self.version, t.feature, t.source, t.category, None, None, t.weight) for t in self.categorical]
        return spark.createDataFrame(rows, COEFFICIENT_SCHEMA)


def save_model_table(coefficients: DataFrame, path: str) -> None:
    """Write a coefficient table (one or more versions), partitioned by version."""
    coefficients.select([f.name for f in COEFFICIENT_SCHEMA.fields]).write.partitionBy(
        "model_version"
    ).parquet(path)


def load_model_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COEFFICIENT_SCHEMA).parquet(path).select([f.name for f in COEFFICIENT_SCHEMA.fields])


def source_of(feature: str = "feature", category: str = "category", source: str = "source_column"):
    """The input column of a coefficient row, read from its feature name when not stored."""
    from_name = F.when(
        F.col(category).isNull(), F.regexp_replace(F.col(feature), "^num__", "")
    ).otherwise(
        F.expr(f"substring({feature}, 6, length({feature}) - 5 - length({category}) - 1)")
    )
    return F.coalesce(F.col(source), F.when(F.col(feature) != "intercept", from_name))


def expected_columns(coefficients: DataFrame) -> DataFrame:
    """Input columns each version expects, with role and encoded-feature count."""
    return (
        coefficients.withColumn("__source", source_of())
        .filter(F.col("__source").isNotNull())
        .groupBy("model_version", F.col("__source").alias("input_column"))
        .agg(
            F.when(F.count_if(F.col("category").isNotNull()) > 0, F.lit("categorical"))
            .otherwise(F.lit("numeric"))
            .alias("role"),
            F.count(F.lit(1)).cast("int").alias("n_encoded"),
        )
    )
