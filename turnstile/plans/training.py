"""Training jobs: split, preprocessing, oversampling, fitting, search, snapshots."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile import schemas
from turnstile.operators import metrics
from turnstile.operators.features import fit_rows
from turnstile.operators.logistic import Candidate, fit_logistic as _fit, probabilities, random_search as _search, refit
from turnstile.operators.neighbours import exact_neighbours
from turnstile.operators.smote import minority_rows, smote
from turnstile.operators.training import (
    assemble,
    class_weight_table,
    fit_preprocessor,
    scale_stats,
    stratified_folds as _folds,
    stratified_split as _split,
    vocabulary_table,
)
from turnstile.plans.jobs import training
from turnstile.session import checkpoint_root, work_dir
from turnstile.sources.models import COEFFICIENT_SCHEMA, load_model_table, save_model_table

# Hyper-parameters of the best recorded run (best mean recall).
BEST_C = 0.03334792728637585
BEST_L1_RATIO = 0.230893825622149
BEST_K = 5


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The training table split 75/25 with class shares kept (seeded)."""
    return _split(training(spark, data_dir), seed=seed)


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """The training table assigned to k class-balanced folds (seeded)."""
    return _folds(training(spark, data_dir), k=k, seed=seed)


def _fit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_rows(training(spark, data_dir))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of each numeric model input over the fit rows."""
    means, scales = scale_stats(_fit_rows(spark, data_dir))
    rows = [(f"num__{c}", m, s) for c, m, s in zip(schemas.NUMERIC_INPUTS, means, scales)]
    return spark.createDataFrame(rows, "feature string, mean double, scale double")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary per categorical input, positions in code point order."""
    from pyspark.sql import Window

    vocab = vocabulary_table(_fit_rows(spark, data_dir))
    w = Window.partitionBy("column_name").orderBy("category")
    return vocab.select(
        "column_name",
        "category",
        F.concat(F.lit("cat__"), F.col("column_name"), F.lit("_"), F.col("category")).alias("feature"),
        (F.row_number().over(w) - 1).cast("int").alias("position"),
        "rows",
    )


def _assembled(spark: SparkSession, data_dir: str):
    checkpoint_root(spark)
    fit = _fit_rows(spark, data_dir).checkpoint()
    pre = fit_preprocessor(fit)
    return assemble(fit, pre), pre


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dense design vector of each fit row, with its label."""
    rows, _ = _assembled(spark, data_dir)
    return rows.select("id_employee", "label", "features")


def smote_oversample(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Fit rows plus SMOTE rows (exact neighbours) until both classes are equal."""
    rows, _ = _assembled(spark, data_dir)
    return smote(rows, k=k, seed=seed, method="exact")


def smote_oversample_approx(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Fit rows plus SMOTE rows, with neighbours found at a cost that grows with the number of rows."""
    rows, _ = _assembled(spark, data_dir)
    return smote(rows, k=k, seed=seed, method="approximate")


def minority_neighbours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k nearest other minority rows of each minority row among the fit rows, with their distances."""
    rows, _ = _assembled(spark, data_dir)
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    mino = minority_rows(rows, min(counts, key=lambda v: (counts[v], -v), default=1)).checkpoint()
    found = exact_neighbours(mino.select("uid", "features"), k)
    named = found.join(mino.select(F.col("uid").alias("ruid"), F.col("id_employee").alias("neighbour")), "ruid")
    lists = named.groupBy("uid").agg(F.array_sort(F.collect_list(F.struct("nn", "neighbour", "d"))).alias("n"))
    return mino.join(lists, "uid", "left").select(
        "id_employee", F.coalesce("n.neighbour", F.array().cast("array<long>")).alias("neighbour_ids"),
        F.coalesce("n.d", F.array().cast("array<double>")).alias("distances"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced weight per label class over the fit rows."""
    return class_weight_table(_fit_rows(spark, data_dir))


def fit_logistic(spark: SparkSession, data_dir: str, C: float = BEST_C, l1_ratio: float = BEST_L1_RATIO) -> DataFrame:
    """Weights of the elastic-net fit on the assembled rows (no oversampling, unit weights)."""
    rows, pre = _assembled(spark, data_dir)
    lf = _fit(rows, C, l1_ratio)
    out = [(n, w) for n, w in zip(pre.names, lf.weights)] + [("intercept", lf.intercept)]
    return spark.createDataFrame(out, "feature string, weight double")


def _search_table(spark: SparkSession, cands: list[Candidate], best: Candidate, model_path: str) -> DataFrame:
    scores = [f"{part}_{key}" for part in ("mean", "mean_train") for key in ("recall", "precision", "average_precision")]
    rows = [
        (i, c.C, c.l1_ratio, c.class_weight or "none", c.k, *(c.scores[s] for s in scores), c is best, model_path if c is best else None)
        for i, c in enumerate(cands)
    ]
    return spark.createDataFrame(
        rows,
        "candidate int, C double, l1_ratio double, class_weight string, k int, "
        + "".join(f"{s} double, " for s in scores) + "best boolean, model_path string",
    )


def random_search(spark: SparkSession, data_dir: str, n_iter: int = 20, folds: int = 5, seed: int = 42) -> DataFrame:
    """One row per candidate with its mean validation and training scores; ``best`` marks the winner.

    The winner is fitted again on all training rows and saved in the stored-model
    layout at the path in ``model_path``, which is null for the others.
    """
    checkpoint_root(spark)
    train = _split(training(spark, data_dir), seed=seed).filter(F.col("split") == "train").drop("split").checkpoint()
    cands, best = _search(train, n_iter=n_iter, folds=folds, seed=seed)
    model_path = work_dir(spark, "searched-models", fresh=True)
    save_model_table(_coefficients(spark, *refit(train, best, seed=seed), "searched"), model_path)
    return _search_table(spark, cands, best, model_path)


def snapshot(spark: SparkSession, table: DataFrame, name: str, out_dir: str, best: dict | None = None,
             model_path: str | None = None) -> DataFrame:
    """Write a UTC-stamped copy of ``table`` and a one-row manifest next to it.

    The written manifest also names the parameters and the path of the model
    trained on the table, if there is one.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    snapshot_id = f"{stamp}_{name}"
    path = f"{out_dir}/{snapshot_id}"
    table.write.parquet(f"{path}/data")
    data = spark.read.parquet(f"{path}/data")
    parts = []
    for c in data.columns:
        parts += [F.col(f"`{c}`").isNull(), F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))]
    row_h = F.xxhash64(F.lit(17), *parts).cast("decimal(38,0)")
    agg = data.agg(F.count(F.lit(1)).alias("row_count"), F.sum(row_h).alias("h"))
    features = [c for c in data.columns if c not in (schemas.LABEL, "id_employee")]
    schema_map = F.create_map(*[x for f in data.schema.fields for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))])
    manifest = agg.select(
        F.lit(snapshot_id).alias("snapshot_id"),
        F.col("row_count").cast("long").alias("row_count"),
        F.lit(len(features)).cast("int").alias("feature_count"),
        F.lit(schemas.LABEL).alias("target"),
        schema_map.alias("schema"),
        F.sha2(F.concat_ws(":", F.coalesce(F.col("h"), F.lit(0)).cast("string"), F.col("row_count").cast("string")), 256).alias("content_hash"),
        F.lit(json.dumps(best or {})).alias("best_params"),
        F.lit(model_path).cast("string").alias("model_path"),
    )
    manifest.coalesce(1).write.json(f"{path}/manifest")
    return spark.read.schema(manifest.schema).json(f"{path}/manifest").drop("best_params", "model_path")


def snapshot_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a stamped copy of the training table and its manifest; return the manifest."""
    return snapshot(spark, training(spark, data_dir), "attrition", work_dir(spark, "snapshots"))


def write_splits(split_df: DataFrame, path: str) -> None:
    """Write a split table partitioned by ``split``."""
    split_df.write.partitionBy("split").parquet(path)


def read_splits(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read train and test back separately (each a pruned partition), then together."""
    parts = [
        spark.read.option("basePath", path).parquet(f"{path}/split={s}").select(columns)
        for s in ("train", "test")
    ]
    return parts[0].unionByName(parts[1])


def split_tables(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Write the stratified split partitioned by split and read train and test back."""
    df = _split(training(spark, data_dir), seed=seed)
    df = df.withColumn("frequence_deplacement", F.col("frequence_deplacement").cast("string"))
    path = work_dir(spark, "splits", fresh=True)
    write_splits(df, path)
    return read_splits(spark, path, df.columns)


def _coefficients(spark: SparkSession, pre, lf, version: str) -> DataFrame:
    return spark.createDataFrame(pre.coefficient_rows(version, lf.weights, lf.intercept), COEFFICIENT_SCHEMA)


def _train(spark: SparkSession, data_dir: str, n_iter: int, folds: int, seed: int) -> tuple[str, DataFrame, Candidate]:
    """Split, search, refit and write everything; returns the run's folder, the manifest and the winner."""
    out = work_dir(spark, "training", fresh=True)
    table = training(spark, data_dir).checkpoint()
    split_df = _split(table, seed=seed)
    write_splits(split_df, f"{out}/splits")
    train = spark.read.parquet(f"{out}/splits/split=train")
    cands, best = _search(train, n_iter=n_iter, folds=folds, seed=seed)
    _search_table(spark, cands, best, f"{out}/model").write.parquet(f"{out}/search")
    pre, lf = refit(train, best, seed=seed)
    version = "trained-" + dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    save_model_table(_coefficients(spark, pre, lf, version), f"{out}/model")
    manifest = snapshot(spark, train, "attrition_train", f"{out}/snapshots",
                        {"C": best.C, "l1_ratio": best.l1_ratio, "class_weight": best.class_weight, "k": best.k}, f"{out}/model")
    return out, manifest, best


def train_attrition_model(spark: SparkSession, data_dir: str, n_iter: int = 20, folds: int = 5,
                          seed: int = 42) -> DataFrame:
    """Whole training run; returns the coefficient table of the new model version.

    Writes the train/test splits, a snapshot with manifest, the search results
    and the model table (stored-model layout) under the working folder.
    """
    out, _, _ = _train(spark, data_dir, n_iter, folds, seed)
    return spark.read.parquet(f"{out}/model").select([f.name for f in COEFFICIENT_SCHEMA.fields])


def training_run_manifest(spark: SparkSession, data_dir: str, n_iter: int = 20, folds: int = 5, seed: int = 42) -> DataFrame:
    """Whole training run; returns one row on its data, the best parameters and the saved model."""
    out, manifest, best = _train(spark, data_dir, n_iter, folds, seed)
    params = {"C": repr(best.C), "l1_ratio": repr(best.l1_ratio), "class_weight": best.class_weight or "none", "k_neighbors": str(best.k)}
    return manifest.select(
        "*", F.create_map(*(F.lit(x) for pair in params.items() for x in pair)).alias("best_params"),
        F.lit(f"{out}/model").alias("model_artifact"), F.lit(load_model_table(spark, f"{out}/model").count()).cast("int").alias("model_rows"))


def holdout_evaluation(spark: SparkSession, data_dir: str, seed: int = 42,
                       cand: Candidate | None = None) -> DataFrame:
    """Fit on the train split (best recorded parameters by default), score the test split,
    and report cells and metrics at 0.3, 0.5 and 0.7."""
    cand = cand or Candidate(BEST_C, BEST_L1_RATIO, None, BEST_K)
    split_df = _split(training(spark, data_dir), seed=seed).checkpoint()
    train = split_df.filter(F.col("split") == "train").drop("split")
    test = fit_rows(split_df.filter(F.col("split") == "test").drop("split"))
    pre, lf = refit(train, cand, seed=seed)
    scored = probabilities(assemble(test, pre), lf).select("p", F.col("label").alias("y")).checkpoint()
    parts = [
        metrics.with_metrics(metrics.confusion_matrix(scored, t)).select(
            "threshold", "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1", "flagged"
        )
        for t in (0.3, 0.5, 0.7)
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out
