"""Table access by name inside a data folder, and raw extract ingestion."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile import schemas
from turnstile.functions.text import strip_ws


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


class IncompleteExtractsError(ValueError):
    """Raised when an extract is missing or lacks its key column."""


def _hadoop_path(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder stands at a path of any file system Spark reads."""
    hpath, fs = _hadoop_path(spark, path)
    return fs.exists(hpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds; none if there is no such folder."""
    hpath, fs = _hadoop_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


#: How uploads are written: quotes are doubled, an empty field is null and "" an empty text.
CSV_OPTIONS = {"header": True, "multiLine": True, "escape": '"', "nullValue": "\0", "columnPruning": False,
               "columnNameOfCorruptRecord": "damaged_line"}


def declared(df: DataFrame, name: str) -> DataFrame:
    """An extract's columns by name: the declared ones first, then any others, all as text.

    A declared column that the input lacks is null, unless it stands there in another known spelling.
    """
    spellings = {s: set(group) for group in schemas.EXTRACT_SPELLINGS.values() for s in group}
    wanted = [f.name for f in schemas.text_schema(schemas.EXTRACT_COLUMNS[name]).fields if f.name != schemas.EXTRACT_KEYS[name]]
    lacking = [c for c in wanted if not spellings.get(c, {c}) & set(df.columns)]
    order = [c for c in schemas.EXTRACT_COLUMNS[name] if c in df.columns]
    order += [c for c in df.columns if c not in order]
    return df.select(*(F.col(f"`{c}`").cast("string").alias(c) for c in order), *(F.lit(None).cast("string").alias(c) for c in lacking))


def read_csv(spark: SparkSession, path: str, damaged: bool = False) -> DataFrame:
    """CSV files with a header as plain text, columns by name.

    A line with fewer or more fields than the header is damaged. Such lines are left out, or
    with ``damaged`` become rows whose column ``damaged_line`` holds their text.
    """
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    reader = spark.read.options(**CSV_OPTIONS).option("mode", "PERMISSIVE" if damaged else "DROPMALFORMED")
    return reader.schema(schemas.text_schema([*header, "damaged_line"] if damaged else header)).csv(path)


def read_extract(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw extract with its declared all-text schema, by column name.

    Damaged lines of CSV files are left out; :func:`load_uploads` keeps them.
    """
    if fmt == "csv":
        return declared(read_csv(spark, path), name)
    return declared(spark.read.parquet(path), name)


def read_extracts(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                  paths: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Read the three extracts, refusing an incomplete set.

    Fails, naming the culprit, when an extract is absent or lacks its key
    column; nothing is read further in that case.
    """
    paths = paths or {
        name: (table_path(data_dir, name) if fmt == "parquet" else f"{data_dir.rstrip('/')}/{name}.csv")
        for name in schemas.EXTRACT_KEYS
    }
    problems, frames = [], {}
    for name, key in schemas.EXTRACT_KEYS.items():
        path = paths.get(name)
        if path is None or not path_exists(spark, path):
            problems.append(f"{name}: missing")
            continue
        df = read_extract(spark, path, name, fmt)
        if key not in df.columns:
            problems.append(f"{name}: no key column {key}")
            continue
        frames[name] = df
    if problems:
        raise IncompleteExtractsError("incomplete extracts: " + "; ".join(problems))
    return frames


def extract_profile(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per extract: rows, blank keys, distinct keys and column count.

    Each extract is profiled by a single aggregation; the distinct count is
    exact (a shuffle on the key text, combined map-side).
    """
    parts = []
    for name, df in frames.items():
        key = strip_ws(F.col(schemas.EXTRACT_KEYS[name]))
        keyed = F.when(key != "", key)
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(keyed.isNull()).alias("key_nulls"),
                F.count_distinct(keyed).alias("distinct_keys"),
            ).select(
                F.lit(name).alias("extract"),
                "row_count",
                "key_nulls",
                "distinct_keys",
                F.lit(len(df.columns)).cast("int").alias("columns"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def persist_extracts(frames: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write the raw extracts unchanged as Parquet for later jobs."""
    written = {}
    for name, df in frames.items():
        path = f"{out_dir.rstrip('/')}/{name}.parquet"
        df.write.parquet(path)
        written[name] = path
    return written


def load_uploads(spark: SparkSession, folder: str, out_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Read the three extracts from CSV files and write them, damaged lines apart.

    Returns the extracts and the table of rejects (extract, damaged_line), which are written
    under ``out_dir``. Fails before it writes anything if a file or key column is missing.
    """
    read_extracts(spark, folder, "csv")
    frames, rejects = {}, []
    for name in schemas.EXTRACT_KEYS:
        read_csv(spark, f"{folder.rstrip('/')}/{name}.csv", damaged=True).write.parquet(f"{out_dir}/parsed/{name}")
        parsed = spark.read.parquet(f"{out_dir}/parsed/{name}")
        frames[name] = declared(parsed.where("damaged_line is null").drop("damaged_line"), name)
        rejects.append(parsed.where("damaged_line is not null").select(F.lit(name).alias("extract"), "damaged_line"))
    reduce(DataFrame.unionByName, rejects).write.parquet(f"{out_dir}/rejects")
    return frames, spark.read.parquet(f"{out_dir}/rejects")
