"""Files of plain bytes, written and read by Spark on any file system it knows.

Spark's text writer puts out a string column byte for byte and a line
separator after each row. With records as rows and their terminator as the
separator this gives binary files, committed as safely as any other output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_records(records: DataFrame, column: str, path: str, terminator: str,
                  per_file: int, compression: str = "none") -> None:
    """Write the bytes of a column to new files, ``per_file`` records at most in each.

    ``written_order`` puts files in the order of partitions and rows. Fails if the folder exists.
    """
    rows = records.select(F.col(column).cast("string"))
    rows.write.option("lineSep", terminator).option("maxRecordsPerFile", per_file).option("compression", compression).text(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """(name, content) of every file written to a folder, one row per file."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("name"), "content")


def written_order(name: str) -> list[Column]:
    """Sort keys for names of written files: partition and file number, which may outgrow their leading zeros."""
    return [F.regexp_extract(name, pattern, 1).cast("long") for pattern in (r"^part-(\d+)", r"-c(\d+)[^-]*$")]
