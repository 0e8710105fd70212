"""Loading the stored input tables from a directory of Parquet files.

Each table lives at ``<base>/<name>.parquet`` (a file or a folder). Schemas are
read from Parquet, so segment ids stay strings with their trailing zeros.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.functions.urls import suffixes_by_labels


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def wat_records(spark: SparkSession, base: str) -> DataFrame:
    """Stored WAT records."""
    return read_table(spark, base, "wat_records")


def load_suffixes(df: DataFrame) -> dict[int, list[str]]:
    """Bring the ``(suffix, labels)`` table to the driver.

    It is a fixed public list that does not grow with the crawl, so it becomes
    literal hash sets inside the domain expression instead of a join.
    """
    rows = df.select(F.col("suffix").cast("string"), F.col("labels").cast("int")).collect()
    return suffixes_by_labels((r[0], r[1]) for r in rows)


def domain_suffixes(spark: SparkSession, base: str) -> dict[int, list[str]]:
    return load_suffixes(read_table(spark, base, "domain_suffixes"))


def stream_source(spark: SparkSession, base: str, name: str) -> tuple[str, str | None]:
    """Folder to stream a table's files from, and a file-name filter when it is one file.

    A file stream source watches a folder; a table stored as a single file is
    streamed from its parent folder with a glob filter on its name.
    """
    path = table_path(base, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path, None
    return base, os.path.basename(path)
