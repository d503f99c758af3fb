"""Reading the input tables of a data folder: one ``<name>.parquet`` per table."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from pingstats.schema import conform


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_pings(spark: SparkSession, data_dir: str, name: str = "pings") -> DataFrame:
    """A ping table with the 16 columns in feed order and declared types."""
    return conform(read_table(spark, data_dir, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path on any storage that Spark reads is a folder, not a file."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory())
