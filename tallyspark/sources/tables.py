"""Access to the landing-zone tables, stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landing table as stored."""
    return spark.read.parquet(table_path(source_dir, name))


def table_glob(source_dir: str, name: str) -> str:
    """A path pattern matching exactly the file of one landing table.

    Spark's streaming file source watches a folder or a glob, not a single
    file, so a table stored as one file is streamed through this pattern.
    """
    return f"{source_dir.rstrip('/')}/{name}.parque[t]"
