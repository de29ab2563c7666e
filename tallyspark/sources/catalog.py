"""Catalog registration and table inventories."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                   partitioned: bool = True) -> DataFrame:
    """Register an existing location as a named table, idempotently.

    ``CREATE TABLE IF NOT EXISTS`` leaves an existing registration alone, and
    recovering partitions makes every ``year=/month=`` folder visible (a newly
    registered partitioned Parquet table otherwise reads as empty).
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING {fmt} LOCATION '{path}'")
    if partitioned:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def table_inventory(spark: SparkSession, database: str) -> DataFrame:
    """Tables of ``database`` and views that it stores (which published tables
    are) with exact row counts, ascending by name, computed as one job."""
    names = sorted(t.name for t in spark.catalog.listTables(database)
                   if not t.isTemporary)
    counts = [spark.table(f"{database}.{n}").groupBy().count()
              .select(F.lit(n).alias("table_name"), F.col("count").alias("row_count"))
              for n in names]
    if not counts:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    return reduce(DataFrame.unionByName, counts).orderBy("table_name")
