"""Reader of the Hive-partitioned Silver ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read the Silver ledger from its root folder.

    ``year`` and ``month`` come back from the ``year=/month=`` folder names as
    integers (partition discovery), so filters on them prune whole folders.
    """
    return (spark.read.option("basePath", path)
            .parquet(path))
