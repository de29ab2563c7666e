"""Reading and staging of the text operators' tables."""

from __future__ import annotations

import gc

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the shared checkpoint folder, so that a
    lost executor costs no recomputation and later joins see its real size."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def free_shuffles(spark: SparkSession) -> None:
    """Has Spark delete the shuffle files of finished steps. It does so once the
    driver, in Python and then in Java, has collected what referred to them. Else
    a job of many short steps may fill its executors' disks first."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def documents(docs: DataFrame) -> DataFrame:
    """The id and text of every row under their own names; null text is empty.
    Other columns, whatever their names, are left behind."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def row_key(*columns: str) -> list[Column]:
    """A 128-bit identity of a row's values, never null. Rows with equal values
    share it, which the operators allow for."""
    return [F.xxhash64(*columns).alias("key1"), F.xxhash64(F.lit(1), *columns).alias("key2")]


KEY = ["key1", "key2"]

#: A table of at most so many rows of a few numbers each is sent to every executor.
FEW_ROWS = 500_000


def few(df: DataFrame) -> DataFrame:
    """``df``, to be broadcast if it is proven small now; otherwise unchanged, for
    a shuffled join. Takes narrow, stored tables, as it counts their rows."""
    return F.broadcast(df) if df.limit(FEW_ROWS + 1).count() <= FEW_ROWS else df


def join_common(rows: DataFrame, table: DataFrame, key: list[str], common: Column) -> DataFrame:
    """``rows`` with the one row of ``table`` that has their key, which must exist.

    Keys that very many rows share are marked by ``common``. They are sent to the
    rows, so that no task gets all rows of such a key. ``rows`` is read twice and
    should be stored.
    """
    sent = few(stored(table.where(common)))
    others = rows.join(sent.select(*key), key, "left_anti").join(table.where(~common), key)
    return rows.join(sent, key).unionByName(others)
