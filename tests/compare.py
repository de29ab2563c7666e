"""Compare a Spark result with a DuckDB query stating the same result, as multisets."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def duck_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every landing table as a view."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(source_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize() + 0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    got = rel.fetchall()
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in got), key=repr)


def assert_same(df: DataFrame, con, sql: str) -> None:
    spark_rows = rows_of(df)
    duck_rows = sql_rows(con, sql, df.columns)
    if spark_rows != duck_rows:
        only_spark = [r for r in spark_rows if r not in duck_rows][:5]
        only_duck = [r for r in duck_rows if r not in spark_rows][:5]
        raise AssertionError(
            f"{len(spark_rows)} Spark rows vs {len(duck_rows)} SQL rows\n"
            f"only in Spark: {only_spark}\nonly in SQL result: {only_duck}")
