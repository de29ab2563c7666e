"""Bronze to Silver: cleanse, deduplicate, type and partition the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import _duck, audit, cleanse
from tallyspark.schemas import SILVER_COLUMNS
from tallyspark.sources.bronze import read_bronze
from tallyspark.sources.catalog import register_table
from tallyspark.sources.silver import read_silver
from tallyspark.sources.sinks import overwrite_table, write_parquet


def bronze_to_silver_load(spark: SparkSession, bronze_path: str, silver_path: str,
                          table_name: str | None = None,
                          audit_path: str | None = None) -> DataFrame:
    """Load the Bronze ledger into Silver and return the stored Silver rows.

    1. Read Bronze against the declared schema (drift fails the job).
    2. Normalize codes, keep the latest version of each line, parse dates
       and timestamps strictly (a bad value fails the job), fix money and
       rates, add date parts.
    3. Replace the whole table, partitioned by year and month.
    4. Register it under ``table_name`` (idempotent) with its partitions.
    5. Write the audit extracts to ``audit_path``: the dedup report, the
       partition volume summary and the unbalanced entries. They are computed
       from the stored table, so the rows audited are the rows written
       (``audit.dedup_report`` gives the same figures from the raw keys).
    """
    raw = read_bronze(spark, bronze_path)
    overwrite_table(cleanse.silver_ledger(raw), silver_path, by=("year", "month"))
    if table_name:
        register_table(spark, table_name, silver_path)
    stored = read_silver(spark, silver_path)
    if audit_path:
        # Silver keeps one row per distinct key, so the rows kept are the
        # stored rows: two counts instead of another shuffle of the keys.
        read, kept = raw.count(), stored.count()
        report = spark.createDataFrame([(read, kept, read - kept)],
                                       "rows_read long, rows_kept long, duplicates_removed long")
        write_parquet(report, f"{audit_path}/dedup_report")
        write_parquet(audit.partition_volume(stored), f"{audit_path}/partition_volume")
        write_parquet(audit.unbalanced_entries(stored), f"{audit_path}/unbalanced_entries")
    return stored.select(*SILVER_COLUMNS)


def masters_to_silver(spark: SparkSession, accounts: DataFrame, entities: DataFrame,
                      cost_centers: DataFrame, out_dir: str) -> DataFrame:
    """Conform the three raw masters and write them as Silver Parquet tables
    (``silver_accounts``, ``silver_entities``, ``silver_cost_centers``);
    returns the row count of each written table, read back."""
    outputs = {
        "silver_accounts": cleanse.conform_accounts(accounts),
        "silver_entities": cleanse.conform_entities(entities),
        "silver_cost_centers": cleanse.conform_cost_centers(cost_centers),
    }
    for name, df in outputs.items():
        write_parquet(df.coalesce(1), f"{out_dir}/{name}")
    counts = [spark.read.parquet(f"{out_dir}/{name}").groupBy().count()
              .selectExpr(f"'{name}' AS table_name", "count AS row_count")
              for name in outputs]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


# The same results stated in DuckDB SQL over the landing tables (test expectations).

REGISTERED_PARTITION_COUNTS_SQL = f"""
SELECT year, month, count(*) AS line_count FROM ({_duck.SILVER_LEDGER}) GROUP BY 1, 2
"""

MASTERS_TO_SILVER_SQL = """
SELECT 'silver_accounts' AS table_name, count(*) AS row_count FROM gl_accounts
UNION ALL SELECT 'silver_entities', count(*) FROM legal_entities
UNION ALL SELECT 'silver_cost_centers', count(*) FROM cost_centers
"""
