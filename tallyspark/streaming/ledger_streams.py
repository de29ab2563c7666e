"""Structured Streaming jobs over the Bronze ledger.

The ledger arrives as Parquet files in any order, with re-sent rows, stale
versions after newer ones and lines dated months back. Each micro-batch is
merged into the stored Silver table with the same rule as the batch load (a
line is replaced only by a greater ``ingest_seq``), so the stored table is
the full-rebuild result whatever the arrival order. The monitors then
recompute their figures for the months the batch touched and replace those
months in their own partitioned tables; a late version therefore replaces
the earlier one's contribution, and late rows count however late.

Progress is checkpointed by Spark; a micro-batch replayed after a restart
merges and recomputes to the same result, so nothing is lost or counted
twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.functions import credit_amount, debit_amount, strip_upper, to_total, ustrip
from tallyspark.operators import _duck, reports
from tallyspark.plans.incremental import Staging, in_months, merge_into_silver, replace_months
from tallyspark.schemas import BRONZE_LEDGER, INCOME_STATEMENT
from tallyspark.session import checkpoint_dir
from tallyspark.sources.silver import read_silver

Monitor = Callable[[SparkSession, DataFrame], DataFrame]


def bronze_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                  ) -> DataFrame:
    """The Bronze ledger as a stream of Parquet files under ``path`` (a
    folder or a glob), with the declared schema."""
    reader = spark.readStream.schema(BRONZE_LEDGER)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
         available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_silver_ingest(spark: SparkSession, stream: DataFrame, silver_path: str,
                        checkpoint: str, monitors: dict[str, Monitor] | None = None,
                        available_now: bool = True,
                        staging_path: str | None = None) -> StreamingQuery:
    """Upsert the streamed Bronze ledger into Silver (partitioned by year and
    month) and keep each monitor table under ``monitors`` up to date.

    ``monitors`` maps an output path to a function of (session, Silver lines
    of the touched months) returning rows with ``year`` and ``month``
    columns; those months are replaced in the monitor's table, by nothing
    where it returns no rows.

    Each micro-batch's merged months are staged (``staging_path``, by
    default inside the checkpoint folder) before they replace the stored
    months; a micro-batch replayed after a stop in the middle of that
    replacement applies its staged months instead of merging again.
    """
    staging = Staging(spark, staging_path or f"{checkpoint}/_merge_staging")

    def handle(batch: DataFrame, batch_id: int) -> None:
        checkpoint_dir(spark)
        step = str(batch_id)
        if staging.staged_step() == step:
            touched = staging.apply(silver_path)
        else:
            touched = merge_into_silver(spark, batch, silver_path, staging=staging, step=step)
        if not touched or not monitors:
            return
        lines = read_silver(spark, silver_path).where(in_months(touched))
        for path, monitor in monitors.items():
            replace_months(monitor(spark, lines).checkpoint(), path, touched)

    return _run(stream, handle, checkpoint, available_now)


def balance_by_entity_day(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Debit and credit totals, their difference and the line count per
    entity and day (unknown sides are counted but add to neither side)."""
    agg = (lines.groupBy("entity_id", "entry_date", "year", "month")
           .agg(to_total(F.coalesce(F.sum(debit_amount("entry_type", "amount_usd")),
                                    F.lit(0))).alias("debit_usd"),
                to_total(F.coalesce(F.sum(credit_amount("entry_type", "amount_usd")),
                                    F.lit(0))).alias("credit_usd"),
                F.count(F.lit(1)).alias("line_count")))
    return agg.select("entity_id", "entry_date", "debit_usd", "credit_usd",
                      to_total(F.col("debit_usd") - F.col("credit_usd")).alias("difference"),
                      "line_count", "year", "month")


def pnl_by_month(accounts: DataFrame) -> Monitor:
    """Monthly revenue and expenses from income-statement accounts (class
    and statement from the chart ``accounts``)."""
    chart = accounts.select(ustrip("account_code").alias("account_code"),
                            strip_upper("financial_class").alias("chart_class"),
                            strip_upper("statement").alias("chart_statement"))

    def monitor(spark: SparkSession, lines: DataFrame) -> DataFrame:
        classified = (lines.join(chart, "account_code")
                      .where(F.col("chart_statement") == INCOME_STATEMENT)
                      .withColumns({
                          "debit_amount_usd": debit_amount("entry_type", "amount_usd"),
                          "credit_amount_usd": credit_amount("entry_type", "amount_usd")}))
        return (classified.groupBy("year", "month")
                .agg(reports.revenue().alias("revenue"), reports.expenses().alias("expenses"))
                .select("year", "month",
                        F.format_string("%04d-%02d", "year", "month").alias("year_month"),
                        "revenue", "expenses"))
    return monitor


# The same result stated in DuckDB SQL over the landing tables: the final state of
# the balance monitor equals this aggregate of the full Silver ledger.
BALANCE_BY_ENTITY_DAY_SQL = f"""
SELECT entity_id, entry_date,
       coalesce(sum(CASE WHEN entry_type = 'DEBIT' THEN amount_usd END), 0)::decimal(38,2)
           AS debit_usd,
       coalesce(sum(CASE WHEN entry_type = 'CREDIT' THEN amount_usd END), 0)::decimal(38,2)
           AS credit_usd,
       (coalesce(sum(CASE WHEN entry_type = 'DEBIT' THEN amount_usd END), 0)
        - coalesce(sum(CASE WHEN entry_type = 'CREDIT' THEN amount_usd END), 0))::decimal(38,2)
           AS difference,
       count(*) AS line_count
FROM ({_duck.SILVER_LEDGER}) GROUP BY 1, 2
"""
