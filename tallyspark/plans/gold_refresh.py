"""Gold kept current load by load, with a monthly summary for the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import cleanse, reports, star
from tallyspark.plans.gold_build import GOLD_TABLES, dimension_changes, gold_tables, published_star, show_tables
from tallyspark.plans.incremental import in_months, silver_upsert_by_load
from tallyspark.sources.silver import read_silver

SUMMARY = "monthly_summary"


def refresh_months(spark: SparkSession, silver_path: str, accounts: DataFrame, entities: DataFrame,
                   cost_centers: DataFrame, database: str, months: list[tuple[int, int]]) -> None:
    """Bring the Gold tables and the monthly summary of ``database`` up to date with
    the ``months`` of the stored Silver ledger that changed.

    Fact and summary are kept in months, and only those are written. All tables are
    published at once. Where Gold is new, or was built as a whole, every month is written.
    """
    tables = gold_tables(spark, database)
    places = tables.places()
    silver = read_silver(spark, silver_path)
    part = F.col("year") * 100 + F.col("month")
    held = set(places.get("fact_ledger", {}))
    first = SUMMARY not in places or 0 in held
    lines = silver if first else silver.where(in_months(months))
    # The folder names answer these two questions; a few hundred months at most.
    present = {row[0] for row in lines.select(part).distinct().collect()}
    span = silver.agg(F.min(part), F.max(part)).first()
    gone = (held if first else {y * 100 + m for y, m in months}) - present

    fact = star.fact_ledger(cleanse.stage_ledger(lines)).withColumn("part", F.floor(F.col("date_key") / 100).cast("int"))
    ends = silver.where(part.isin([x for x in span if x is not None]))
    gold = star.Star(fact, star.dim_accounts(accounts), star.dim_entities(entities), star.dim_cost_centers(cost_centers),
                     star.calendar_over(ends))
    summary = reports.monthly_summary(lines).withColumn("part", part)
    # In this order a report over one entity and month skips most of the month's rows.
    tables.commit(tables.stage_all(
        places, ("fact_ledger", fact, present, gone, ["entity_key", "date_key"]),
        (SUMMARY, summary, present, gone, ["entity_id", "account_code"]), *dimension_changes(gold)))
    if first:
        show_tables(spark, tables, database, [*GOLD_TABLES, SUMMARY])


def gold_upsert_by_load(spark: SparkSession, bronze: DataFrame, accounts: DataFrame, entities: DataFrame,
                        cost_centers: DataFrame, database: str, silver_path: str, state_path: str,
                        loads_per_batch: int = 1, max_batches: int | None = None) -> DataFrame:
    """Merge each new load of the Bronze ledger into Silver and bring Gold up to date
    with the months it changed; returns the monthly summary.

    After each load Gold equals a full rebuild from all rows loaded so far. A run that
    was stopped goes on after the last completed load. All rows of one night are one load,
    so the number of refreshes does not grow with the moments at which rows arrive; see
    :func:`~tallyspark.plans.incremental.silver_upsert_by_load` for the loads.
    """
    silver_upsert_by_load(
        spark, bronze, silver_path, state_path, loads_per_batch, max_batches,
        after_merge=lambda months: refresh_months(spark, silver_path, accounts, entities, cost_centers, database, months))
    return summary_of(spark, database)


def summary_of(spark: SparkSession, database: str) -> DataFrame:
    """The published monthly summary of ``database``."""
    return gold_tables(spark, database).read(SUMMARY).drop("part")


def summary_star(spark: SparkSession, database: str) -> star.Star:
    """The published dimensions around the monthly summary, from which reports such
    as ``pnl_by_fiscal_year`` and ``entity_performance`` follow without the lines."""
    return reports.star_over_summary(summary_of(spark, database), published_star(spark, database))
