"""Silver to Gold: staged views, the star schema, data tests, publication."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import _duck, audit, cleanse, star
from tallyspark.sources.snapshots import Places, Snapshots

GOLD_TABLES = ("fact_ledger", "dim_accounts", "dim_entities", "dim_cost_centers",
               "dim_calendar")
STAGED_VIEWS = ("stg_ledger", "stg_accounts", "stg_entities", "stg_cost_centers")


def build_star(silver: DataFrame, accounts: DataFrame, entities: DataFrame,
               cost_centers: DataFrame, calendar: DataFrame | None = None,
               keep_codes: bool = False) -> star.Star:
    """The star schema over a Silver ledger and the raw masters. The calendar
    defaults to the span of the ledger's entry dates."""
    fact = star.fact_ledger(cleanse.stage_ledger(silver), keep_codes=keep_codes)
    return star.Star(
        fact=fact,
        accounts=star.dim_accounts(accounts),
        entities=star.dim_entities(entities),
        cost_centers=star.dim_cost_centers(cost_centers),
        calendar=calendar if calendar is not None else star.calendar_over(silver),
    )


def expose_staged_views(silver: DataFrame, accounts: DataFrame, entities: DataFrame,
                        cost_centers: DataFrame) -> dict[str, DataFrame]:
    """Create or replace the four staged views (session temporary views)."""
    staged_accounts, staged_entities, staged_ccs = cleanse.stage_masters(
        cleanse.conform_accounts(accounts), cleanse.conform_entities(entities),
        cleanse.conform_cost_centers(cost_centers))
    views = {"stg_ledger": cleanse.stage_ledger(silver), "stg_accounts": staged_accounts,
             "stg_entities": staged_entities, "stg_cost_centers": staged_ccs}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def gold_tables(spark: SparkSession, database: str, location: str | None = None) -> Snapshots:
    """The published tables of ``database``, which is created if need be."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    return Snapshots(spark, f"{spark.catalog.getDatabase(database).locationUri}/tables")


def dimension_changes(gold: star.Star) -> list[tuple]:
    """The four dimensions as :meth:`Snapshots.stage_all` takes them."""
    return [(name, df.withColumn("part", F.lit(0)), [0]) for name, df in (
        ("dim_accounts", gold.accounts), ("dim_entities", gold.entities), ("dim_cost_centers", gold.cost_centers),
        ("dim_calendar", gold.calendar))]


def stage_tables(tables: Snapshots, gold: star.Star) -> Places:
    """Write the five new Gold tables beside the published ones. The fact is
    laid out by date, so that a report over a few months skips other files."""
    fact = gold.fact.select(*star.FACT_COLUMNS, F.lit(0).alias("part")).repartitionByRange("date_key")
    # Whatever the parts of the published fact are, one new part takes their place.
    places = tables.places()
    old = set(places.get("fact_ledger", {})) - {0}
    return tables.stage_all(places, ("fact_ledger", fact, [0], old, ["date_key", "ledger_line_key"], True),
                            *dimension_changes(gold))


def show_tables(spark: SparkSession, tables: Snapshots, database: str, names: Sequence[str] = GOLD_TABLES) -> None:
    """Catalog views that always show the published rows."""
    for name in names:
        shown = tables.read(name)
        if shown is not None:
            tables.create_view(f"{database}.{name}", name, [c for c in shown.columns if c != "part"])


def gold_star_build(spark: SparkSession, silver: DataFrame, accounts: DataFrame,
                    entities: DataFrame, cost_centers: DataFrame, database: str,
                    location: str | None = None,
                    calendar: DataFrame | None = None, gate: bool = False) -> DataFrame:
    """Build, test and publish the Gold star schema; returns the published
    fact read back.

    The new tables are written beside the published ones, the seventeen data
    tests read them, and their result is saved as the table
    ``quality_findings`` of ``database``; then all five are published at once.
    Failures are reported, not blocking, unless ``gate`` is true: then a failure
    raises :class:`~tallyspark.operators.audit.QualityGateError` and the
    published tables stay.
    """
    tables = gold_tables(spark, database, location)
    expose_staged_views(silver, accounts, entities, cost_centers)
    places = stage_tables(tables, build_star(silver, accounts, entities, cost_centers, calendar))
    findings = audit.quality_suite(_star_of(tables, places))
    findings.coalesce(1).write.mode("overwrite").format("parquet").saveAsTable(
        f"{database}.quality_findings")
    if gate:
        audit.quality_gate(spark.table(f"{database}.quality_findings"))
    tables.commit(places)
    show_tables(spark, tables, database)
    return _star_of(tables, places).fact


def _star_of(tables: Snapshots, places: Places) -> star.Star:
    names = ("fact_ledger", "dim_accounts", "dim_entities", "dim_cost_centers", "dim_calendar")
    return star.Star(*(tables.read(name, places).drop("part") for name in names))


def published_star(spark: SparkSession, database: str) -> star.Star:
    """The Gold tables of ``database`` as published together last; a load that
    is published meanwhile does not change them."""
    tables = gold_tables(spark, database)
    return _star_of(tables, tables.places())


def published_objects(spark: SparkSession, database: str) -> DataFrame:
    """Exact row counts of the staged views and Gold tables, as one job."""
    parts = [spark.table(v).groupBy().count().select(
        F.lit(v).alias("object_name"), F.lit("view").alias("kind"),
        F.col("count").alias("row_count")) for v in STAGED_VIEWS]
    parts += [spark.table(f"{database}.{t}").groupBy().count().select(
        F.lit(t).alias("object_name"), F.lit("table").alias("kind"),
        F.col("count").alias("row_count")) for t in GOLD_TABLES]
    return reduce(DataFrame.unionByName, parts)


def publish_star(spark: SparkSession, silver: DataFrame, accounts: DataFrame,
                 entities: DataFrame, cost_centers: DataFrame, database: str,
                 location: str | None = None,
                 calendar: DataFrame | None = None) -> DataFrame:
    """Publish the staged views and fully rebuild the five Gold tables
    (no data tests); returns one row per published object with its exact
    row count."""
    tables = gold_tables(spark, database, location)
    expose_staged_views(silver, accounts, entities, cost_centers)
    tables.commit(stage_tables(tables, build_star(silver, accounts, entities, cost_centers, calendar)))
    show_tables(spark, tables, database)
    return published_objects(spark, database)


# The same results stated in DuckDB SQL over the landing tables (test expectations).

_LEDGER_LINES = f"SELECT count(*) FROM ({_duck.SILVER_LEDGER})"
_CALENDAR_DAYS = ("SELECT max(cast(entry_date AS date)) - min(cast(entry_date AS date)) + 1 "
                  "FROM journal_lines")

GOLD_TABLE_COUNTS_SQL = f"""
SELECT 'dim_accounts' AS table_name, count(*) AS row_count FROM gl_accounts
UNION ALL SELECT 'dim_calendar', ({_CALENDAR_DAYS})
UNION ALL SELECT 'dim_cost_centers', count(*) FROM cost_centers
UNION ALL SELECT 'dim_entities', count(*) FROM legal_entities
UNION ALL SELECT 'fact_ledger', ({_LEDGER_LINES})
"""

PUBLISHED_OBJECTS_SQL = f"""
SELECT 'stg_ledger' AS object_name, 'view' AS kind, ({_LEDGER_LINES}) AS row_count
UNION ALL SELECT 'stg_accounts', 'view', count(*) FROM gl_accounts
UNION ALL SELECT 'stg_entities', 'view', count(*) FROM legal_entities
UNION ALL SELECT 'stg_cost_centers', 'view', count(*) FROM cost_centers
UNION ALL SELECT table_name, 'table', row_count FROM ({GOLD_TABLE_COUNTS_SQL})
"""
