"""Gold to reports: the finance report refresh."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import reports
from tallyspark.operators.star import Star
from tallyspark.sources.sinks import export_json_records, write_parquet


def financial_reports_refresh(spark: SparkSession, gold: Star, out_dir: str) -> DataFrame:
    """Refresh the finance reports from the Gold star schema.

    Writes the yearly profit and loss extract as Parquet, computes the
    entity, cost-centre, monthly, KPI and margin reports, exports every
    report's rows as JSON records under ``<out_dir>/feeds/<report>``, and
    returns the P&L extract read back (the headline report).

    The fact is read once: it is rolled up to (account, entity, cost centre,
    month) and every report is derived from that small summary, which is
    cached for the run.
    """
    summary = reports.summarize_fact(gold.fact).cache()
    gold = replace(gold, fact=summary)
    pnl = reports.pnl_by_fiscal_year(gold)
    write_parquet(pnl.coalesce(1), f"{out_dir}/pnl_by_fiscal_year")
    stored_pnl = spark.read.parquet(f"{out_dir}/pnl_by_fiscal_year")
    feeds = {
        "pnl_by_fiscal_year": stored_pnl,
        "entity_performance": reports.entity_performance(gold),
        "entity_summary": reports.entity_summary(gold),
        "cost_center_expenses": reports.cost_center_expenses(gold),
        "monthly_trend": reports.monthly_trend(gold),
        "kpi_totals": reports.kpi_totals(stored_pnl),
        "gross_margin_by_year": reports.gross_margin_by_year(stored_pnl),
    }
    for name, df in feeds.items():
        export_json_records(df.coalesce(1), f"{out_dir}/feeds/{name}")
    summary.unpersist()
    return stored_pnl.orderBy("fiscal_year")
