"""Physical plans: broadcast joins to the dimensions, pruned Parquet scans,
no Python UDFs, partition filters on Silver, and no single-partition window
over ledger or event rows."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from tallyspark import tasks
from tallyspark.sources.silver import read_silver
from tallyspark.sources.sinks import write_partitioned


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_pnl_broadcasts_dimensions_and_prunes_columns(spark, sf001):
    plan = plan_of(tasks.pnl_by_fiscal_year(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    ledger_scan = [line for line in plan.splitlines()
                   if line.startswith("ReadSchema") and "ingest_seq" in line]
    assert ledger_scan and "description" not in ledger_scan[0]


def test_keep_last_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(tasks.ledger_balance(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_posting_has_no_single_partition_window(spark, sf001):
    plan = plan_of(tasks.post_double_entry(spark, sf001))
    assert "SinglePartition" not in plan
    assert "hashpartitioning(event_id" in plan


def test_silver_month_filter_prunes_partitions(spark, scratch):
    df = spark.createDataFrame([(1, 2024, m) for m in range(1, 13)],
                               "id int, year int, month int")
    write_partitioned(df, f"{scratch}/silver")
    plan = plan_of(read_silver(spark, f"{scratch}/silver").where(F.col("month") == 3))
    assert "PartitionFilters: [isnotnull(month" in plan


def test_refresh_summary_is_bounded_by_masters_and_months(spark, sf001):
    from tallyspark.operators import reports
    gold = tasks.gold_star(spark, sf001)
    lines = gold.fact.count()
    summary = reports.summarize_fact(gold.fact)
    months = gold.fact.select(F.trunc("entry_date", "month")).distinct().count()
    groups = summary.count()
    assert groups < lines
    assert groups <= months * gold.accounts.count() * gold.entities.count() \
        * (gold.cost_centers.count() + 1)
    assert summary.agg(F.sum("line_count")).first()[0] == lines


def test_reconciliation_reads_the_ledger_once(spark, sf001):
    plan = plan_of(tasks.report_reconciliation(spark, sf001))
    assert "journal_lines" not in plan


def test_masters_are_broadcast_by_their_size(spark, sf0001):
    chart = spark.read.parquet(f"{sf0001}/gl_accounts.parquet").select("account_code")
    lines = spark.read.parquet(f"{sf0001}/journal_lines.parquet")
    assert "BroadcastHashJoin" in plan_of(lines.join(chart, "account_code"))
