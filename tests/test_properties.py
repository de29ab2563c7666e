"""Laws the jobs must keep whatever the data: estimates within bounds,
arbitrary-row dedup keeps whole rows, reports reconcile, posting balances,
and results do not depend on the number of shuffle partitions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from conftest import table_dir
from tallyspark import tasks

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_entry_estimates_within_five_percent(spark, scale):
    source = table_dir(scale)
    approx = {(r.year, r.quarter): r for r in tasks.approx_partition_volume(spark, source).collect()}
    exact = (tasks.silver(spark, source).groupBy("year", "quarter")
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("entry_id").alias("e")).collect())
    assert len(approx) == len(exact)
    for r in exact:
        got = approx[(r.year, r.quarter)]
        assert got.line_count == r.n
        assert abs(got.entries_estimate - r.e) <= 0.05 * r.e


@pytest.mark.parametrize("scale", SCALES)
def test_dedup_any_keeps_one_whole_input_row_per_key(spark, scale):
    source = table_dir(scale)
    kept = tasks.dedup_any(spark, source)
    raw = tasks.bronze(spark, source).select("entry_id", "line_number", "amount_usd",
                                             "ingest_seq")
    keys = raw.select("entry_id", "line_number").distinct().count()
    assert kept.count() == keys
    assert kept.select("entry_id", "line_number").distinct().count() == keys
    raw_rows = {tuple(r) for r in raw.collect()}
    assert all(tuple(r) in raw_rows for r in kept.collect())


@pytest.mark.parametrize("scale", SCALES)
def test_reports_reconcile(spark, scale):
    source = table_dir(scale)
    for r in tasks.report_reconciliation(spark, source).collect():
        assert r.revenue_gap == 0 and r.expense_gap == 0


def test_pnl_by_entity_sums_to_pnl(spark, sf001):
    by_year = {r.fiscal_year: r for r in tasks.pnl_by_fiscal_year(spark, sf001).collect()}
    sums = (tasks.pnl_by_entity_year(spark, sf001).groupBy("fiscal_year")
            .agg(F.sum("revenue").alias("r"), F.sum("net_result").alias("n")).collect())
    assert {s.fiscal_year for s in sums} == set(by_year)
    for s in sums:
        assert s.r == by_year[s.fiscal_year].revenue and s.n == by_year[s.fiscal_year].net_result


def test_posting_balances_per_entry(spark, sf001):
    lines = tasks.post_double_entry(spark, sf001)
    per_event = lines.groupBy("event_id").agg(
        F.sum(F.when(F.col("entry_type") == "DEBIT", F.col("amount_usd"))).alias("d"),
        F.sum(F.when(F.col("entry_type") == "CREDIT", F.col("amount_usd"))).alias("c"),
        F.count(F.lit(1)).alias("n"))
    assert per_event.where("d <> c OR n <> 2").count() == 0


def test_numbers_are_one_to_n(spark, sf001):
    numbered = tasks.number_entries(spark, sf001)
    stats = numbered.agg(F.min("entry_number"), F.max("entry_number"),
                         F.count_distinct("entry_number"), F.count(F.lit(1))).first()
    assert stats[0] == 1 and stats[1] == stats[2] == stats[3]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = rows_of(tasks.entity_performance(spark, sf001))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = rows_of(tasks.entity_performance(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


@pytest.mark.parametrize("report", ["pnl_by_fiscal_year", "pnl_by_entity_year",
                                    "entity_performance", "entity_summary",
                                    "cost_center_expenses", "cost_center_expenses_by_month",
                                    "monthly_trend", "trial_balance_by_entity",
                                    "report_reconciliation"])
def test_reports_from_monthly_summary_equal_reports_from_lines(spark, report):
    from dataclasses import replace

    from tallyspark.operators import reports
    source = table_dir("odd")
    gold = tasks.gold_star(spark, source)
    summary = replace(gold, fact=reports.summarize_fact(gold.fact))
    fn = getattr(reports, report)
    assert rows_of(fn(summary)) == rows_of(fn(gold))


@pytest.mark.parametrize("name,table", [("conform_accounts", "gl_accounts"),
                                        ("conform_entities", "legal_entities"),
                                        ("conform_cost_centers", "cost_centers"),
                                        ("normalize_ledger_codes", "journal_lines")])
def test_cleansing_twice_changes_nothing(spark, name, table):
    from tallyspark.operators import cleanse
    raw = spark.read.parquet(os.path.join(table_dir("odd"), f"{table}.parquet"))
    once = getattr(cleanse, name)(raw)
    assert rows_of(getattr(cleanse, name)(once)) == rows_of(once)


def test_written_json_feed_equals_the_report(spark):
    source = table_dir("odd")
    assert rows_of(tasks.export_json_records(spark, source)) == \
        rows_of(tasks.pnl_by_fiscal_year(spark, source))
