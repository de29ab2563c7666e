"""Loads, writers and streams: round trips, partition semantics, restarts
and arrival order."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import rows_of
from conftest import table_dir
from tallyspark.operators import cleanse
from tallyspark.plans.incremental import silver_upsert_by_load
from tallyspark.plans.silver_load import bronze_to_silver_load
from tallyspark.schemas import BRONZE_LEDGER, SILVER_COLUMNS
from tallyspark.sources.bronze import read_bronze
from tallyspark.sources.catalog import register_table
from tallyspark.sources.silver import read_silver
from tallyspark.sources.sinks import (
    export_json_records,
    overwrite_table,
    read_csv,
    read_json_records,
    write_csv,
    write_partitioned,
)
from tallyspark.streaming.ledger_streams import (
    balance_by_entity_day,
    bronze_stream,
    start_silver_ingest,
)


@pytest.fixture(scope="module")
def odd_bronze(spark):
    odd = table_dir("odd")
    return read_bronze(spark, f"{odd}/journal_lines.parquet")


@pytest.fixture(scope="module")
def full_silver(odd_bronze):
    return rows_of(cleanse.silver_ledger(odd_bronze).select(*SILVER_COLUMNS))


def test_csv_round_trip_keeps_every_value(spark, scratch):
    # made-up awkward text: commas, quotes, line breaks, padding, empty vs null
    values = ["a,b", 'say "hi"', "two\nlines", "  padded\t", "\u00a0nbsp", "", None, "ñandú €"]
    rows = list(enumerate(values))
    df = spark.createDataFrame(rows, "i long, v string")
    write_csv(df, f"{scratch}/csv")
    back = read_csv(spark, f"{scratch}/csv", df.schema)
    assert rows_of(back) == rows_of(df)


def test_ledger_csv_round_trip(spark, scratch, odd_bronze):
    write_csv(odd_bronze, f"{scratch}/ledger")
    assert rows_of(read_csv(spark, f"{scratch}/ledger", BRONZE_LEDGER)) == rows_of(odd_bronze)


def test_json_records_round_trip(spark, scratch):
    df = spark.createDataFrame([("FY2024", "12.30"), ("FY2025", "-0.05")],
                               "fiscal_year string, revenue string").withColumn(
        "revenue", F.col("revenue").cast("decimal(38,2)"))
    export_json_records(df, f"{scratch}/json")
    text = "".join(open(os.path.join(f"{scratch}/json", f), encoding="utf-8").read()
                   for f in os.listdir(f"{scratch}/json") if f.endswith(".json"))
    assert '"revenue":12.30' in text
    assert rows_of(read_json_records(spark, f"{scratch}/json", df.schema)) == rows_of(df)


def _month_rows(spark, month, ids):
    return spark.createDataFrame([(i, 2024, month) for i in ids], "id int, year int, month int")


def test_dynamic_write_keeps_untouched_months_and_overwrite_removes_them(spark, scratch):
    write_partitioned(_month_rows(spark, 1, [1, 2]).union(_month_rows(spark, 2, [3])),
                      f"{scratch}/dyn")
    write_partitioned(_month_rows(spark, 2, [4]), f"{scratch}/dyn")
    assert sorted(r.id for r in read_silver(spark, f"{scratch}/dyn").collect()) == [1, 2, 4]
    overwrite_table(_month_rows(spark, 1, [1, 2]).union(_month_rows(spark, 2, [3])),
                    f"{scratch}/static")
    overwrite_table(_month_rows(spark, 2, [4]), f"{scratch}/static")
    assert sorted(r.id for r in read_silver(spark, f"{scratch}/static").collect()) == [4]


def test_register_table_is_idempotent(spark, scratch):
    write_partitioned(_month_rows(spark, 1, [1, 2]).union(_month_rows(spark, 3, [3])),
                      f"{scratch}/reg")
    register_table(spark, "reg_test_table", f"{scratch}/reg")
    table = register_table(spark, "reg_test_table", f"{scratch}/reg")
    assert table.count() == 3
    assert sorted(r.month for r in table.select("month").distinct().collect()) == [1, 3]
    spark.sql("DROP TABLE reg_test_table")


def test_silver_load_round_trip(spark, scratch, full_silver):
    odd = table_dir("odd")
    stored = bronze_to_silver_load(spark, f"{odd}/journal_lines.parquet", f"{scratch}/silver",
                                   audit_path=f"{scratch}/audit")
    assert rows_of(stored) == full_silver
    report = spark.read.parquet(f"{scratch}/audit/dedup_report").first()
    assert report.rows_read - report.rows_kept == report.duplicates_removed


def test_upsert_by_load_equals_full_rebuild_with_restart_and_replay(
        spark, scratch, odd_bronze, full_silver):
    silver_path, state = f"{scratch}/silver", f"{scratch}/loads"
    # stop after two merges, as an interrupted run would
    silver_upsert_by_load(spark, odd_bronze, silver_path, state, loads_per_batch=300,
                          max_batches=2)
    # replaying already applied loads changes nothing
    early = odd_bronze.where(F.col("loaded_at") < F.lit("2022-01-01").cast("timestamp_ntz"))
    from tallyspark.plans.incremental import merge_into_silver
    merge_into_silver(spark, early, silver_path)
    resumed = silver_upsert_by_load(spark, odd_bronze, silver_path, state, loads_per_batch=300)
    assert rows_of(resumed) == full_silver


def _shuffled_files(spark, df, folder, parts=6):
    ids = df.withColumn("_part", (F.rand(7) * parts).cast("int"))
    order = list(range(parts))
    random.Random(3).shuffle(order)
    for rank, p in enumerate(order):
        ids.where(F.col("_part") == p).drop("_part").write.parquet(f"{folder}/f{rank}")
        os.utime(f"{folder}/f{rank}", (1_000_000 + rank, 1_000_000 + rank))
    return f"{folder}/f*"


def _arrival_files(spark, events, folder, parts=5):
    """Events split into files by arrival time, oldest first, as a landing
    folder receives them."""
    ranked = events.withColumn("_part", F.ntile(parts).over(
        Window.orderBy("received_at", "event_id")))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").write.parquet(f"{folder}/f{p}")
        os.utime(f"{folder}/f{p}", (1_000_000 + p, 1_000_000 + p))
    return f"{folder}/f*"


def test_stream_ingest_restarts_and_matches_batch(spark, scratch, odd_bronze, full_silver):
    source = _shuffled_files(spark, odd_bronze, f"{scratch}/landing")
    silver_path, ckpt = f"{scratch}/silver", f"{scratch}/ckpt"
    monitors = {f"{scratch}/balance": balance_by_entity_day}
    stream = bronze_stream(spark, source, max_files_per_trigger=1)
    q = start_silver_ingest(spark, stream, silver_path, ckpt, monitors=monitors,
                            available_now=False)
    q.processAllAvailable()
    q.stop()
    # restart from the checkpoint: nothing new, nothing counted twice
    q = start_silver_ingest(spark, bronze_stream(spark, source, max_files_per_trigger=2),
                            silver_path, ckpt, monitors=monitors)
    q.awaitTermination()
    assert rows_of(read_silver(spark, silver_path).select(*SILVER_COLUMNS)) == full_silver
    balance = spark.read.parquet(f"{scratch}/balance").drop("year", "month")
    expected = balance_by_entity_day(spark, cleanse.silver_ledger(odd_bronze)).drop("year",
                                                                                   "month")
    assert rows_of(balance.select(*expected.columns)) == rows_of(expected)


def test_stale_version_arriving_late_does_not_win(spark, scratch):
    def row(seq, amount):
        return ("GL-1", 1, "2024-01-05", "2024-01-05 10:00:00", "LE-1", "CC-1", "1.1", "n",
                "BALANCE_SHEET", "ACTIVO", "DEBIT", "USD", amount, 1.0, amount, "DOC", "d", seq,
                dt.datetime(2024, 1, 6))
    newer = spark.createDataFrame([row(5, 20.0)], BRONZE_LEDGER)
    older = spark.createDataFrame([row(3, 10.0)], BRONZE_LEDGER)
    newer.write.parquet(f"{scratch}/in/a")
    os.utime(f"{scratch}/in/a", (1_000_000, 1_000_000))
    older.write.parquet(f"{scratch}/in/b")
    q = start_silver_ingest(spark, bronze_stream(spark, f"{scratch}/in/*", 1),
                            f"{scratch}/s", f"{scratch}/c")
    q.awaitTermination()
    got = read_silver(spark, f"{scratch}/s").collect()
    assert len(got) == 1 and float(got[0].amount_usd) == 20.0


def test_csv_quotes_padded_and_empty_text(spark, scratch):
    # made-up values: padded with a space, a tab and a no-break space
    df = spark.createDataFrame([(1, " a"), (2, "b\t"), (3, "c "), (4, ""), (5, None), (6, "d")],
                               "i int, v string")
    write_csv(df.coalesce(1), f"{scratch}/q")
    [name] = [f for f in os.listdir(f"{scratch}/q") if f.startswith("part-")]
    text = open(f"{scratch}/q/{name}", encoding="utf-8").read()
    assert text == 'i,v\n1," a"\n2,"b\t"\n3,"c "\n4,""\n5,\n6,d\n'


def test_load_dedup_report_equals_the_key_count(spark, scratch):
    from tallyspark.operators import audit
    odd = table_dir("odd")
    bronze_to_silver_load(spark, f"{odd}/journal_lines.parquet", f"{scratch}/silver",
                          audit_path=f"{scratch}/audit")
    written = rows_of(spark.read.parquet(f"{scratch}/audit/dedup_report"))
    raw = read_bronze(spark, f"{odd}/journal_lines.parquet")
    assert written == rows_of(audit.dedup_report(cleanse.normalize_ledger_codes(raw)))


def test_upsert_recovers_from_a_stop_while_replacing_months(
        spark, scratch, odd_bronze, full_silver, monkeypatch):
    from tallyspark.plans import incremental
    silver_path, state = f"{scratch}/silver", f"{scratch}/loads"
    incremental.silver_upsert_by_load(spark, odd_bronze, silver_path, state,
                                      loads_per_batch=400, max_batches=2)
    real_apply = incremental.Staging.apply

    def stop_after_one_month(self, target):
        staged = read_silver(spark, self.data)
        months = sorted(tuple(r) for r in staged.select("year", "month").distinct().collect())
        write_partitioned(staged.where(incremental.in_months(months[:1])), target)
        raise RuntimeError("stopped while replacing months")

    monkeypatch.setattr(incremental.Staging, "apply", stop_after_one_month)
    with pytest.raises(RuntimeError, match="stopped"):
        incremental.silver_upsert_by_load(spark, odd_bronze, silver_path, state,
                                          loads_per_batch=400)
    monkeypatch.setattr(incremental.Staging, "apply", real_apply)
    resumed = incremental.silver_upsert_by_load(spark, odd_bronze, silver_path, state,
                                                loads_per_batch=400)
    assert rows_of(resumed) == full_silver


def test_files_per_partition_spreads_each_month(spark, scratch):
    df = spark.range(400).select((F.col("id") % 2 + 1).cast("int").alias("month"),
                                 F.lit(2024).alias("year"), "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_partitioned(df, f"{scratch}/spread", files_per_partition=3)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for month in (1, 2):
        folder = f"{scratch}/spread/year=2024/month={month}"
        assert 1 < len([f for f in os.listdir(folder) if f.endswith(".parquet")]) <= 3
    assert read_silver(spark, f"{scratch}/spread").count() == 400


def test_line_moving_to_another_month_leaves_its_old_month(spark, scratch):
    from tallyspark.plans.incremental import Staging, merge_into_silver

    def row(seq, date):
        # a made-up ledger line whose later version is re-dated a month later
        return ("GL-9", 1, date, f"{date} 10:00:00", "LE-1", "CC-1", "1.1", "n",
                "BALANCE_SHEET", "ACTIVO", "DEBIT", "USD", 5.0, 1.0, 5.0, "DOC", "d", seq,
                dt.datetime(2024, 3, 1))
    other = ("GL-8", 1, "2024-02-03", "2024-02-03 09:00:00", "LE-1", "CC-1", "1.1", "n",
             "BALANCE_SHEET", "ACTIVO", "CREDIT", "USD", 5.0, 1.0, 5.0, "DOC", "d", 1,
             dt.datetime(2024, 3, 1))
    staging = Staging(spark, f"{scratch}/staging")
    merge_into_silver(spark, spark.createDataFrame([row(1, "2024-01-15"), other], BRONZE_LEDGER),
                      f"{scratch}/silver", staging=staging, step="1")
    touched = merge_into_silver(spark, spark.createDataFrame([row(2, "2024-02-10")],
                                                             BRONZE_LEDGER),
                                f"{scratch}/silver", staging=staging, step="2")
    assert sorted(touched) == [(2024, 1), (2024, 2)]
    got = sorted((r.entry_id, r.month, r.ingest_seq)
                 for r in read_silver(spark, f"{scratch}/silver").collect())
    assert got == [("GL-8", 2, 1), ("GL-9", 2, 2)]


def test_refresh_over_published_gold_equals_refresh_over_working_star(spark, scratch):
    from tallyspark import tasks
    from tallyspark.plans.gold_build import gold_star_build, published_star
    from tallyspark.plans.reports_refresh import financial_reports_refresh
    odd = table_dir("odd")
    masters = [spark.read.parquet(f"{odd}/{n}.parquet")
               for n in ("gl_accounts", "legal_entities", "cost_centers")]
    gold_star_build(spark, tasks.silver(spark, odd), *masters, "gold_refresh_test",
                    location=f"{scratch}/gold")
    published = financial_reports_refresh(spark, published_star(spark, "gold_refresh_test"),
                                          f"{scratch}/a")
    working = financial_reports_refresh(spark, tasks.gold_star(spark, odd), f"{scratch}/b")
    assert rows_of(published) == rows_of(working)
    for feed in ("entity_performance", "cost_center_expenses", "entity_summary"):
        assert sorted(os.listdir(f"{scratch}/a/feeds/{feed}")) != []
        a = spark.read.json(f"{scratch}/a/feeds/{feed}")
        b = spark.read.json(f"{scratch}/b/feeds/{feed}")
        assert rows_of(a.select(*sorted(a.columns))) == rows_of(b.select(*sorted(b.columns)))
