"""Later deliveries, re-dated lines and drifting files. All ledger lines here
are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import audit
from tallyspark.plans.gold_build import GOLD_TABLES, gold_star_build
from tallyspark.plans.incremental import silver_upsert_by_load
from tallyspark.schemas import BRONZE_LEDGER
from tallyspark.sources.bronze import SchemaDriftError, read_bronze
from tallyspark.sources.silver import read_silver
from tallyspark.sources.sinks import export_json_records, read_csv, write_csv
from tallyspark.streaming.ledger_streams import (
    balance_by_entity_day,
    bronze_stream,
    pnl_by_month,
    start_silver_ingest,
)


def line(entry, date="2024-01-05", seq=1, loaded=(2024, 3, 1, 2), account="4.1", side="CREDIT"):
    return (entry, 1, date, f"{date} 10:00:00", "LE-1", "CC-1", account, "n", "INCOME_STATEMENT",
            "INGRESOS", side, "USD", 5.0, 1.0, 5.0, "DOC", "d", seq, dt.datetime(*loaded))


def bronze(spark, *lines):
    return spark.createDataFrame(list(lines), BRONZE_LEDGER)


def test_second_delivery_of_a_day_is_merged(spark, scratch):
    early, late = line("GL-1"), line("GL-2", loaded=(2024, 3, 1, 4))
    args = f"{scratch}/silver", f"{scratch}/loads"
    silver_upsert_by_load(spark, bronze(spark, early), *args)
    got = silver_upsert_by_load(spark, bronze(spark, early, late), *args)
    assert sorted(r.entry_id for r in got.collect()) == ["GL-1", "GL-2"]


def test_moved_line_is_stored_once_under_dynamic_overwrite(spark, scratch):
    args = f"{scratch}/silver", f"{scratch}/loads"
    first, other = line("GL-1"), line("GL-2")
    moved = line("GL-1", "2024-02-05", 2, (2024, 3, 2, 2))
    again = line("GL-3", "2024-02-06", 3, (2024, 3, 3, 2))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for rows in ([first, other], [first, other, moved], [first, other, moved, again]):
            got = silver_upsert_by_load(spark, bronze(spark, *rows), *args)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert sorted((r.entry_id, r.month) for r in got.collect()) == [("GL-1", 2), ("GL-2", 1), ("GL-3", 2)]


def test_monitors_forget_lines_that_left_a_month(spark, scratch):
    chart = spark.createDataFrame([("4.1", "INGRESOS", "INCOME_STATEMENT"), ("1.1", "ACTIVO", "BALANCE_SHEET")],
                                  "account_code string, financial_class string, statement string")
    files = [bronze(spark, line("GL-1"), line("GL-2", "2024-03-05")),
             bronze(spark, line("GL-1", "2024-02-05", 2), line("GL-2", "2024-03-05", 2, account="1.1"))]
    for k, rows in enumerate(files):
        rows.write.parquet(f"{scratch}/in/{k}")
        os.utime(f"{scratch}/in/{k}", (1_000_000 + k, 1_000_000 + k))
    start_silver_ingest(
        spark, bronze_stream(spark, f"{scratch}/in/*", 1), f"{scratch}/silver", f"{scratch}/ckpt",
        monitors={f"{scratch}/days": balance_by_entity_day, f"{scratch}/pnl": pnl_by_month(chart)}).awaitTermination()
    days = read_silver(spark, f"{scratch}/days").collect()
    assert sorted(str(r.entry_date) for r in days) == ["2024-02-05", "2024-03-05"]
    assert [r.year_month for r in read_silver(spark, f"{scratch}/pnl").collect()] == ["2024-02"]


def test_csv_keeps_every_row_under_a_record_limit(spark, scratch):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "3")
    try:
        write_csv(spark.range(10).coalesce(1), f"{scratch}/csv")
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert read_csv(spark, f"{scratch}/csv", spark.range(1).schema).count() == 10


def test_csv_of_one_task_is_split_into_files_with_headers(spark, scratch):
    write_csv(spark.range(10).coalesce(1), f"{scratch}/csv", rows_per_file=4)
    files = [open(f"{scratch}/csv/{f}", encoding="utf-8").read() for f in sorted(os.listdir(f"{scratch}/csv")) if f.startswith("part-")]
    assert files == ["id\n0\n1\n2\n3\n", "id\n4\n5\n6\n7\n", "id\n8\n9\n"]
    assert sorted(r.id for r in read_csv(spark, f"{scratch}/csv", spark.range(1).schema).collect()) == [*range(10)]


def test_json_keeps_null_fields(spark, scratch):
    export_json_records(spark.sql("SELECT 1 AS a, CAST(NULL AS INT) AS margin").coalesce(1), f"{scratch}/json")
    assert spark.read.text(f"{scratch}/json").first()[0] == '{"a":1,"margin":null}'


@pytest.mark.parametrize("change", [
    lambda df: df.drop("description"),
    lambda df: df.withColumnRenamed("description", "note"),
    lambda df: df.withColumn("line_number", F.col("line_number").cast("string")),
])
def test_drift_in_a_later_file_is_refused(spark, scratch, change):
    good = bronze(spark, line("GL-1")).coalesce(1)
    good.write.parquet(f"{scratch}/ledger")
    change(good).write.mode("append").parquet(f"{scratch}/ledger")
    with pytest.raises(SchemaDriftError):
        read_bronze(spark, f"{scratch}/ledger")


def test_tolerance_keeps_its_scale(spark):
    lines = spark.sql("SELECT 'e' AS entry_id, 'DEBIT' AS entry_type, CAST(0.01 AS DECIMAL(18,2)) AS amount_usd")
    assert not audit.ledger_balance(lines, "0.005").first().passed
    assert audit.unbalanced_entries(lines, "0.005").count() == 1


def test_failed_gate_leaves_the_published_tables(spark, scratch, sf0001):
    from tallyspark import tasks
    masters = [spark.read.parquet(f"{sf0001}/{n}.parquet") for n in ("gl_accounts", "legal_entities", "cost_centers")]
    silver = tasks.silver(spark, sf0001)
    gold_star_build(spark, silver, *masters, "gold_gate_test", location=f"{scratch}/gold")
    before = {t: spark.table(f"gold_gate_test.{t}").count() for t in GOLD_TABLES}
    broken = silver.limit(50).union(silver.limit(50))
    with pytest.raises(audit.QualityGateError):
        gold_star_build(spark, broken, *masters, "gold_gate_test", gate=True)
    assert {t: spark.table(f"gold_gate_test.{t}").count() for t in GOLD_TABLES} == before
    assert spark.table("gold_gate_test.quality_findings").where("not passed").count() > 0
