"""Sets of tables that change at once, the index of ledger lines, and Gold kept
current load by load. All ledger lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import reports
from tallyspark.operators.cleanse import silver_ledger
from tallyspark.plans import gold_build, gold_refresh
from tallyspark.plans.incremental import applied_loads, silver_upsert_by_load
from tallyspark.plans.line_index import LineIndex
from tallyspark.schemas import BRONZE_LEDGER


def line(entry, date="2024-01-05", seq=1, account="4.1", side="CREDIT", entity="LE-1", load=1, amount=5.0):
    return (entry, 1, date, f"{date} 10:00:00", entity, None, account, "n", "INCOME_STATEMENT", "INGRESOS", side, "USD",
            amount, 1.0, amount, "DOC", "d", seq, dt.datetime(2024, 3, load))


def bronze(spark, *rows):
    return spark.createDataFrame(list(rows), BRONZE_LEDGER)


def numbers(spark, tag, ids):
    return spark.createDataFrame([(i, tag, i % 3) for i in ids], "id long, tag string, part int")


def test_a_small_load_reads_only_its_part_of_the_index(spark, scratch):
    index = LineIndex(spark, f"{scratch}/index", digits=2)
    stored = silver_ledger(bronze(spark, *(line(f"GL-2024-{k:08d}", f"2024-0{1 + k % 6}-05") for k in range(0, 3000, 10))))
    assert len(index.add(stored)) == 3

    def files():
        return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
                for d, _, names in os.walk(f"{scratch}/index/lines") for f in names if f.endswith(".parquet")}

    before = files()
    assert len(before) == 30
    moved = silver_ledger(bronze(spark, line("GL-2024-00000010", "2024-09-05", 2)))
    assert sorted(index.add(moved)) == [(2024, 5), (2024, 9)]
    assert len(files()) == 31 and before.items() <= files().items()


def test_rows_that_arrive_late_for_a_logged_load_are_merged(spark, scratch):
    args = (f"{scratch}/silver", f"{scratch}/state")
    silver_upsert_by_load(spark, bronze(spark, line("GL-1")), *args)
    grown = bronze(spark, line("GL-1"), line("GL-2"))
    assert silver_upsert_by_load(spark, grown, *args).count() == 2
    assert list(applied_loads(spark, args[1]).values()) == [2]


def test_a_night_with_many_moments_of_arrival_is_one_load(spark, scratch):
    # every line of the night arrived at a moment of its own
    first = [line(f"GL-{k}")[:-1] + (dt.datetime(2024, 3, 1, 2, k // 60, k % 60),) for k in range(300)]
    args = (f"{scratch}/silver", f"{scratch}/state")
    assert silver_upsert_by_load(spark, bronze(spark, *first, line("GL-300", load=2)), *args, max_batches=1).count() == 300
    assert applied_loads(spark, args[1]) == {first[-1][-1]: 300}
    assert silver_upsert_by_load(spark, bronze(spark, *first, line("GL-300", load=2)), *args).count() == 301


def test_staged_months_are_written_in_few_files(spark, scratch):
    rows = [line(f"GL-{k}", f"2024-0{1 + k % 3}-05") for k in range(600)]
    args = (f"{scratch}/silver", f"{scratch}/state")
    silver_upsert_by_load(spark, bronze(spark, line("GL-0")), *args)
    silver_upsert_by_load(spark, bronze(spark, *(r[:-1] + (dt.datetime(2024, 3, 2),) for r in rows)).repartition(16), *args)
    staged = [f for _, _, names in os.walk(f"{args[1]}/_staging/months") for f in names if f.endswith(".parquet")]
    assert len(staged) == 3


@pytest.fixture()
def masters(spark):
    return (spark.createDataFrame([("4.1", "Sales", "INCOME_STATEMENT", "INGRESOS", None, "CREDIT"),
                                   ("6.1", "Rent", "INCOME_STATEMENT", "GASTOS", None, "DEBIT")],
                                  "account_code string, account_name string, statement string, financial_class string, "
                                  "subclass string, normal_balance string"),
            spark.createDataFrame([("LE-1", "One", "US", "USD", 1.0)],
                                  "entity_id string, entity_name string, country string, currency string, weight double"),
            spark.createDataFrame([("CC-1", "Office")], "cost_center_id string, cost_center_name string"))


def test_gold_after_every_load_equals_a_full_rebuild(spark, scratch, masters):
    loads = [[line("GL-1"), line("GL-2", "2024-02-05"), line("GL-3", "2024-02-06", account="6.1", side="DEBIT", amount=2.0)],
             # GL-1 is the only line of January and moves to February; GL-4 has unknown codes.
             [line("GL-1", "2024-02-07", 2, load=2), line("GL-4", "2024-05-01", account="9", side="OTHER", entity="?", load=2)],
             [line("GL-2", "2024-02-05", 3, load=3, amount=9.0)]]
    arrived, database = [], "gold_by_load_test"
    gold_build.gold_tables(spark, database, f"{scratch}/gold")
    for load in loads:
        arrived += load
        got = gold_refresh.gold_upsert_by_load(spark, bronze(spark, *arrived), *masters, database, f"{scratch}/silver",
                                               f"{scratch}/state")
        silver = silver_ledger(bronze(spark, *arrived))
        assert sorted(map(str, got.collect())) == sorted(map(str, reports.monthly_summary(silver).collect()))
        rebuilt = gold_build.build_star(silver, *masters)
        published = gold_build.published_star(spark, database)
        for name in ("fact", "accounts", "entities", "cost_centers", "calendar"):
            a, b = getattr(published, name), getattr(rebuilt, name)
            assert sorted(map(str, a.collect())) == sorted(map(str, b.select(*a.columns).collect())), name
        assert spark.table(f"{database}.fact_ledger").count() == published.fact.count()
        short = gold_refresh.summary_star(spark, database)
        for report in (reports.pnl_by_fiscal_year, reports.entity_performance):
            assert report(short).collect() == report(gold_build.build_star(silver, *masters, keep_codes=True)).collect()
    # Gold that was built as a whole is taken over, and the other way round.
    gold_build.gold_star_build(spark, silver.where("month = 2"), *masters, database)
    assert spark.table(f"{database}.fact_ledger").select(F.max("date_key")).first()[0] < 20240301
    gold_refresh.refresh_months(spark, f"{scratch}/silver", *masters, database, [(2024, 2)])
    assert spark.table(f"{database}.fact_ledger").count() == silver.count()


def test_gold_catches_up_after_a_stop_between_merge_and_publication(spark, scratch, masters, monkeypatch):
    database = "gold_stop_test"
    gold_build.gold_tables(spark, database, f"{scratch}/gold")
    args = (*masters, database, f"{scratch}/silver", f"{scratch}/state")
    gold_refresh.gold_upsert_by_load(spark, bronze(spark, line("GL-1"), line("GL-2")), *args)
    moved = bronze(spark, line("GL-1"), line("GL-2"), line("GL-1", "2024-04-07", 2, load=2), line("GL-2", "2024-04-08", 2, load=2))

    def stop(*_):
        raise RuntimeError("stopped before publication")

    monkeypatch.setattr(gold_refresh, "refresh_months", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        gold_refresh.gold_upsert_by_load(spark, moved, *args)
    assert [r.month for r in gold_refresh.summary_of(spark, database).collect()] == [1]
    monkeypatch.undo()
    assert [r.month for r in gold_refresh.gold_upsert_by_load(spark, moved, *args).collect()] == [4]


def test_gold_is_refreshed_once_for_a_night_with_many_moments_of_arrival(spark, scratch, masters):
    database = "gold_night_test"
    gold_build.gold_tables(spark, database, f"{scratch}/gold")
    night = [line(f"GL-{k}")[:-1] + (dt.datetime(2024, 3, 1, 2, 0, k),) for k in range(50)]
    got = gold_refresh.gold_upsert_by_load(spark, bronze(spark, *night), *masters, database, f"{scratch}/silver", f"{scratch}/state")
    assert [r.line_count for r in got.collect()] == [50]
    assert list(applied_loads(spark, f"{scratch}/state").values()) == [50]
