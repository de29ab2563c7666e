"""Period-end jobs on small ledgers. All lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import cleanse, period_end
from tallyspark.plans.period_close import bronze_quarantine_load, fiscal_year_close, require_balance
from tallyspark.operators.audit import QualityGateError
from tallyspark.operators.star import Star, dim_accounts, fact_ledger
from tallyspark.schemas import BRONZE_LEDGER, GL_ACCOUNTS
from tallyspark.sources.silver import read_silver


def line(entry, number, account, side, usd, date="2024-01-05", seq=1, loaded="2024-01-06", currency="USD"):
    return (entry, number, date, f"{date} 10:00:00", "LE-1", "CC-1", account, "n", "s", "c", side, currency, usd, 1.0,
            usd, "DOC", "d", seq, dt.datetime.fromisoformat(loaded))


def ledger(spark, *lines):
    return spark.createDataFrame(list(lines), BRONZE_LEDGER)


@pytest.fixture(scope="module")
def chart(spark):
    return spark.createDataFrame([
        ("1.1.05.01", "Cash", "BALANCE_SHEET", "ACTIVO", None, "DEBIT"),
        ("3.3.01.01", "Retained", "BALANCE_SHEET", "PATRIMONIO", None, "CREDIT"),
        ("4.1", "Sales", "INCOME_STATEMENT", "INGRESOS", None, "CREDIT"),
        ("6.1", "Rent", "INCOME_STATEMENT", "GASTOS", None, "DEBIT")], GL_ACCOUNTS)


def sale(entry, date, usd=10.0, **more):
    return line(entry, 1, "1.1.05.01", "DEBIT", usd, date, **more), line(entry, 2, "4.1", "CREDIT", usd, date, **more)


def test_repeated_entries_name_their_predecessor(spark):
    turned = line("C", 1, "4.1", "CREDIT", 10.0, "2024-01-12"), line("C", 2, "1.1.05.01", "DEBIT", 10.0, "2024-01-12")
    twice = line("E", 1, "4.1", "CREDIT", 10.0), line("E", 2, "4.1", "CREDIT", 10.0), line("E", 3, "1.1.05.01", "DEBIT", 10.0)
    rows = ledger(spark, *sale("B", "2024-01-05"), *sale("A", "2024-01-05"), *turned, *sale("D", "2024-01-20"), *twice)
    got = period_end.repeated_entries_audit(cleanse.silver_ledger(rows)).collect()
    assert sorted((r.entry_id, r.previous_entry_id, r.days_apart, r.line_count, r.debit_usd) for r in got) == [
        ("B", "A", 0, 2, Decimal("10.00")), ("C", "B", 7, 2, Decimal("10.00"))]


def test_restatement_takes_the_version_known_at_the_close(spark, chart):
    rows = ledger(
        spark,
        line("A", 1, "4.1", "CREDIT", 10.0), line("A", 1, "4.1", "CREDIT", 12.0, seq=2, loaded="2024-02-11"),
        line("B", 1, "4.1", "CREDIT", 5.0), line("B", 1, "4.1", "CREDIT", 6.0, seq=3, loaded="2024-02-10 23:59:59"),
        # Moved to February after January had closed, and sent again unchanged.
        line("C", 1, "6.1", "DEBIT", 7.0), line("C", 1, "6.1", "DEBIT", 7.0, "2024-02-01", 4, "2024-02-20"),
        line("C", 1, "6.1", "DEBIT", 7.0, "2024-02-01", 4, "2024-02-20"))
    got = {r.month: r for r in period_end.period_restatement(rows, chart).collect()}
    assert [int(got[1][c]) for c in ("revenue_at_close", "revenue_now", "expenses_at_close", "expenses_now")] == [16, 18, 7, 0]
    assert [int(got[2][c]) for c in ("revenue_at_close", "revenue_now", "expenses_at_close", "expenses_now")] == [0, 0, 7, 7]


def test_faulty_entries_are_held_back_whole(spark, chart, scratch):
    rows = ledger(spark, *sale("A", "2024-01-05"), *sale("B", "2024-02-30"), *sale("C", "2024-1-05"),
                  line("D", 1, "4.1", "DEBIT", 1.0), line("D", None, "9.9", "CREDIT", 2.0))
    fate = bronze_quarantine_load(spark, rows, chart, f"{scratch}/silver", f"{scratch}/held").collect()
    assert sorted({(r.entry_id, r.accepted, r.reasons) for r in fate}) == [
        ("A", True, None), ("B", False, "invalid_date"), ("C", False, "invalid_date"),
        ("D", False, "missing_value,unknown_account,unbalanced")]
    assert len(fate) == 8
    assert read_silver(spark, f"{scratch}/silver").count() == 2


def test_year_close_balances_and_a_rerun_replaces_it(spark, chart, scratch):
    silver = cleanse.silver_ledger(ledger(spark, *sale("A", "2023-05-05", 30.0), *sale("B", "2024-05-05", 10.0),
                                          line("C", 1, "6.1", "DEBIT", 25.0, "2024-06-01")))
    star = Star(fact=fact_ledger(cleanse.stage_ledger(silver), keep_codes=True), accounts=dim_accounts(chart),
                entities=None, cost_centers=None, calendar=None)
    for _ in range(2):
        got = fiscal_year_close(spark, star, f"{scratch}/close")
    assert sorted((r.fiscal_year, r.account_code, r.entry_type, int(r.amount_usd)) for r in got.collect()) == [
        ("FY2023", "3.3.01.01", "CREDIT", 30), ("FY2023", "4.1", "DEBIT", 30),
        ("FY2024", "3.3.01.01", "DEBIT", 15), ("FY2024", "4.1", "DEBIT", 10), ("FY2024", "6.1", "CREDIT", 25)]
    with pytest.raises(QualityGateError):
        require_balance(got.where("account_code <> '6.1'"), ["fiscal_year"], "closing entries")


def test_missing_closing_rate_fails(spark, chart):
    silver = cleanse.silver_ledger(ledger(spark, *sale("A", "2024-01-05", currency="EUR")))
    rates = spark.createDataFrame([(dt.date(2024, 1, 31), "USD", Decimal(1))],
                                  "rate_date date, currency string, rate_to_usd decimal(18,12)")
    with pytest.raises(Exception, match="no closing rate for EUR"):
        period_end.closing_rate_translation(silver, chart, rates).collect()
    known = rates.withColumns({"currency": F.lit("EUR"), "rate_to_usd": F.lit("1.0005").cast("decimal(18,12)")})
    row, = period_end.closing_rate_translation(silver, chart, rates.union(known)).collect()
    assert (row.translated_usd, row.adjustment) == (Decimal("10.01"), Decimal("0.01"))


def test_annual_plans_are_earned_in_twelve_months(spark):
    rows = [("E", "CREDIT", "4.1.03.01", "100.00", "2023-01-31"), ("E", "DEBIT", "4.1.03.01", "0.06", "2023-02-01"),
            ("E", "CREDIT", "4.1.03.01", "12.00", "2025-01-05"), ("E", "OTHER", "4.1.03.01", "9.00", "2023-01-01")]
    silver = spark.createDataFrame(rows, "entity_id string, entry_type string, account_code string, amount string, day string") \
        .selectExpr("*", "cast(amount as decimal(18,2)) as amount_usd", "cast(day as date) as entry_date")
    found = {r.year_month: tuple(float(x) for x in r[-3:]) for r in period_end.revenue_recognition_by_month(silver).collect()}
    assert len(found) == 36 and found["2023-01"] == (100.0, 8.33, 91.67)
    assert found["2023-02"] == (-0.06, 8.32, 83.29) and found["2023-12"] == (0.0, 8.36, 0.05)
    assert found["2024-06"] == (0.0, 0.0, 0.0) and found["2025-12"] == (0.0, 1.0, 0.0)
