"""Settlement and aging of receivables, and the bridge from raw rows to reports.
All lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from tallyspark.operators import audit, receivables
from tallyspark.schemas import BRONZE_LEDGER, GL_ACCOUNTS, LEGAL_ENTITIES

COLUMNS = ("entity_id string, account_code string, currency_code string, entry_type string, entry_date date, "
           "timestamp timestamp_ntz, entry_id string, line_number int, amount_local decimal(18,2), "
           "exchange_rate_to_usd decimal(18,12)")


def item(entry, side, amount, day, rate="1", entity="E", account="1.1.07.01", number=1):
    date = dt.date(2024, 1, 1) + dt.timedelta(days=day)
    return (entity, account, "EUR", side, date, dt.datetime.combine(date, dt.time(9)), entry, number, Decimal(amount),
            Decimal(rate))


def settled(spark, rows):
    found = receivables.open_item_settlement(spark.createDataFrame(rows, COLUMNS)).collect()
    return {(r.invoice_entry_id, r.payment_entry_id): (r.settled_local, r.days_to_pay, r.fx_result_usd) for r in found}


def test_oldest_invoices_are_paid_first(spark):
    rows = [item("I1", "DEBIT", "100", 0, "1.10"), item("I2", "DEBIT", "50", 10, "1.10"), item("I3", "DEBIT", "9", 90),
            item("P1", "CREDIT", "120", 5, "1.2005"), item("P2", "CREDIT", "30", 12, "1"),
            item("X", "OTHER", "70", 1), item("Z", "DEBIT", "0", 1), item("C", "DEBIT", "7", 1, account="1.1.05.01")]
    assert settled(spark, rows) == {
        ("I1", "P1"): (Decimal("100.00"), 5, Decimal("10.05")),
        ("I2", "P1"): (Decimal("20.00"), -5, Decimal("2.01")),
        ("I2", "P2"): (Decimal("30.00"), 2, Decimal("-3.00"))}


@pytest.fixture()
def many_partitions(spark):
    """Keeps the small partitions of a sort apart, as large data would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("seed", range(3))
def test_settlement_over_many_partitions_equals_a_queue(spark, many_partitions, seed):
    made = random.Random(seed)
    rows = [item(f"N{k:03}", made.choice(["DEBIT", "CREDIT"]), made.choice(["1", "2.5", "40", "900"]), made.randrange(30),
                 entity=made.choice(["E", "E", "E", None])) for k in range(200)]
    expected = {}
    for entity in ("E", None):
        queue = {side: [[r[6], r[8]] for r in sorted((r for r in rows if r[0] == entity and r[3] == side),
                                                     key=lambda r: (r[4], r[6]))] for side in ("DEBIT", "CREDIT")}
        while queue["DEBIT"] and queue["CREDIT"]:
            invoice, payment = queue["DEBIT"][0], queue["CREDIT"][0]
            amount = min(invoice[1], payment[1])
            expected[invoice[0], payment[0]] = amount
            for side, first in (("DEBIT", invoice), ("CREDIT", payment)):
                first[1] -= amount
                if not first[1]:
                    queue[side].pop(0)
    assert {pair: amount for pair, (amount, _, _) in settled(spark, rows).items()} == expected


def test_age_of_what_is_owed(spark):
    rows = [item("I1", "DEBIT", "100", 0), item("I2", "DEBIT", "50", 40), item("P1", "CREDIT", "30", 45),
            item("P2", "CREDIT", "200", 100), item("F1", "CREDIT", "5", 100, entity="F")]
    found = receivables.receivables_aging_by_month(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {(r.entity_id, r.month_end.month): tuple(int(v) for v in r[4:]) for r in found} == {
        ("E", 1): (100, 100, 0, 0, 0, 0), ("E", 2): (120, 50, 70, 0, 0, 0), ("E", 3): (120, 0, 50, 70, 0, 0),
        ("E", 4): (0, 0, 0, 0, 0, 80), ("F", 4): (0, 0, 0, 0, 0, 5)}


def test_receivables_without_lines(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert receivables.open_item_settlement(none).count() == 0
    assert receivables.receivables_aging_by_month(none).count() == 0


def test_every_raw_row_is_accounted_for(spark):
    def line(seq, entry, usd, account="1.1", entity="E", number=1, date="2024-01-05"):
        return (entry, number, date, f"{date} 10:00:00", entity, "C", account, "n", "s", "c", "DEBIT", "USD", usd, 1.0, usd,
                "D", "d", seq, dt.datetime(2024, 2, 1))

    rows = [line(1, "A", 10.0), line(1, "A", 10.0), line(1, "A", 10.0), line(2, " A", 12.005, date="2024-02-01"),
            line(3, "B", 5.0, account=None), line(4, "C", 6.0, entity="F"), line(5, "D", 1.0, number=None),
            line(6, "D", 2.0, number=None, account=" 1.1 ")]
    found = audit.bronze_to_report_bridge(
        spark.createDataFrame(rows, BRONZE_LEDGER),
        spark.createDataFrame([("1.1 ", "n", "s", "c", None, "DEBIT"), ("1.1", "n", "s", "c", None, "DEBIT")], GL_ACCOUNTS),
        spark.createDataFrame([("E", "n", None, "USD", 1.0)], LEGAL_ENTITIES)).collect()
    assert {r.month: tuple(float(v) for v in r[2:]) for r in found} == {
        1: (7, 44.0, 2, 20.0, 2, 11.0, 2, 11.0, 1, 2.0), 2: (1, 12.01, 0, 0, 0, 0, 0, 0, 1, 12.01)}
