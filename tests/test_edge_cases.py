"""Small hand-built inputs for the rules that are easy to get wrong: exact
rounding, Unicode stripping, keep-last, calendar bounds, unknown sides,
failing lookups and entry numbering."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyspark.functions import line_key, to_money, ustrip
from tallyspark.operators import audit, cleanse, posting, reports, star
from tallyspark.schemas import BRONZE_LEDGER
from tallyspark.sources.bronze import SchemaDriftError, read_bronze


def _bronze_row(**kw):
    """A made-up Bronze ledger line for the test; keywords override fields."""
    base = dict(entry_id="GL-2024-00000001", line_number=1, entry_date="2024-01-07",
                timestamp="2024-01-07 10:00:00", entity_id="LE-1", cost_center_id="CC-1",
                account_code="4.1.01.01", account_name="Ventas", financial_statement="INCOME_STATEMENT",
                financial_class="INGRESOS", entry_type="DEBIT", currency_code="USD",
                amount_local=10.0, exchange_rate_to_usd=1.0, amount_usd=10.0,
                document_reference="DOC-2401-000001", description="x", ingest_seq=1,
                loaded_at=dt.datetime(2024, 1, 8, 2, 0))
    base.update(kw)
    return tuple(base[f.name] for f in BRONZE_LEDGER.fields)


def test_money_rounds_half_up_from_shortest_text(spark):
    df = spark.createDataFrame([(0.125,), (1.005,), (-0.125,), (2.675,)], "x double")
    got = [r[0] for r in df.select(to_money("x")).collect()]
    assert got == [Decimal("0.13"), Decimal("1.01"), Decimal("-0.13"), Decimal("2.68")]


def test_inverted_quote_keeps_twelve_places(spark):
    quotes = spark.createDataFrame([(dt.date(2024, 1, 1), "COP", 3950.0)],
                                   "rate_date date, currency string, quote double")
    bounds = spark.createDataFrame([("COP", 3500.0, 5000.0, True)],
                                   "currency string, low double, high double, inverted boolean")
    rates = {r.currency: r.rate_to_usd for r in
             posting.normalize_fx_rates(quotes, bounds).collect()}
    assert rates == {"COP": Decimal("0.000253164557"), "USD": Decimal("1.000000000000")}


def test_quotes_are_clamped_to_bounds(spark):
    quotes = spark.createDataFrame([(dt.date(2024, 1, 1), "EUR", 2.0),
                                    (dt.date(2024, 1, 2), "EUR", 0.5)],
                                   "rate_date date, currency string, quote double")
    bounds = spark.createDataFrame([("EUR", 1.0, 1.2, False)],
                                   "currency string, low double, high double, inverted boolean")
    got = sorted((r.rate_date, r.rate_to_usd) for r in
                 posting.normalize_fx_rates(quotes, bounds).where("currency = 'EUR'").collect())
    assert [g[1] for g in got] == [Decimal("1.2"), Decimal("1.0")]


def test_quote_without_bounds_fails(spark):
    quotes = spark.createDataFrame([(dt.date(2024, 1, 1), "JPY", 150.0)],
                                   "rate_date date, currency string, quote double")
    bounds = spark.createDataFrame([("EUR", 1.0, 1.2, False)],
                                   "currency string, low double, high double, inverted boolean")
    with pytest.raises(Exception, match="no FX bounds"):
        posting.normalize_fx_rates(quotes, bounds).collect()


def test_strip_removes_unicode_space_and_keeps_null(spark):
    # made-up ids padded with a tab, a no-break space and an ideographic space
    df = spark.createDataFrame([("\t LE-1 ",), ("　LE 2 ",), (None,)], "v string")
    assert [r[0] for r in df.select(ustrip("v")).collect()] == ["LE-1", "LE 2", None]


def test_keep_last_after_normalizing_padded_key(spark):
    rows = [_bronze_row(entry_id=" GL-1", amount_usd=5.0, ingest_seq=1),
            _bronze_row(entry_id="GL-1 ", amount_usd=7.0, ingest_seq=2)]
    silver = cleanse.silver_ledger(spark.createDataFrame(rows, BRONZE_LEDGER)).collect()
    assert len(silver) == 1 and silver[0].amount_usd == Decimal("7.00")
    assert silver[0].entry_id == "GL-1"


def test_keep_last_is_idempotent(spark, sf0001):
    raw = read_bronze(spark, f"{sf0001}/journal_lines.parquet")
    once = cleanse.dedup_keep_last(raw)
    assert sorted(once.collect(), key=repr) == sorted(cleanse.dedup_keep_last(once).collect(), key=repr)


def test_date_parts_of_a_sunday(spark):
    cal = star.dim_calendar(spark, "2024-01-07", "2024-01-07").first()
    assert (cal.day_name, cal.day_of_week, cal.is_weekend, cal.fiscal_year,
            cal.fiscal_quarter, cal.date_key) == ("Sunday", 0, True, "FY2024", "Q1-2024",
                                                  20240107)


def test_calendar_bounds(spark):
    assert star.dim_calendar(spark, "2024-01-01", "2026-12-31").count() == 1096
    with pytest.raises(ValueError):
        star.dim_calendar(spark, "2025-01-01", "2024-01-01")


def test_unparseable_date_fails(spark):
    df = spark.createDataFrame([_bronze_row(entry_date="2024-02-30")], BRONZE_LEDGER)
    with pytest.raises(Exception, match="unparseable date"):
        cleanse.cast_ledger_types(df).collect()


def test_bronze_with_missing_column_is_refused(spark, scratch):
    df = spark.createDataFrame([_bronze_row()], BRONZE_LEDGER).drop("description")
    df.write.parquet(f"{scratch}/bronze")
    with pytest.raises(SchemaDriftError, match="description"):
        read_bronze(spark, f"{scratch}/bronze")


def test_bronze_with_retyped_column_is_refused(spark, scratch):
    df = (spark.createDataFrame([_bronze_row()], BRONZE_LEDGER)
          .withColumn("amount_usd", F.col("amount_usd").cast("string")))
    df.write.parquet(f"{scratch}/bronze")
    with pytest.raises(SchemaDriftError, match="amount_usd"):
        read_bronze(spark, f"{scratch}/bronze")


def test_null_line_number_gives_null_line_key(spark):
    df = spark.createDataFrame([("GL-1", None), ("GL-1", 2)], "entry_id string, line_number int")
    keys = [r[0] for r in df.select(line_key()).collect()]
    assert keys[0] is None and len(keys[1]) == 32


def test_unknown_side_nets_negative(spark):
    staged = cleanse.stage_ledger(cleanse.silver_ledger(spark.createDataFrame(
        [_bronze_row(entry_type="OTHER", amount_usd=10.0)], BRONZE_LEDGER)))
    f = star.fact_ledger(staged).first()
    assert (f.debit_amount_usd, f.credit_amount_usd, f.net_debit_credit_usd) == (
        Decimal("0.00"), Decimal("0.00"), Decimal("-10.00"))


def test_three_line_entry_balances(spark):
    rows = [_bronze_row(line_number=1, entry_type="DEBIT", amount_usd=100.0),
            _bronze_row(line_number=2, entry_type="CREDIT", amount_usd=60.0),
            _bronze_row(line_number=3, entry_type="CREDIT", amount_usd=40.0)]
    silver = cleanse.silver_ledger(spark.createDataFrame(rows, BRONZE_LEDGER))
    assert audit.unbalanced_entries(silver).count() == 0
    assert audit.ledger_balance(silver).first().passed


def test_one_cent_off_is_found_at_zero_tolerance(spark):
    rows = [_bronze_row(line_number=1, entry_type="DEBIT", amount_usd=100.0),
            _bronze_row(line_number=2, entry_type="CREDIT", amount_usd=99.99)]
    silver = cleanse.silver_ledger(spark.createDataFrame(rows, BRONZE_LEDGER))
    assert audit.unbalanced_entries(silver, 0).count() == 1
    assert audit.unbalanced_entries(silver, "0.01").count() == 0


def test_empty_ledger_passes_balance(spark):
    silver = cleanse.silver_ledger(spark.createDataFrame([], BRONZE_LEDGER))
    r = audit.ledger_balance(silver).first()
    assert r.passed and r.total_debits == Decimal("0.00")


def _star_of(spark, rows):
    silver = cleanse.silver_ledger(spark.createDataFrame(rows, BRONZE_LEDGER))
    accounts = spark.createDataFrame(
        [("4.1.01.01", "Ventas", "INCOME_STATEMENT", "INGRESOS", "X", "CREDIT"),
         ("6.1.01.01", "Gasto", "INCOME_STATEMENT", "GASTOS", "X", "DEBIT"),
         ("1.1.01.01", "Caja", "BALANCE_SHEET", "ACTIVO", "X", "DEBIT")],
        "account_code string, account_name string, statement string, financial_class string, "
        "subclass string, normal_balance string")
    entities = spark.createDataFrame([("LE-1", "Uno", "X", "USD", 1.0), ("LE-2", "Dos", "X", "USD", 0.0)],
                                     "entity_id string, entity_name string, country string, "
                                     "currency string, weight double")
    ccs = spark.createDataFrame([("CC-1", "Centro")], "cost_center_id string, cost_center_name string")
    return star.Star(fact=star.fact_ledger(cleanse.stage_ledger(silver), keep_codes=True),
                     accounts=star.dim_accounts(accounts), entities=star.dim_entities(entities),
                     cost_centers=star.dim_cost_centers(ccs), calendar=star.calendar_over(silver))


def test_debit_to_revenue_lowers_revenue(spark):
    gold = _star_of(spark, [
        _bronze_row(entry_id="E1", line_number=2, entry_type="CREDIT", amount_usd=100.0),
        _bronze_row(entry_id="E2", line_number=1, entry_type="DEBIT", amount_usd=30.0)])
    assert reports.pnl_by_fiscal_year(gold).first().revenue == Decimal("70.00")


def test_entity_without_revenue_has_null_margin(spark):
    gold = _star_of(spark, [
        _bronze_row(entity_id="LE-2", account_code="6.1.01.01", amount_usd=50.0)])
    row = reports.entity_performance(gold).first()
    assert row.entity_id == "LE-2" and row.operating_margin_pct is None


def test_line_outside_calendar_leaves_the_calendar_joined_pnl(spark):
    gold = _star_of(spark, [
        _bronze_row(entry_id="E1", entry_type="CREDIT", entry_date="2019-05-01"),
        _bronze_row(entry_id="E2", entry_type="CREDIT", entry_date="2024-05-01")])
    cal = star.dim_calendar(spark, "2024-01-01", "2026-12-31")
    assert [r.fiscal_year for r in reports.pnl_by_fiscal_year(gold, calendar=cal).collect()] \
        == ["FY2024"]
    assert reports.entity_performance(gold).first().line_count == 2


def test_margin_rounds_half_up_exactly(spark):
    pnl = spark.createDataFrame(
        [("FY1", Decimal("8.00"), Decimal("7.00"), Decimal("1.00"), Decimal("0"), Decimal("1.00")),
         ("FY2", Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), Decimal("0"), Decimal("0.00"))],
        "fiscal_year string, revenue decimal(38,2), cost_of_sales decimal(38,2), "
        "gross_profit decimal(38,2), expenses decimal(38,2), net_result decimal(38,2)")
    got = {r.fiscal_year: r.gross_margin_pct for r in reports.gross_margin_by_year(pnl).collect()}
    assert got == {"FY1": 12.5, "FY2": None}
    assert reports.kpi_totals(pnl).first().gross_margin_pct == 12.5


def test_numbering_is_gap_free_across_years_and_skewed_days(spark):
    # one day carries most events; numbers must still be 1..n in time order
    busy = [(i, dt.datetime(2024, 12, 31, 12, 0, i % 60)) for i in range(1, 400)]
    quiet = [(1000 + i, dt.datetime(2025, 1, 1 + i % 20, 8)) for i in range(40)]
    events = spark.createDataFrame(busy + quiet, "event_id long, event_ts timestamp_ntz")
    got = posting.number_entries(events, partitions=7).collect()
    expected = sorted(busy + quiet, key=lambda r: (r[1], r[0]))
    by_id = {r.event_id: r for r in got}
    assert [by_id[e[0]].entry_number for e in expected] == list(range(1, len(expected) + 1))
    assert by_id[expected[-1][0]].entry_id.startswith("GL-2025-")
    assert by_id[expected[0][0]].entry_id == "GL-2024-00000001"


def _events(spark, rows):
    return spark.createDataFrame(
        rows, "event_id long, event_ts timestamp_ntz, event_type string, entity_id string, "
              "amount_usd decimal(18,2), document_number int, received_at timestamp_ntz")


def test_missing_lookups_fail_the_posting(spark):
    ts = dt.datetime(2024, 1, 1, 9)
    ev = _events(spark, [(1, ts, "sale", "LE-X", Decimal("10.00"), 1, ts)])
    entities = spark.createDataFrame([("LE-1", "Uno", "X", "EUR", 1.0)],
                                     "entity_id string, entity_name string, country string, "
                                     "currency string, weight double")
    rates = spark.createDataFrame([], "rate_date date, currency string, rate_to_usd decimal(18,12)")
    with pytest.raises(Exception, match="unknown entity"):
        posting.attach_fx_rate(ev, entities, rates).collect()
    ev2 = _events(spark, [(1, ts, "sale", "LE-1", Decimal("10.00"), 1, ts)])
    with pytest.raises(Exception, match="rate"):
        posting.attach_fx_rate(ev2, entities, rates).collect()
    templates = spark.createDataFrame(
        [("other", "p", "CC-1", 1, "DEBIT", "1.1", 1.0)],
        "event_type string, description_prefix string, cost_center_id string, "
        "line_number int, entry_type string, account_code string, ratio double")
    with pytest.raises(Exception, match="template"):
        posting.post_double_entry(ev2, templates).collect()
    lines = spark.createDataFrame([(1, "9.9.99.99")], "event_id long, account_code string")
    accounts = spark.createDataFrame([("1.1", "Caja", "BALANCE_SHEET", "ACTIVO", "X", "DEBIT")],
                                     "account_code string, account_name string, statement string, "
                                     "financial_class string, subclass string, normal_balance string")
    with pytest.raises(Exception, match="unknown account"):
        posting.attach_account_attributes(lines, accounts).collect()


def test_conversion_round_trip_is_exact(spark):
    rows = spark.createDataFrame([(1, Decimal("2556.12"), Decimal("0.000250948548"))],
                                 "event_id long, amount_usd decimal(18,2), rate_to_usd decimal(18,12)")
    r = posting.convert_currency(rows).first()
    local = (Decimal("2556.12") / Decimal("0.000250948548")).quantize(Decimal("0.01"),
                                                                       rounding="ROUND_HALF_UP")
    booked = (local * Decimal("0.000250948548")).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
    assert (r.amount_local, r.booked_usd) == (local, booked)


def test_quality_gate_raises_on_failures_and_passes_clean_findings(spark, sf001):
    from tallyspark import tasks
    with pytest.raises(audit.QualityGateError, match="fact_ledger"):
        tasks.quality_gate(spark, sf001)
    rows = [_bronze_row(entry_id="E1", line_number=1, entry_type="DEBIT", amount_usd=5.0),
            _bronze_row(entry_id="E1", line_number=2, entry_type="CREDIT", amount_usd=5.0)]
    gold = _star_of(spark, rows)
    findings = audit.quality_gate(audit.quality_suite(gold)).collect()
    assert len(findings) == 17 and all(r.passed for r in findings)


def test_command_line_lists_and_runs_jobs(sf0001, capsys):
    from tallyspark.__main__ import job_names, main
    assert "pnl_by_fiscal_year" in job_names() and "gold_star" not in job_names()
    assert main(["gross_margin_by_year", sf0001, "--rows", "3"]) == 0
    assert "gross_margin_pct" in capsys.readouterr().out


def test_bronze_with_renamed_column_is_refused(spark, scratch):
    df = (spark.createDataFrame([_bronze_row()], BRONZE_LEDGER)
          .withColumnRenamed("entry_type", "side"))
    df.write.parquet(f"{scratch}/bronze")
    with pytest.raises(SchemaDriftError, match="entry_type"):
        read_bronze(spark, f"{scratch}/bronze")
