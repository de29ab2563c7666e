"""Every job against SQL stating the same result in DuckDB, on the sf0.01 tables and on
the small table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from compare import assert_same, duck_over
from conftest import table_dir
from tallyspark import tasks
from tallyspark.operators import audit, cleanse, period_end, posting, receivables, reports, star
from tallyspark.plans import gold_build, silver_load
from tallyspark.streaming import ledger_streams

EXPECTED = {
    "ledger_balance": audit.LEDGER_BALANCE_SQL,
    "totals_by_side": audit.TOTALS_BY_SIDE_SQL,
    "unbalanced_entries": audit.UNBALANCED_ENTRIES_SQL,
    "null_census": audit.NULL_CENSUS_SQL,
    "entity_volume": audit.ENTITY_VOLUME_SQL,
    "check_unique": audit.CHECK_UNIQUE_SQL,
    "check_not_null": audit.CHECK_NOT_NULL_SQL,
    "dedup_report": audit.DEDUP_REPORT_SQL,
    "partition_volume": audit.PARTITION_VOLUME_SQL,
    "fx_conversion_audit": audit.FX_CONVERSION_AUDIT_SQL,
    "account_attribute_drift": audit.ACCOUNT_ATTRIBUTE_DRIFT_SQL,
    "currency_mismatch_lines": audit.CURRENCY_MISMATCH_LINES_SQL,
    "duplicate_version_history": audit.DUPLICATE_VERSION_HISTORY_SQL,
    "load_partition_impact": audit.LOAD_PARTITION_IMPACT_SQL,
    "orphan_key_audit": audit.ORPHAN_KEY_AUDIT_SQL,
    "out_of_calendar_lines": audit.OUT_OF_CALENDAR_LINES_SQL,
    "conform_accounts": cleanse.CONFORM_ACCOUNTS_SQL,
    "conform_entities": cleanse.CONFORM_ENTITIES_SQL,
    "conform_cost_centers": cleanse.CONFORM_COST_CENTERS_SQL,
    "dedup_keep_last": cleanse.DEDUP_KEEP_LAST_SQL,
    "cast_ledger_types": cleanse.CAST_LEDGER_TYPES_SQL,
    "normalize_ledger_codes": cleanse.NORMALIZE_LEDGER_CODES_SQL,
    "add_date_parts": cleanse.ADD_DATE_PARTS_SQL,
    "stage_ledger": cleanse.STAGE_LEDGER_SQL,
    "stage_masters": cleanse.STAGE_ACCOUNTS_SQL,
    "silver": cleanse.SILVER_LEDGER_SQL,
    "dim_calendar": star.DIM_CALENDAR_SQL,
    "dim_accounts": star.DIM_ACCOUNTS_SQL,
    "dim_entities": star.DIM_ENTITIES_SQL,
    "dim_cost_centers": star.DIM_COST_CENTERS_SQL,
    "fact_ledger": star.FACT_LEDGER_SQL,
    "pnl_by_fiscal_year": reports.PNL_BY_FISCAL_YEAR_SQL,
    "pnl_by_entity_year": reports.PNL_BY_ENTITY_YEAR_SQL,
    "entity_performance": reports.ENTITY_PERFORMANCE_SQL,
    "entity_summary": reports.ENTITY_SUMMARY_SQL,
    "cost_center_expenses": reports.COST_CENTER_EXPENSES_SQL,
    "cost_center_expenses_by_month": reports.COST_CENTER_EXPENSES_BY_MONTH_SQL,
    "monthly_trend": reports.MONTHLY_TREND_SQL,
    "kpi_totals": reports.KPI_TOTALS_SQL,
    "gross_margin_by_year": reports.GROSS_MARGIN_BY_YEAR_SQL,
    "trial_balance_by_entity": reports.TRIAL_BALANCE_BY_ENTITY_SQL,
    "report_reconciliation": reports.REPORT_RECONCILIATION_SQL,
    "normalize_fx_rates": posting.NORMALIZE_FX_RATES_SQL,
    "clamped_quotes_report": posting.CLAMPED_QUOTES_REPORT_SQL,
    "attach_fx_rate": posting.ATTACH_FX_RATE_SQL,
    "convert_currency": posting.CONVERT_CURRENCY_SQL,
    "number_entries": posting.NUMBER_ENTRIES_SQL,
    "describe_entries": posting.DESCRIBE_ENTRIES_SQL,
    "post_double_entry": posting.POST_DOUBLE_ENTRY_SQL,
    "attach_account_attributes": posting.ATTACH_ACCOUNT_ATTRIBUTES_SQL,
    "posting_rounding_summary": posting.POSTING_ROUNDING_SUMMARY_SQL,
    "events_to_bronze_posting": posting.EVENTS_TO_BRONZE_POSTING_SQL,
    "financial_reports_refresh": reports.PNL_BY_FISCAL_YEAR_SQL,
    "export_json_records": reports.PNL_BY_FISCAL_YEAR_SQL,
    "bronze_to_silver_load": cleanse.SILVER_LEDGER_SQL,
    "read_silver_table": cleanse.SILVER_LEDGER_SQL,
    "read_bronze_table": "SELECT * FROM journal_lines",
    "write_csv": "SELECT * FROM journal_lines",
    "quality_suite": audit.QUALITY_SUITE_SQL,
    "posting_precheck": posting.POSTING_PRECHECK_SQL,
    "masters_to_silver": silver_load.MASTERS_TO_SILVER_SQL,
    "register_table": silver_load.REGISTERED_PARTITION_COUNTS_SQL,
    "publish_star": gold_build.PUBLISHED_OBJECTS_SQL,
    "table_inventory": gold_build.GOLD_TABLE_COUNTS_SQL,
    "ledger_balance_stream_monitor": ledger_streams.BALANCE_BY_ENTITY_DAY_SQL,
    "stream_pnl_by_month": reports.MONTHLY_TREND_SQL,
    "silver_stream_ingest": cleanse.SILVER_LEDGER_SQL,
    "silver_upsert_by_load": cleanse.SILVER_LEDGER_SQL,
    "gold_star_build": star.GOLD_FACT_SQL,
    "balance_sheet_by_fiscal_year": reports.BALANCE_SHEET_BY_FISCAL_YEAR_SQL,
    "late_arrivals_by_month": audit.LATE_ARRIVALS_BY_MONTH_SQL,
    "trial_balance_by_entity_month": period_end.TRIAL_BALANCE_BY_ENTITY_MONTH_SQL,
    "cash_flow_by_month": period_end.CASH_FLOW_BY_MONTH_SQL,
    "revenue_recognition_by_month": period_end.REVENUE_RECOGNITION_BY_MONTH_SQL,
    "closing_rate_translation": period_end.CLOSING_RATE_TRANSLATION_SQL,
    "general_ledger_book": period_end.GENERAL_LEDGER_BOOK_SQL,
    "period_restatement": period_end.PERIOD_RESTATEMENT_SQL,
    "fiscal_year_close": period_end.FISCAL_YEAR_CLOSE_SQL,
    "repeated_entries_audit": period_end.REPEATED_ENTRIES_AUDIT_SQL,
    "bronze_quarantine_load": period_end.BRONZE_QUARANTINE_LOAD_SQL,
    "bronze_to_report_bridge": audit.BRONZE_TO_REPORT_BRIDGE_SQL,
    "open_item_settlement": receivables.OPEN_ITEM_SETTLEMENT_SQL,
    "receivables_aging_by_month": receivables.RECEIVABLES_AGING_BY_MONTH_SQL,
}

SCALES = ["sf0.01", "odd"]


_CONNECTIONS: dict[str, object] = {}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_matches_sql(spark, scale, name):
    source = table_dir(scale)
    if scale not in _CONNECTIONS:
        _CONNECTIONS[scale] = duck_over(source)
    assert_same(getattr(tasks, name)(spark, source), _CONNECTIONS[scale], EXPECTED[name])
