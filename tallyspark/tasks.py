"""Ready-to-run jobs over a folder of landing tables.

Each function takes a Spark session and the folder holding the landing
tables (``<folder>/<table>.parquet``: ``journal_lines``, ``business_events``,
``gl_accounts``, ``legal_entities``, ``cost_centers``, ``posting_templates``,
``fx_quotes``, ``fx_bounds``) and returns the job's result as a lazy
DataFrame. Jobs that write tables or extracts put them in a fresh folder
under the session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions import line_key, ustrip
from tallyspark.operators import audit, cleanse, period_end, posting, receivables, reports, star
from tallyspark.plans import gold_build, gold_refresh, incremental, period_close, posted_events, posting_run, reports_refresh, silver_load
from tallyspark.schemas import BRONZE_LEDGER, POSTED_COLUMNS, SILVER_COLUMNS
from tallyspark.session import checkpoint_dir, work_path
from tallyspark.sources import catalog, sinks
from tallyspark.sources.bronze import read_bronze
from tallyspark.sources.silver import read_silver
from tallyspark.sources.tables import read_table, table_glob, table_path
from tallyspark.streaming import event_posting, ledger_streams


# -- inputs -------------------------------------------------------------------

def bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw ledger, checked against its declared schema."""
    return read_bronze(spark, table_path(source_dir, "journal_lines"))


def silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleansed Silver ledger (normalized, latest versions, typed)."""
    return cleanse.silver_ledger(bronze(spark, source_dir))


def gold_star(spark: SparkSession, source_dir: str) -> star.Star:
    """The star schema over the Silver ledger and the masters."""
    staged = cleanse.stage_ledger(silver(spark, source_dir))
    return star.Star(
        fact=star.fact_ledger(staged, keep_codes=True),
        accounts=star.dim_accounts(read_table(spark, source_dir, "gl_accounts")),
        entities=star.dim_entities(read_table(spark, source_dir, "legal_entities")),
        cost_centers=star.dim_cost_centers(read_table(spark, source_dir, "cost_centers")),
        calendar=star.calendar_over(read_table(spark, source_dir, "journal_lines")),
    )


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "business_events")


def fx_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """USD multipliers per day and currency."""
    return posting.normalize_fx_rates(read_table(spark, source_dir, "fx_quotes"),
                                      read_table(spark, source_dir, "fx_bounds"))


def _rated(spark: SparkSession, source_dir: str, events: DataFrame) -> DataFrame:
    return posting.attach_fx_rate(events, read_table(spark, source_dir, "legal_entities"),
                                  fx_rates(spark, source_dir))


# -- cleansing ----------------------------------------------------------------

def conform_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chart of accounts with codes and names stripped and classifications upper-cased."""
    return cleanse.conform_accounts(read_table(spark, source_dir, "gl_accounts"))


def conform_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Legal entities with text stripped and the currency upper-cased; weight kept."""
    return cleanse.conform_entities(read_table(spark, source_dir, "legal_entities"))


def conform_cost_centers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost centres with ids and names stripped."""
    return cleanse.conform_cost_centers(read_table(spark, source_dir, "cost_centers"))


def normalize_ledger_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines with ids stripped and side and currency cleaned, so keys compare equal."""
    return cleanse.normalize_ledger_codes(bronze(spark, source_dir)).select(
        "ingest_seq", "entry_id", "line_number", "entity_id", "cost_center_id",
        "account_code", "entry_type", "currency_code")


def dedup_keep_last(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest version (greatest ingest_seq) of each raw line, keyed exactly as stored."""
    return cleanse.dedup_keep_last(bronze(spark, source_dir))


def dedup_any(spark: SparkSession, source_dir: str) -> DataFrame:
    """One arbitrary whole row per raw line key, the cheap dedup of a notebook run."""
    return cleanse.dedup_any(bronze(spark, source_dir)).select(
        "entry_id", "line_number", "amount_usd", "ingest_seq")


def cast_ledger_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines typed: strict dates and timestamps, exact money and rates."""
    return cleanse.cast_ledger_types(bronze(spark, source_dir)).select(
        "ingest_seq", "entry_id", "line_number", "entry_date", "timestamp",
        "amount_local", "exchange_rate_to_usd", "amount_usd")


def add_date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year, month, quarter, day name and weekend flag of every raw line's entry date."""
    lines = bronze(spark, source_dir).select(
        "ingest_seq", F.to_date("entry_date", "yyyy-MM-dd").alias("entry_date"))
    return cleanse.add_date_parts(lines)


def stage_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sixteen staged columns of Silver that feed the Gold fact."""
    return cleanse.stage_ledger(silver(spark, source_dir))


def stage_masters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed masters trimmed for staging; returns the staged accounts."""
    accounts, _entities, _ccs = cleanse.stage_masters(
        cleanse.conform_accounts(read_table(spark, source_dir, "gl_accounts")),
        cleanse.conform_entities(read_table(spark, source_dir, "legal_entities")),
        cleanse.conform_cost_centers(read_table(spark, source_dir, "cost_centers")))
    return accounts


# -- star schema ----------------------------------------------------------------

def dim_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily calendar over the ledger's span of entry dates."""
    return star.calendar_over(read_table(spark, source_dir, "journal_lines"))


def dim_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account dimension with hashed key and normal-balance multiplier."""
    return star.dim_accounts(read_table(spark, source_dir, "gl_accounts"))


def dim_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entity dimension with hashed key and functional currency."""
    return star.dim_entities(read_table(spark, source_dir, "legal_entities"))


def dim_cost_centers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost-centre dimension with hashed key."""
    return star.dim_cost_centers(read_table(spark, source_dir, "cost_centers"))


def fact_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """The line-grain Gold fact (published columns without the text fields)."""
    return gold_star(spark, source_dir).fact.select(
        "ledger_line_key", "date_key", "account_key", "entity_key", "cost_center_key",
        "entry_id", "line_number", "entry_date", "entry_type", "amount_usd",
        "debit_amount_usd", "credit_amount_usd", "net_debit_credit_usd")


# -- reports --------------------------------------------------------------------

def pnl_by_fiscal_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly profit and loss from income-statement accounts (the headline report)."""
    return reports.pnl_by_fiscal_year(gold_star(spark, source_dir))


def pnl_by_entity_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit and loss per legal entity and fiscal year."""
    return reports.pnl_by_entity_year(gold_star(spark, source_dir))


def entity_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, revenue, expenses and operating margin per entity, largest revenue first."""
    return reports.entity_performance(gold_star(spark, source_dir))


def entity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, revenue and expenses per entity name, country and currency."""
    return reports.entity_summary(gold_star(spark, source_dir))


def cost_center_expenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Operating expenses per cost centre, largest first."""
    return reports.cost_center_expenses(gold_star(spark, source_dir))


def cost_center_expenses_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Operating expenses per cost centre and month."""
    return reports.cost_center_expenses_by_month(gold_star(spark, source_dir))


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue and expenses in chronological order."""
    return reports.monthly_trend(gold_star(spark, source_dir))


def kpi_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline totals over all years with the overall gross margin."""
    return reports.kpi_totals(pnl_by_fiscal_year(spark, source_dir))


def gross_margin_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross margin percentage per fiscal year."""
    return reports.gross_margin_by_year(pnl_by_fiscal_year(spark, source_dir))


def trial_balance_by_entity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Debits, credits and normal-side balance per entity and account."""
    return reports.trial_balance_by_entity(gold_star(spark, source_dir))


def report_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps between the yearly P&L and the monthly and cost-centre views."""
    return reports.report_reconciliation(gold_star(spark, source_dir))


def balance_sheet_by_fiscal_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balance-sheet movement and closing balance per year and class."""
    return reports.balance_sheet_by_fiscal_year(gold_star(spark, source_dir))


# -- period end -------------------------------------------------------------------

def trial_balance_by_entity_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movement and closing balance of every entity's accounts, month by month."""
    return period_end.trial_balance_by_entity_month(gold_star(spark, source_dir))


def cash_flow_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cash received and paid per month and counterpart account."""
    return period_end.cash_flow_by_month(silver(spark, source_dir), read_table(spark, source_dir, "gl_accounts"))


def revenue_recognition_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annual plans: what was billed, earned and is still deferred each month."""
    return period_end.revenue_recognition_by_month(silver(spark, source_dir))


def closing_rate_translation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assets and liabilities at month-end rates against the USD booked."""
    return period_end.closing_rate_translation(
        silver(spark, source_dir), read_table(spark, source_dir, "gl_accounts"), fx_rates(spark, source_dir))


def general_ledger_book(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ledger line under its account, with the running balance."""
    return period_end.general_ledger_book(silver(spark, source_dir))


def period_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue and expenses at the close of the books and now."""
    return period_end.period_restatement(bronze(spark, source_dir), read_table(spark, source_dir, "gl_accounts"))


def fiscal_year_close(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the closing entries of every fiscal year; returns them."""
    return period_close.fiscal_year_close(spark, gold_star(spark, source_dir), work_path(spark, "year-close"))


# -- audits ---------------------------------------------------------------------

def ledger_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-ledger debits against credits, with a pass flag."""
    return audit.ledger_balance(silver(spark, source_dir), tolerance=0)


def totals_by_side(spark: SparkSession, source_dir: str) -> DataFrame:
    """USD total and line count per side, unexpected sides included."""
    return audit.totals_by_side(silver(spark, source_dir))


def unbalanced_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries whose debits and credits differ."""
    return audit.unbalanced_entries(silver(spark, source_dir), tolerance=0)


def null_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null count per Silver column and in total."""
    return audit.null_census(silver(spark, source_dir))


def entity_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line count and two-sided USD volume per entity."""
    return audit.entity_volume(silver(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate line keys in the normalized, undeduplicated ledger."""
    lines = cleanse.normalize_ledger_codes(bronze(spark, source_dir))
    keyed = lines.select(line_key().alias("ledger_line_key"))
    return audit.check_unique(keyed, "ledger_line_key")


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines without an account key."""
    return audit.check_not_null(gold_star(spark, source_dir).fact, "account_key")


def quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seventeen Gold data tests with their failure counts."""
    return audit.quality_suite(gold_star(spark, source_dir))


def quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The data-test findings, or an error naming the failed tests.

    The guarded write (the findings saved beside the Gold tables) happens
    only after every test passed; a failure raises before it."""
    findings = quality_suite(spark, source_dir).cache()
    try:
        audit.quality_gate(findings)
        path = work_path(spark, "gated-findings")
        sinks.write_parquet(findings.coalesce(1), path)
    finally:
        findings.unpersist()
    return spark.read.parquet(path)


def dedup_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read, kept and removed by the Silver deduplication."""
    return audit.dedup_report(cleanse.normalize_ledger_codes(bronze(spark, source_dir)))


def partition_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver lines per year and quarter with totals and the years present."""
    return audit.partition_volume(silver(spark, source_dir))


def approx_partition_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact lines and estimated distinct entries per year and quarter."""
    return audit.approx_partition_volume(silver(spark, source_dir))


def fx_conversion_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver lines whose USD is not local amount times rate."""
    return audit.fx_conversion_audit(silver(spark, source_dir))


def account_attribute_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver lines whose copied account attributes differ from the chart."""
    return audit.account_attribute_drift(silver(spark, source_dir),
                                         read_table(spark, source_dir, "gl_accounts"))


def currency_mismatch_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver lines booked outside their entity's functional currency."""
    return audit.currency_mismatch_lines(silver(spark, source_dir),
                                         read_table(spark, source_dir, "legal_entities"))


def duplicate_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copies, versions and amount changes of lines delivered more than once."""
    lines = bronze(spark, source_dir).withColumn("entry_id", ustrip("entry_id"))
    return audit.duplicate_version_history(lines)


def load_partition_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year/month partitions touched by each nightly load."""
    return audit.load_partition_impact(bronze(spark, source_dir))


def late_arrivals_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines loaded 30 or more days after their entry date, per month."""
    return audit.late_arrivals_by_month(silver(spark, source_dir), min_days=30)


def bronze_to_report_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, what became of every raw row on its way to the reports."""
    return audit.bronze_to_report_bridge(bronze(spark, source_dir), read_table(spark, source_dir, "gl_accounts"),
                                         read_table(spark, source_dir, "legal_entities"))


def open_item_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which customer payment paid which invoice, after how many days and at what exchange result."""
    return receivables.open_item_settlement(silver(spark, source_dir))


def receivables_aging_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """What customers owe at every month end, by age."""
    return receivables.receivables_aging_by_month(silver(spark, source_dir))


def repeated_entries_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries that look booked twice within a week."""
    return period_end.repeated_entries_audit(silver(spark, source_dir))


def orphan_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes on ledger lines that no master knows."""
    return audit.orphan_key_audit(silver(spark, source_dir),
                                  read_table(spark, source_dir, "gl_accounts"),
                                  read_table(spark, source_dir, "legal_entities"),
                                  read_table(spark, source_dir, "cost_centers"))


# The calendar range the reports are published for.
REPORT_CALENDAR = ("2021-01-01", "2026-12-31")


def out_of_calendar_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver lines dated outside the published report calendar."""
    return audit.out_of_calendar_lines(silver(spark, source_dir), *REPORT_CALENDAR)


# -- posting --------------------------------------------------------------------

def normalize_fx_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """USD multipliers per day and currency from the market quotes."""
    return fx_rates(spark, source_dir)


def clamped_quotes_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quotes per currency that normalization clamps to the bounds."""
    return posting.clamped_quotes_report(read_table(spark, source_dir, "fx_quotes"),
                                         read_table(spark, source_dir, "fx_bounds"))


def attach_fx_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every business event with its entity's currency and that day's rate."""
    return _rated(spark, source_dir, _events(spark, source_dir)).select(
        "event_id", "event_ts", "entity_id", "currency", "rate_to_usd")


def convert_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every business event converted to local currency and back."""
    rated = _rated(spark, source_dir, _events(spark, source_dir))
    return posting.convert_currency(rated).select(
        "event_id", "amount_usd", "rate_to_usd", "amount_local", "booked_usd", "usd_changed")


def number_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-free chronological entry numbers of the distinct business events."""
    raw = _events(spark, source_dir)
    ranges = -(-raw.count() // posting.EVENTS_PER_PARTITION)
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), ranges, 1)
    events = posting.first_delivery(raw).select("event_id", "event_ts")
    return posting.number_entries(events, partitions=partitions).select(
        "event_id", "entry_number", "entry_id")


def describe_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Document references, descriptions and Bronze date strings of the events."""
    return posting.describe_entries(
        _events(spark, source_dir), read_table(spark, source_dir, "posting_templates")
    ).select("event_id", "entry_date", "timestamp", "document_reference", "description")


def _converted_first_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    events = posting.first_delivery(_events(spark, source_dir))
    return posting.convert_currency(_rated(spark, source_dir, events))


def post_double_entry(spark: SparkSession, source_dir: str) -> DataFrame:
    """The debit and credit lines of each event's first delivery."""
    converted = _converted_first_deliveries(spark, source_dir)
    posted = posting.post_double_entry(converted, read_table(spark, source_dir,
                                                             "posting_templates"))
    return posted.select("event_id", "line_number", "entry_type", "account_code",
                         "cost_center_id", "amount_local",
                         F.col("booked_usd").alias("amount_usd"))


def attach_account_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account attributes copied onto every posted line."""
    events = posting.first_delivery(_events(spark, source_dir))
    lines = posting.post_double_entry(events, read_table(spark, source_dir,
                                                         "posting_templates"))
    return posting.attach_account_attributes(
        lines, read_table(spark, source_dir, "gl_accounts")).select(
        "event_id", "line_number", "account_code", "account_name", "financial_statement",
        "financial_class")


def posting_precheck(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business events that posting would reject, with the reason."""
    return posting.posting_precheck(
        _events(spark, source_dir), read_table(spark, source_dir, "legal_entities"),
        read_table(spark, source_dir, "posting_templates"), fx_rates(spark, source_dir),
        read_table(spark, source_dir, "gl_accounts"))


def posting_rounding_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per currency, what the local-currency round trip does to the booked USD."""
    return posting.posting_rounding_summary(_converted_first_deliveries(spark, source_dir))


# -- loads and publication ---------------------------------------------------------

def _run_id(work: str) -> str:
    return work.rsplit("-", 1)[-1]


def _masters(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, source_dir, "gl_accounts"),
            read_table(spark, source_dir, "legal_entities"),
            read_table(spark, source_dir, "cost_centers"))


def bronze_to_silver_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load Bronze into a fresh Silver table (registered by name, with its
    audit extracts) and return the stored rows."""
    work = work_path(spark, "silver-load")
    return silver_load.bronze_to_silver_load(
        spark, table_path(source_dir, "journal_lines"), f"{work}/silver",
        table_name=f"silver_ledger_{_run_id(work)}", audit_path=f"{work}/audit")


def bronze_quarantine_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load what passes into Silver, hold faulty entries back; returns every line's fate."""
    work = work_path(spark, "quarantine-load")
    return period_close.bronze_quarantine_load(
        spark, bronze(spark, source_dir), read_table(spark, source_dir, "gl_accounts"), f"{work}/silver",
        f"{work}/quarantine")


def read_bronze_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw ledger as stored, refused if its columns drift."""
    return bronze(spark, source_dir)


def read_silver_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Silver ledger written by the load, read back from its folders."""
    work = work_path(spark, "silver-read")
    silver_load.bronze_to_silver_load(spark, table_path(source_dir, "journal_lines"),
                                      f"{work}/silver")
    return read_silver(spark, f"{work}/silver")


def register_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the written Silver location twice and count rows per
    partition by querying the table by name."""
    work = work_path(spark, "silver-register")
    silver_load.bronze_to_silver_load(spark, table_path(source_dir, "journal_lines"),
                                      f"{work}/silver")
    name = f"silver_ledger_{_run_id(work)}"
    catalog.register_table(spark, name, f"{work}/silver")
    table = catalog.register_table(spark, name, f"{work}/silver")
    return table.groupBy("year", "month").agg(F.count(F.lit(1)).alias("line_count"))


def masters_to_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform the masters, write them as Silver Parquet, count what was written."""
    return silver_load.masters_to_silver(spark, *_masters(spark, source_dir),
                                         work_path(spark, "silver-masters"))


def _gold_database(spark: SparkSession, label: str) -> tuple[str, str]:
    work = work_path(spark, label)
    database = f"gold_{_run_id(work)}"
    return database, f"{work}/{database}"


def _ledger_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.calendar_over(read_table(spark, source_dir, "journal_lines"))


def gold_star_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, test and publish the Gold star schema; returns the published fact."""
    database, location = _gold_database(spark, "gold-build")
    return gold_build.gold_star_build(
        spark, silver(spark, source_dir), *_masters(spark, source_dir), database,
        location=location, calendar=_ledger_calendar(spark, source_dir))


def gold_upsert_by_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep Gold current load by load (500 nightly loads per merge); returns the
    monthly summary beside it."""
    work = work_path(spark, "gold-upsert")
    database = f"gold_{_run_id(work)}"
    gold_build.gold_tables(spark, database, f"{work}/{database}")
    return gold_refresh.gold_upsert_by_load(
        spark, bronze(spark, source_dir), *_masters(spark, source_dir), database, f"{work}/silver", f"{work}/loads",
        loads_per_batch=500)


def publish_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the staged views and Gold tables; returns their row counts."""
    database, location = _gold_database(spark, "gold-publish")
    return gold_build.publish_star(
        spark, silver(spark, source_dir), *_masters(spark, source_dir), database,
        location=location, calendar=_ledger_calendar(spark, source_dir))


def table_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact row counts of the tables of a freshly published Gold database."""
    database, location = _gold_database(spark, "gold-inventory")
    gold_build.publish_star(spark, silver(spark, source_dir), *_masters(spark, source_dir),
                            database, location=location,
                            calendar=_ledger_calendar(spark, source_dir))
    return catalog.table_inventory(spark, database)


def financial_reports_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the P&L extract and the report feeds; returns the P&L extract."""
    return reports_refresh.financial_reports_refresh(spark, gold_star(spark, source_dir),
                                                     work_path(spark, "reports"))


def export_json_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The P&L written as JSON records and read back with its schema."""
    pnl = pnl_by_fiscal_year(spark, source_dir)
    path = work_path(spark, "json-feed")
    sinks.export_json_records(pnl, path)
    return sinks.read_json_records(spark, path, pnl.schema)


def write_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw ledger exported as CSV and read back with its own schema."""
    path = work_path(spark, "ledger-csv")
    sinks.write_csv(bronze(spark, source_dir), path)
    return sinks.read_csv(spark, path, BRONZE_LEDGER)


def events_to_bronze_posting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Post the business events, check them and write the Bronze ledger."""
    checkpoint_dir(spark)
    t = {n: read_table(spark, source_dir, n) for n in (
        "business_events", "legal_entities", "posting_templates", "fx_quotes", "fx_bounds",
        "gl_accounts", "cost_centers")}
    written = posting_run.events_to_bronze_posting(
        spark, t["business_events"], t["legal_entities"], t["posting_templates"],
        t["fx_quotes"], t["fx_bounds"], t["gl_accounts"], work_path(spark, "bronze-posting"),
        masters={"gl_accounts": t["gl_accounts"], "legal_entities": t["legal_entities"],
                 "cost_centers": t["cost_centers"]})
    return written.select(*POSTED_COLUMNS)


def nightly_event_posting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Post the events day by day of their arrival (500 days of backlog a run) with
    numbers that go on from run to run; returns the posted ledger."""
    t = [read_table(spark, source_dir, n) for n in (
        "business_events", "legal_entities", "posting_templates", "fx_quotes", "fx_bounds", "gl_accounts")]
    return posted_events.post_received(spark, *t, work_path(spark, "nightly-posting"), days_per_run=500)


def silver_upsert_by_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the ledger to Silver load by load (250 nightly loads per
    merge), then return the stored table."""
    work = work_path(spark, "silver-upsert")
    return incremental.silver_upsert_by_load(spark, bronze(spark, source_dir),
                                             f"{work}/silver", f"{work}/loads",
                                             loads_per_batch=250)


# -- streams ------------------------------------------------------------------------

def _silver_stream(spark: SparkSession, source_dir: str, label: str,
                   monitors: dict[str, ledger_streams.Monitor] | None = None) -> str:
    work = work_path(spark, label)
    stream = ledger_streams.bronze_stream(spark, table_glob(source_dir, "journal_lines"))
    query = ledger_streams.start_silver_ingest(
        spark, stream, f"{work}/silver", f"{work}/_checkpoint",
        monitors={f"{work}/{k}": v for k, v in (monitors or {}).items()})
    query.awaitTermination()
    return work


def silver_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the raw ledger into Silver with upserts; returns the stored table."""
    work = _silver_stream(spark, source_dir, "silver-stream")
    return read_silver(spark, f"{work}/silver").select(*SILVER_COLUMNS)


def ledger_balance_stream_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running debit and credit totals per entity and day from the stream."""
    work = _silver_stream(spark, source_dir, "balance-monitor",
                          {"balance": ledger_streams.balance_by_entity_day})
    return spark.read.parquet(f"{work}/balance").select(
        "entity_id", "entry_date", "debit_usd", "credit_usd", "difference", "line_count")


def stream_pnl_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue and expenses maintained from the streamed ledger."""
    monitor = ledger_streams.pnl_by_month(read_table(spark, source_dir, "gl_accounts"))
    work = _silver_stream(spark, source_dir, "pnl-monitor", {"pnl": monitor})
    return spark.read.parquet(f"{work}/pnl").select(
        "year", "month", "year_month", "revenue", "expenses").orderBy("year", "month")


def events_stream_posting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Post business events from a stream, each once; returns the posted lines."""
    checkpoint_dir(spark)
    work = work_path(spark, "event-stream")
    t = {n: read_table(spark, source_dir, n) for n in (
        "legal_entities", "posting_templates", "fx_quotes", "fx_bounds", "gl_accounts")}
    query = event_posting.start_event_posting(
        spark, event_posting.event_stream(spark, table_glob(source_dir, "business_events")),
        t["legal_entities"], t["posting_templates"], t["fx_quotes"], t["fx_bounds"],
        t["gl_accounts"], f"{work}/ledger", f"{work}/_checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{work}/ledger").drop("batch")
