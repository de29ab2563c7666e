"""Audits and data-quality checks.

Checks return DataFrames of findings; ``quality_gate`` is what turns a
failed finding into an exception. Every check is a single aggregation with
map-side partial aggregation, so a hot key (one entity or one re-sent line
carrying a large share of the rows) is combined inside each task before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import ROUND_FLOOR, Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import credit_amount, debit_amount, parse_date, strip_upper, to_money, to_total, ustrip
from tallyspark.operators import _duck
from tallyspark.operators.star import Star
from tallyspark.schemas import LEDGER_KEY, MONEY


def _sum0(col: Column) -> Column:
    return to_total(F.coalesce(F.sum(col), F.lit(0)))


def _whole_cents(tolerance: float | str) -> Column:
    """The largest difference in whole cents that is within ``tolerance``."""
    cents = Decimal(str(tolerance)).quantize(Decimal("0.01"), ROUND_FLOOR)
    return F.lit(str(cents)).cast("decimal(38,2)")


def ledger_balance(lines: DataFrame, tolerance: float | str = 0) -> DataFrame:
    """Whole-ledger double-entry check: total debits, total credits, their
    absolute difference and ``passed`` (difference <= tolerance). Sides other
    than DEBIT and CREDIT count in neither; an empty ledger passes."""
    tol = _whole_cents(tolerance)
    totals = lines.agg(_sum0(debit_amount("entry_type", "amount_usd")).alias("total_debits"),
                       _sum0(credit_amount("entry_type", "amount_usd")).alias("total_credits"))
    diff = to_total(F.abs(F.col("total_debits") - F.col("total_credits")))
    return totals.select("total_debits", "total_credits", diff.alias("difference"),
                         (diff <= tol).alias("passed"))


def totals_by_side(lines: DataFrame) -> DataFrame:
    """USD total and line count per side, unexpected sides included."""
    return (lines.groupBy("entry_type")
            .agg(_sum0(F.col("amount_usd")).alias("total_usd"),
                 F.count(F.lit(1)).alias("line_count")))


def unbalanced_entries(lines: DataFrame, tolerance: float | str = 0) -> DataFrame:
    """Entries (all lines sharing ``entry_id``, any number of them) whose
    debit and credit sums differ by more than ``tolerance``; a missing side
    sums to 0 and unknown sides count in neither."""
    tol = _whole_cents(tolerance)
    per_entry = (lines.groupBy("entry_id")
                 .agg(_sum0(debit_amount("entry_type", "amount_usd")).alias("debit_usd"),
                      _sum0(credit_amount("entry_type", "amount_usd")).alias("credit_usd")))
    diff = to_total(F.col("debit_usd") - F.col("credit_usd"))
    return (per_entry.select("entry_id", "debit_usd", "credit_usd", diff.alias("difference"))
            .where(F.abs("difference") > tol))


def null_census(df: DataFrame) -> DataFrame:
    """Null count per column, plus a ``*`` row with the total, from one
    aggregation pass. Empty or blank strings are not null."""
    names = [f"_n{i}" for i in range(len(df.columns))]
    wide = df.agg(*[F.coalesce(F.sum(F.col(f"`{c}`").isNull().cast("long")), F.lit(0))
                    .alias(n) for c, n in zip(df.columns, names)])
    total = reduce(lambda a, b: a + b, [F.col(n) for n in names]) if names else F.lit(0)
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(n).alias("null_count"))
             for c, n in zip(df.columns, names)]
    pairs.append(F.struct(F.lit("*").alias("column_name"), total.alias("null_count")))
    return wide.select(F.inline(F.array(*pairs))).select(
        "column_name", F.col("null_count").cast("long").alias("null_count"))


def entity_volume(lines: DataFrame) -> DataFrame:
    """Line count and USD volume per entity; both sides are summed, so a
    balanced entry contributes twice its value."""
    return (lines.groupBy("entity_id")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 _sum0(F.col("amount_usd")).alias("volume_usd")))


def check_unique(df: DataFrame, column: str, value_alias: str | None = None) -> DataFrame:
    """Non-null values of ``column`` occurring more than once, with their
    number of occurrences."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .withColumnRenamed(column, value_alias or column))


def check_not_null(df: DataFrame, column: str,
                   report: Sequence[str] = LEDGER_KEY) -> DataFrame:
    """Rows where ``column`` is null, identified by the ``report`` columns."""
    return df.where(F.col(column).isNull()).select(*report)


# The Gold data tests: (table, columns that must not be null, columns that
# must be unique).
GOLD_TESTS = (
    ("fact_ledger", ("ledger_line_key", "date_key", "account_key", "entity_key", "amount_usd"),
     ("ledger_line_key",)),
    ("dim_accounts", ("account_key", "account_code"), ("account_key", "account_code")),
    ("dim_entities", ("entity_key",), ("entity_key",)),
    ("dim_cost_centers", ("cost_center_key",), ("cost_center_key",)),
    ("dim_calendar", ("date_key",), ("date_key",)),
)


def quality_suite(star: Star, balance_tolerance: str = "0.01",
                  tests: Sequence[tuple[str, Sequence[str], Sequence[str]]] = GOLD_TESTS
                  ) -> DataFrame:
    """The seventeen Gold data tests: not-null and unique checks on the keys
    of the fact and the dimensions, and the whole-ledger balance of the fact
    within ``balance_tolerance``. One row per test with its failure count and
    ``passed``. ``tests`` lists (table, not-null columns, unique columns)
    over the tables ``fact_ledger``, ``dim_accounts``, ``dim_entities``,
    ``dim_cost_centers`` and ``dim_calendar``.

    Planned as few passes as possible: one aggregation per table gives its
    null counts (and, for the fact, the debit and credit totals), and all
    six uniqueness tests share one shuffle: the checked values of every
    table are stacked as (table, column, value) and counted together.
    """
    tables = {"fact_ledger": star.fact, "dim_accounts": star.accounts,
              "dim_entities": star.entities, "dim_cost_centers": star.cost_centers,
              "dim_calendar": star.calendar}
    tol = _whole_cents(balance_tolerance)
    parts = []
    for table, not_null, _unique in tests:
        df = tables[table]
        sums = []
        checks = [F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("check_name"),
                           F.coalesce(F.col(f"_n_{c}"), F.lit(0)).cast("long").alias("failures"))
                  for c in not_null]
        if table == "fact_ledger":
            sums = [_sum0(F.col("debit_amount_usd")).alias("_debits"),
                    _sum0(F.col("credit_amount_usd")).alias("_credits")]
            checks.append(F.struct(
                F.lit("*").alias("column_name"), F.lit("balanced").alias("check_name"),
                F.when(F.abs(F.col("_debits") - F.col("_credits")) > tol, 1).otherwise(0)
                .cast("long").alias("failures")))
        if not checks:
            continue
        wide = df.agg(*[F.sum(F.col(c).isNull().cast("long")).alias(f"_n_{c}") for c in not_null],
                      *sums)
        parts.append(wide.select(F.lit(table).alias("table_name"), F.inline(F.array(*checks))))
    schema = "table_name string, column_name string, check_name string, failures long"
    findings = reduce(DataFrame.unionByName, parts,
                      star.fact.sparkSession.createDataFrame([], schema))
    pairs = [(table, c) for table, _nn, unique in tests for c in unique]
    if pairs:
        stacked = reduce(DataFrame.unionByName, [
            tables[table].select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                 F.col(c).cast("string").alias("value"))
            for table, c in pairs])
        repeated = (stacked.where(F.col("value").isNotNull())
                    .groupBy("table_name", "column_name", "value")
                    .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                    .groupBy("table_name", "column_name")
                    .agg(F.count(F.lit(1)).alias("repeated")))
        checked = stacked.sparkSession.createDataFrame(pairs, "table_name string, column_name string")
        findings = findings.unionByName(
            checked.join(repeated, ["table_name", "column_name"], "left")
            .select("table_name", "column_name", F.lit("unique").alias("check_name"),
                    F.coalesce(F.col("repeated"), F.lit(0)).cast("long").alias("failures")))
    return findings.withColumn("passed", F.col("failures") == 0)


class QualityGateError(RuntimeError):
    """A data test failed; the guarded write did not happen."""


def quality_gate(findings: DataFrame) -> DataFrame:
    """Raise :class:`QualityGateError` naming the failed checks when any
    finding has ``passed = false``; otherwise return the findings unchanged. Findings have one row per check.
    """
    failed = findings.where(~F.col("passed")).collect()
    if failed:
        names = ", ".join(
            f"{r['table_name']}.{r['column_name']} {r['check_name']} ({r['failures']})"
            for r in failed)
        raise QualityGateError(f"data tests failed: {names}")
    return findings


def dedup_report(lines: DataFrame, keys: Sequence[str] = LEDGER_KEY) -> DataFrame:
    """Rows read, rows kept (distinct keys, a null key part being one value)
    and duplicates removed."""
    per_key = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows_read"),
                       F.count(F.lit(1)).alias("rows_kept")).select(
        "rows_read", "rows_kept",
        (F.col("rows_read") - F.col("rows_kept")).alias("duplicates_removed"))


def bronze_to_report_bridge(bronze: DataFrame, accounts: DataFrame, entities: DataFrame) -> DataFrame:
    """Where the raw rows of each month end up, in rows and USD: sent again,
    superseded by a later version, without a master row, or reported.

    Copies share ``ingest_seq``; a line's latest version has its greatest. Both
    are found by aggregation and meet on ``ingest_seq``, so that no copy or line,
    however often it was sent, gathers its rows in one task.
    """
    def known(masters: DataFrame, code: str) -> DataFrame:
        return masters.select(ustrip(code).alias(code), F.lit(True).alias(f"{code}_known")).distinct()

    rows = bronze.select(
        "ingest_seq", parse_date("entry_date").alias("entry_date"), to_money("amount_usd").alias("usd"),
        ustrip("account_code").alias("account_code"), ustrip("entity_id").alias("entity_id"))
    matched = F.col("account_code_known").isNotNull() & F.col("entity_id_known").isNotNull()
    versions = (rows.join(known(accounts, "account_code"), "account_code", "left")
                .join(known(entities, "entity_id"), "entity_id", "left")
                .groupBy("ingest_seq").agg(
                    F.count(F.lit(1)).alias("copies"), F.max("entry_date").alias("entry_date"),
                    F.max("usd").alias("usd"), F.max(matched).alias("matched")))
    latest = (bronze.groupBy(ustrip("entry_id").alias("entry_id"), "line_number")
              .agg(F.max("ingest_seq").alias("ingest_seq")).select("ingest_seq", F.lit(True).alias("latest")))
    kinds = {"received": F.col("copies"), "resent": F.col("copies") - 1,
             "superseded": F.col("latest").isNull().cast("long"),
             "unmatched": (F.col("latest").isNotNull() & ~F.col("matched")).cast("long"),
             "reported": (F.col("latest").isNotNull() & F.col("matched")).cast("long")}
    sums = [column for kind, rows_of in kinds.items() for column in (
        F.sum(rows_of).alias(f"{kind}_rows"), _sum0(F.col("usd") * rows_of).alias(f"{kind}_usd"))]
    return (versions.join(latest, "ingest_seq", "left")
            .groupBy(F.year("entry_date").alias("year"), F.month("entry_date").alias("month")).agg(*sums))


def partition_volume(silver: DataFrame) -> DataFrame:
    """Lines per (year, quarter); every row also carries the total line
    count, the number of distinct years and the sorted list of years.

    The totals are taken over the small per-quarter result, not the ledger.
    """
    per_q = silver.groupBy("year", "quarter").agg(F.count(F.lit(1)).alias("line_count"))
    everything = per_q.select(F.lit(1).alias("_all"), "*")
    w = Window.partitionBy("_all")
    return everything.select(
        "year", "quarter", "line_count",
        F.sum("line_count").over(w).cast("long").alias("total_lines"),
        F.size(F.collect_set("year").over(w)).cast("long").alias("year_count"),
        F.sort_array(F.collect_set("year").over(w)).alias("years"),
    ).orderBy("year", "quarter")


def approx_partition_volume(silver: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Exact lines and a HyperLogLog++ estimate of distinct entries per
    (year, quarter); the sketch merges map-side, so no entry id is shuffled."""
    return (silver.groupBy("year", "quarter")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.approx_count_distinct("entry_id", relative_error).cast("double")
                 .alias("entries_estimate"))
            .orderBy("year", "quarter"))


def fx_conversion_audit(silver: DataFrame) -> DataFrame:
    """Lines whose booked USD differs from local amount x rate rounded half
    up to cents (or where either is null), with the difference."""
    expected = (F.col("amount_local") * F.col("exchange_rate_to_usd")).cast(MONEY)
    audited = silver.select("entry_id", "line_number", "currency_code", "amount_local",
                            "exchange_rate_to_usd", "amount_usd",
                            expected.alias("expected_usd"))
    return (audited.where(F.col("amount_usd").isNull() | F.col("expected_usd").isNull()
                          | (F.col("amount_usd") != F.col("expected_usd")))
            .withColumn("difference",
                        (F.col("amount_usd") - F.col("expected_usd")).cast(MONEY)))


def account_attribute_drift(silver: DataFrame, accounts: DataFrame) -> DataFrame:
    """Lines whose copied account name, statement or class differs from the
    chart (compared after stripping, and upper-casing statement and class).
    One row per line and differing attribute, with the line's raw value and
    the chart's cleaned value; a null on one side only differs."""
    chart = accounts.select(
        ustrip("account_code").alias("account_code"),
        ustrip("account_name").alias("chart_account_name"),
        strip_upper("statement").alias("chart_financial_statement"),
        strip_upper("financial_class").alias("chart_financial_class"))
    joined = silver.join(chart, "account_code")
    attrs = [("account_name", ustrip("account_name")),
             ("financial_statement", strip_upper("financial_statement")),
             ("financial_class", strip_upper("financial_class"))]
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"),
                               F.col(a).alias("line_value"),
                               F.col(f"chart_{a}").alias("chart_value"),
                               (~cleaned.eqNullSafe(F.col(f"chart_{a}"))).alias("differs"))
                      for a, cleaned in attrs])
    return (joined.select("entry_id", "line_number", "account_code",
                          F.inline(pairs))
            .where("differs").drop("differs"))


def currency_mismatch_lines(silver: DataFrame, entities: DataFrame) -> DataFrame:
    """Lines booked in a currency other than their entity's functional
    currency (entities unknown to the master are not checked)."""
    ents = entities.select(ustrip("entity_id").alias("entity_id"),
                           strip_upper("currency").alias("functional_currency"))
    return (silver.join(ents, "entity_id")
            .where(~F.col("currency_code").eqNullSafe(F.col("functional_currency")))
            .select("entry_id", "line_number", "entity_id", "currency_code",
                    "functional_currency"))


def duplicate_version_history(lines: DataFrame) -> DataFrame:
    """For each (entry_id, line_number) delivered more than once: rows,
    distinct versions, first and last ``ingest_seq`` and whether the USD
    amount changed between rows."""
    return (lines.groupBy("entry_id", "line_number")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("ingest_seq").alias("version_count"),
                 F.min("ingest_seq").alias("first_seq"),
                 F.max("ingest_seq").alias("last_seq"),
                 (F.min("amount_usd") != F.max("amount_usd")).alias("amount_changed"))
            .where(F.col("row_count") > 1))


def load_partition_impact(lines: DataFrame) -> DataFrame:
    """Which (year, month) partitions each nightly load touches: rows per
    load date and month of ``entry_date``, and how many months behind the
    load the month is."""
    d = F.to_date("entry_date", "yyyy-MM-dd")
    load = F.to_date("loaded_at")
    grouped = (lines.groupBy(load.alias("load_date"), F.year(d).alias("year"),
                             F.month(d).alias("month"))
               .agg(F.count(F.lit(1)).alias("line_count")))
    return grouped.withColumn(
        "months_behind",
        (F.year("load_date") * 12 + F.month("load_date")
         - (F.col("year") * 12 + F.col("month"))).cast("int"))


def late_arrivals_by_month(silver: DataFrame, min_days: int = 30) -> DataFrame:
    """Per month of ``entry_date``: all lines, the lines loaded at least
    ``min_days`` days after their entry date, their USD amount and the
    longest delay in days. Late lines make a month's partition change after
    it was first written, so this shows which months reloads must rewrite."""
    delay = F.datediff(F.to_date("loaded_at"), F.col("entry_date"))
    late = delay >= min_days
    return (silver.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.sum(late.cast("long")).alias("late_lines"),
                 _sum0(F.when(late, F.col("amount_usd"))).alias("late_amount_usd"),
                 F.max(delay).alias("max_delay_days"))
            .orderBy("year", "month"))


def orphan_key_audit(silver: DataFrame, accounts: DataFrame, entities: DataFrame,
                     cost_centers: DataFrame) -> DataFrame:
    """Codes on ledger lines that have no row in their master: one row per
    (dimension, code) with the number of lines and their USD amount. Null
    codes are not orphans. One scan: each line is expanded to its three codes,
    the known codes are removed with a broadcast anti join, and only orphan
    groups are aggregated."""
    known = reduce(DataFrame.unionByName, [
        accounts.select(F.lit("account").alias("dimension"), ustrip("account_code").alias("code")),
        entities.select(F.lit("entity").alias("dimension"), ustrip("entity_id").alias("code")),
        cost_centers.select(F.lit("cost_center").alias("dimension"),
                            ustrip("cost_center_id").alias("code")),
    ]).where(F.col("code").isNotNull())
    codes = silver.select(
        F.inline(F.array(
            F.struct(F.lit("account").alias("dimension"), F.col("account_code").alias("code")),
            F.struct(F.lit("entity").alias("dimension"), F.col("entity_id").alias("code")),
            F.struct(F.lit("cost_center").alias("dimension"),
                     F.col("cost_center_id").alias("code")))),
        "amount_usd").where(F.col("code").isNotNull())
    orphans = codes.join(known, ["dimension", "code"], "left_anti")
    return (orphans.groupBy("dimension", "code")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 _sum0(to_money("amount_usd")).alias("amount_usd")))


def out_of_calendar_lines(silver: DataFrame, start: str, end: str) -> DataFrame:
    """Lines dated before ``start`` or after ``end`` (inclusive bounds), which
    a calendar-joined report would lose."""
    return (silver.where((F.col("entry_date") < F.lit(start).cast("date"))
                         | (F.col("entry_date") > F.lit(end).cast("date")))
            .select("entry_id", "line_number", "entry_date", "entity_id",
                    to_money("amount_usd").alias("amount_usd")))


# The same results stated in DuckDB SQL over the landing tables (test expectations).

_SILVER = _duck.SILVER_LEDGER

LEDGER_BALANCE_SQL = f"""
SELECT d::decimal(38,2) AS total_debits, c::decimal(38,2) AS total_credits,
       abs(d - c)::decimal(38,2) AS difference, abs(d - c) <= 0 AS passed
FROM (SELECT coalesce(sum(CASE WHEN entry_type = 'DEBIT' THEN amount_usd END), 0) AS d,
             coalesce(sum(CASE WHEN entry_type = 'CREDIT' THEN amount_usd END), 0) AS c
      FROM ({_SILVER}))
"""

TOTALS_BY_SIDE_SQL = f"""
SELECT entry_type, sum(amount_usd)::decimal(38,2) AS total_usd, count(*) AS line_count
FROM ({_SILVER}) GROUP BY entry_type
"""

UNBALANCED_ENTRIES_SQL = f"""
SELECT entry_id, d::decimal(38,2) AS debit_usd, c::decimal(38,2) AS credit_usd,
       (d - c)::decimal(38,2) AS difference
FROM (SELECT entry_id,
             coalesce(sum(CASE WHEN entry_type = 'DEBIT' THEN amount_usd END), 0) AS d,
             coalesce(sum(CASE WHEN entry_type = 'CREDIT' THEN amount_usd END), 0) AS c
      FROM ({_SILVER}) GROUP BY entry_id)
WHERE abs(d - c) > 0
"""

NULL_CENSUS_SQL = f"""
WITH n AS (UNPIVOT (SELECT {', '.join(f'count(*) - count("{c}") AS "{c}"' for c in (
    "entry_id", "line_number", "entry_date", "timestamp", "entity_id", "cost_center_id",
    "account_code", "account_name", "financial_statement", "financial_class", "entry_type",
    "currency_code", "amount_local", "exchange_rate_to_usd", "amount_usd",
    "document_reference", "description", "ingest_seq", "loaded_at", "year", "month",
    "quarter", "day_name", "is_weekend"))} FROM ({_SILVER}))
    ON COLUMNS(*) INTO NAME column_name VALUE null_count)
SELECT column_name, null_count::bigint AS null_count FROM n
UNION ALL SELECT '*', sum(null_count)::bigint FROM n
"""

ENTITY_VOLUME_SQL = f"""
SELECT entity_id, count(*) AS line_count, sum(amount_usd)::decimal(38,2) AS volume_usd
FROM ({_SILVER}) GROUP BY entity_id
"""

CHECK_UNIQUE_SQL = f"""
SELECT md5(entry_id || '-' || cast(line_number AS varchar)) AS ledger_line_key,
       count(*) AS occurrences
FROM ({_duck.NORMALIZED_LEDGER})
WHERE line_number IS NOT NULL AND entry_id IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""

CHECK_NOT_NULL_SQL = f"""
SELECT entry_id, line_number FROM ({_SILVER}) WHERE account_code IS NULL
"""

DEDUP_REPORT_SQL = f"""
SELECT count(*) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT entry_id, line_number
                              FROM ({_duck.NORMALIZED_LEDGER}))) AS rows_kept,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT entry_id, line_number
                                         FROM ({_duck.NORMALIZED_LEDGER})))
           AS duplicates_removed
FROM journal_lines
"""

PARTITION_VOLUME_SQL = f"""
WITH q AS (SELECT year, quarter, count(*) AS line_count FROM ({_SILVER}) GROUP BY 1, 2)
SELECT year, quarter, line_count,
       (SELECT sum(line_count) FROM q)::bigint AS total_lines,
       (SELECT count(DISTINCT year) FROM q)::bigint AS year_count,
       (SELECT list(DISTINCT year ORDER BY year) FROM q) AS years
FROM q
"""

FX_CONVERSION_AUDIT_SQL = f"""
SELECT entry_id, line_number, currency_code, amount_local, exchange_rate_to_usd, amount_usd,
       expected_usd, (amount_usd - expected_usd)::decimal(18,2) AS difference
FROM (SELECT *, (amount_local::decimal(38,2) * exchange_rate_to_usd::decimal(38,12))::decimal(18,2)
                 AS expected_usd
      FROM ({_SILVER}))
WHERE amount_usd IS DISTINCT FROM expected_usd OR amount_usd IS NULL OR expected_usd IS NULL
"""

ACCOUNT_ATTRIBUTE_DRIFT_SQL = f"""
WITH l AS (SELECT s.entry_id, s.line_number, s.account_code, s.account_name,
                  s.financial_statement, s.financial_class,
                  a.account_name AS c_name, a.financial_statement AS c_st,
                  a.financial_class AS c_cl
           FROM ({_SILVER}) s JOIN ({_duck.ACCOUNTS}) a ON s.account_code = a.account_code)
SELECT entry_id, line_number, account_code, 'account_name' AS attribute,
       account_name AS line_value, c_name AS chart_value
FROM l WHERE {_duck.strip('account_name')} IS DISTINCT FROM c_name
UNION ALL
SELECT entry_id, line_number, account_code, 'financial_statement', financial_statement, c_st
FROM l WHERE upper({_duck.strip('financial_statement')}) IS DISTINCT FROM c_st
UNION ALL
SELECT entry_id, line_number, account_code, 'financial_class', financial_class, c_cl
FROM l WHERE upper({_duck.strip('financial_class')}) IS DISTINCT FROM c_cl
"""

CURRENCY_MISMATCH_LINES_SQL = f"""
SELECT s.entry_id, s.line_number, s.entity_id, s.currency_code, e.functional_currency
FROM ({_SILVER}) s JOIN ({_duck.ENTITIES}) e ON s.entity_id = e.entity_id
WHERE s.currency_code IS DISTINCT FROM e.functional_currency
"""

DUPLICATE_VERSION_HISTORY_SQL = f"""
SELECT {_duck.strip('entry_id')} AS entry_id, line_number, count(*) AS row_count,
       count(DISTINCT ingest_seq) AS version_count, min(ingest_seq) AS first_seq,
       max(ingest_seq) AS last_seq, count(DISTINCT amount_usd) > 1 AS amount_changed
FROM journal_lines GROUP BY 1, 2 HAVING count(*) > 1
"""

LOAD_PARTITION_IMPACT_SQL = """
SELECT cast(loaded_at AS date) AS load_date, cast(year(cast(entry_date AS date)) AS integer) AS year,
       cast(month(cast(entry_date AS date)) AS integer) AS month, count(*) AS line_count,
       cast((year(cast(loaded_at AS date)) * 12 + month(cast(loaded_at AS date)))
            - (year(cast(entry_date AS date)) * 12 + month(cast(entry_date AS date))) AS integer)
           AS months_behind
FROM journal_lines GROUP BY 1, 2, 3, 5
"""

ORPHAN_KEY_AUDIT_SQL = f"""
WITH s AS ({_SILVER}),
     codes AS (SELECT 'account' AS dimension, account_code AS code, amount_usd FROM s
               UNION ALL SELECT 'entity', entity_id, amount_usd FROM s
               UNION ALL SELECT 'cost_center', cost_center_id, amount_usd FROM s),
     known AS (SELECT 'account' AS dimension, account_code AS code FROM ({_duck.ACCOUNTS})
               UNION ALL SELECT 'entity', entity_id FROM ({_duck.ENTITIES})
               UNION ALL SELECT 'cost_center', cost_center_id FROM ({_duck.COST_CENTERS}))
SELECT dimension, code, count(*) AS line_count, sum(amount_usd)::decimal(38,2) AS amount_usd
FROM codes WHERE code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM known k
                  WHERE k.dimension = codes.dimension AND k.code = codes.code)
GROUP BY 1, 2
"""

OUT_OF_CALENDAR_LINES_SQL = f"""
SELECT entry_id, line_number, entry_date, entity_id, amount_usd FROM ({_SILVER})
WHERE entry_date < DATE '2021-01-01' OR entry_date > DATE '2026-12-31'
"""

_GOLD_FACT = f"""
SELECT md5(entry_id || '-' || cast(line_number AS varchar)) AS ledger_line_key,
       cast(strftime(entry_date, '%Y%m%d') AS integer) AS date_key,
       md5(account_code) AS account_key, md5(entity_id) AS entity_key, amount_usd,
       CASE WHEN entry_type = 'DEBIT' THEN amount_usd ELSE 0 END AS d,
       CASE WHEN entry_type = 'CREDIT' THEN amount_usd ELSE 0 END AS c
FROM ({_SILVER})
"""


def _not_null_sql(table: str, source: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'not_null' AS check_name, "
            f"count(*) FILTER (WHERE {column} IS NULL) AS failures FROM ({source})")


def _unique_sql(table: str, source: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'unique' AS check_name, "
            f"(SELECT count(*) FROM (SELECT {column} FROM ({source}) WHERE {column} IS NOT NULL "
            f"GROUP BY 1 HAVING count(*) > 1)) AS failures")


_CALENDAR_KEYS = """
SELECT cast(strftime(d, '%Y%m%d') AS integer) AS date_key
FROM (SELECT unnest(generate_series(min(cast(entry_date AS date)), max(cast(entry_date AS date)),
                                    INTERVAL 1 DAY)) AS d FROM journal_lines)
"""
_DIM_ACCOUNTS = f"SELECT md5(account_code) AS account_key, account_code FROM ({_duck.ACCOUNTS})"
_DIM_ENTITIES = f"SELECT md5(entity_id) AS entity_key FROM ({_duck.ENTITIES})"
_DIM_CCS = f"SELECT md5(cost_center_id) AS cost_center_key FROM ({_duck.COST_CENTERS})"

QUALITY_SUITE_SQL = "SELECT *, failures = 0 AS passed FROM (" + " UNION ALL ".join(
    [_not_null_sql("fact_ledger", _GOLD_FACT, c) for c in (
        "ledger_line_key", "date_key", "account_key", "entity_key", "amount_usd")]
    + [_unique_sql("fact_ledger", _GOLD_FACT, "ledger_line_key")]
    + [_not_null_sql("dim_accounts", _DIM_ACCOUNTS, c) for c in ("account_key", "account_code")]
    + [_unique_sql("dim_accounts", _DIM_ACCOUNTS, c) for c in ("account_key", "account_code")]
    + [_not_null_sql("dim_entities", _DIM_ENTITIES, "entity_key"),
       _unique_sql("dim_entities", _DIM_ENTITIES, "entity_key"),
       _not_null_sql("dim_cost_centers", _DIM_CCS, "cost_center_key"),
       _unique_sql("dim_cost_centers", _DIM_CCS, "cost_center_key"),
       _not_null_sql("dim_calendar", _CALENDAR_KEYS, "date_key"),
       _unique_sql("dim_calendar", _CALENDAR_KEYS, "date_key"),
       f"SELECT 'fact_ledger', '*', 'balanced', "
       f"CASE WHEN abs(coalesce(sum(d), 0) - coalesce(sum(c), 0)) > 0.01 THEN 1 ELSE 0 END "
       f"FROM ({_GOLD_FACT})"]) + ")"

LATE_ARRIVALS_BY_MONTH_SQL = f"""
SELECT year, month, count(*) AS line_count,
       count(*) FILTER (WHERE cast(loaded_at AS date) - entry_date >= 30) AS late_lines,
       coalesce(sum(amount_usd) FILTER (WHERE cast(loaded_at AS date) - entry_date >= 30), 0)
           ::decimal(38,2) AS late_amount_usd,
       max(cast(loaded_at AS date) - entry_date)::integer AS max_delay_days
FROM ({_SILVER}) GROUP BY 1, 2
"""

BRONZE_TO_REPORT_BRIDGE_SQL = f"""
WITH copies AS (
    SELECT *, row_number() OVER (PARTITION BY ingest_seq) > 1 AS resent, {_duck.money('amount_usd')} AS usd,
           ingest_seq < max(ingest_seq) OVER (PARTITION BY entry_id, line_number) AS superseded,
           coalesce(account_code IN (SELECT account_code FROM ({_duck.ACCOUNTS}))
                    AND entity_id IN (SELECT entity_id FROM ({_duck.ENTITIES})), false) AS matched
    FROM ({_duck.NORMALIZED_LEDGER})),
kinds AS (
    SELECT cast(entry_date AS date) AS d, usd, CASE WHEN resent THEN 'resent' WHEN superseded THEN 'superseded'
                                                   WHEN matched THEN 'reported' ELSE 'unmatched' END AS kind
    FROM copies)
SELECT cast(year(d) AS integer) AS year, cast(month(d) AS integer) AS month,
       count(*) AS received_rows, sum(usd)::decimal(38,2) AS received_usd,
       {", ".join(f"count(*) FILTER (kind = '{kind}') AS {kind}_rows, "
                  f"coalesce(sum(usd) FILTER (kind = '{kind}'), 0)::decimal(38,2) AS {kind}_usd"
                  for kind in ("resent", "superseded", "unmatched", "reported"))}
FROM kinds GROUP BY 1, 2
"""
