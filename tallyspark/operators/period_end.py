"""Period-end accounting: monthly balances, closing entries, cash flow,
translation at closing rates, the ledger as a book, restatements and entries
that look booked twice.

Reports first sum the ledger up to months, so what they fill, accumulate or
join afterwards is bounded by masters and months, not by the number of lines.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import credit_amount, debit_amount, to_total, ustrip
from tallyspark.functions.money import convert_total
from tallyspark.operators import _duck, posting
from tallyspark.operators.cleanse import cast_ledger_types, normalize_ledger_codes
from tallyspark.operators.posting import USD, chart_attributes
from tallyspark.operators.reports import classified_lines
from tallyspark.operators.star import Star
from tallyspark.schemas import DEBIT, EXPENSE_CLASS, INCOME_STATEMENT, LEDGER_KEY, MONEY, REVENUE_CLASS
from tallyspark.session import checkpoint_dir

RETAINED_EARNINGS = "3.3.01.01"
CASH_ACCOUNTS = "1.1.05."
CLOSING_DAY = 11
REPEAT_DAYS = 7
ANNUAL_PLANS = "4.1.03.01"


def _sides(lines: DataFrame) -> tuple[Column, Column]:
    return tuple(side("entry_type", "amount_usd") for side in (debit_amount, credit_amount))


def _every_month(moved: DataFrame, keys: Sequence[str], last: _dt.date | Column | None) -> DataFrame:
    """Repeats each row of month ``moved_in`` for all months up to the next row
    of its ``keys``, or up to ``last``, as ``month_start``."""
    order = Window.partitionBy(*keys).orderBy("moved_in")
    until = F.coalesce(F.add_months(F.lead("moved_in").over(order), -1), F.lit(last).cast("date"))
    return (moved.withColumn("until", until).where("moved_in <= until")
            .withColumn("month_start", F.explode(F.sequence("moved_in", "until", F.expr("interval 1 month"))))
            .drop("until"))


def trial_balance_by_entity_month(star: Star) -> DataFrame:
    """Movement and closing balance of each entity's accounts in every month
    from the account's first one to the ledger's last, also without movement.

    The closing balance is signed by the account's normal side and runs on over
    the years. The monthly movements are stored once, as the last month is
    needed before they are filled.
    """
    checkpoint_dir(star.fact.sparkSession)
    moved = (classified_lines(star)
             .groupBy("entity_id", F.col("chart_account_code").alias("account_code"),
                      F.col("chart_account_name").alias("account_name"), "normal_balance_multiplier",
                      F.trunc("entry_date", "month").alias("moved_in"))
             .agg(to_total(F.sum("debit_amount_usd")).alias("debits"),
                  to_total(F.sum("credit_amount_usd")).alias("credits")).checkpoint())
    last = moved.agg(F.max("moved_in")).first()[0]
    account = ["entity_id", "account_code"]
    running = F.sum(F.col("debits") - F.col("credits")).over(Window.partitionBy(*account).orderBy("moved_in"))
    filled = _every_month(moved.withColumn("balance", running), account, last)
    own = F.col("month_start") == F.col("moved_in")
    return filled.select(
        *account, F.year("month_start").alias("year"), F.month("month_start").alias("month"),
        F.date_format("month_start", "yyyy-MM").alias("year_month"), "account_name",
        to_total(F.when(own, F.col("debits")).otherwise(0)).alias("debit_usd"),
        to_total(F.when(own, F.col("credits")).otherwise(0)).alias("credit_usd"),
        to_total(F.col("balance") * F.col("normal_balance_multiplier")).alias("closing_balance"))


def closing_entries(star: Star, retained_earnings: str = RETAINED_EARNINGS) -> DataFrame:
    """The lines that bring each entity's income-statement accounts to zero at
    the end of every year, with the result moved to ``retained_earnings``."""
    lines = classified_lines(star).where((F.col("chart_statement") == INCOME_STATEMENT)
                                         & (F.col("chart_account_code") != retained_earnings))
    left = (lines.groupBy("entity_id", F.year("entry_date").alias("year"), F.col("chart_account_code").alias("code"))
            .agg(to_total(F.sum(F.col("debit_amount_usd") - F.col("credit_amount_usd"))).alias("net")))
    # What closes an account comes back on retained earnings; debits are positive.
    both = F.array(F.struct(F.col("code").alias("account_code"), (-F.col("net")).alias("amount")),
                   F.struct(F.lit(retained_earnings).alias("account_code"), F.col("net").alias("amount")))
    posted = (left.select("entity_id", "year", F.inline(both))
              .groupBy("entity_id", "year", "account_code").agg(to_total(F.sum("amount")).alias("amount"))
              .where("amount <> 0"))
    return posted.select(
        "entity_id", F.concat(F.lit("FY"), F.col("year").cast("string")).alias("fiscal_year"), "account_code",
        F.make_date("year", F.lit(12), F.lit(31)).alias("entry_date"),
        F.when(F.col("amount") > 0, "DEBIT").otherwise("CREDIT").alias("entry_type"),
        F.abs("amount").alias("amount_usd"))


def cash_flow_by_month(silver: DataFrame, accounts: DataFrame, cash: str = CASH_ACCOUNTS) -> DataFrame:
    """Where cash came from and went to, by month and counterpart account.

    Takes the entries with a line on an account that starts with ``cash``; their
    other lines explain the cash. Accounts missing from the chart stay, unnamed.
    """
    is_cash = F.coalesce(F.col("account_code").startswith(cash), F.lit(False))
    lines = silver.select("entry_id", "year", "month", "account_code", "entry_type", "amount_usd",
                          is_cash.alias("cash"))
    moving = lines.withColumn("moves_cash", F.max("cash").over(Window.partitionBy("entry_id")))
    debits, credits = _sides(moving)
    flows = (moving.where("moves_cash and not cash").groupBy("year", "month", "account_code")
             .agg(to_total(F.sum(credits)).alias("cash_in_usd"), to_total(F.sum(debits)).alias("cash_out_usd")))
    return flows.join(chart_attributes(accounts), "account_code", "left").select(
        "year", "month", "account_code", "account_name", "financial_class", "cash_in_usd", "cash_out_usd",
        to_total(F.col("cash_in_usd") - F.col("cash_out_usd")).alias("net_cash_usd"))


def revenue_recognition_by_month(silver: DataFrame, account: str = ANNUAL_PLANS, months: int = 12) -> DataFrame:
    """Sales of ``account`` spread evenly over ``months`` months of service: per
    entity and month what was billed, earned and is still deferred.

    A line earns the same rounded part every month and what is left in the last
    one; debits cancel sales. Lines are summed by month before they are spread,
    so only a few rows an entity and month are shuffled.
    """
    amount = F.when(F.col("entry_type") == DEBIT, -F.col("amount_usd")).otherwise(F.col("amount_usd"))
    sold = (silver.where((F.col("account_code") == account) & F.col("entry_type").isin(DEBIT, "CREDIT"))
            .groupBy("entity_id", F.trunc("entry_date", "month").alias("sold_in"))
            .agg(to_total(F.sum(amount)).alias("billed"), to_total(F.sum(F.round(amount / months, 2))).alias("part")))
    part = F.when(F.col("k") < months - 1, F.col("part")).otherwise(F.col("billed") - F.col("part") * (months - 1))
    moved = (sold.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
             .groupBy("entity_id", F.add_months("sold_in", F.col("k")).alias("moved_in"))
             .agg(to_total(F.sum(F.when(F.col("k") == 0, F.col("billed")).otherwise(0))).alias("billed"),
                  to_total(F.sum(part)).alias("earned")))
    running = F.sum(F.col("billed") - F.col("earned")).over(Window.partitionBy("entity_id").orderBy("moved_in"))
    own = F.col("month_start") == F.col("moved_in")
    return _every_month(moved.withColumn("deferred", running), ["entity_id"], F.col("moved_in")).select(
        "entity_id", F.year("month_start").alias("year"), F.month("month_start").alias("month"),
        F.date_format("month_start", "yyyy-MM").alias("year_month"),
        to_total(F.when(own, F.col("billed")).otherwise(0)).alias("billed_usd"),
        to_total(F.when(own, F.col("earned")).otherwise(0)).alias("earned_usd"),
        to_total("deferred").alias("deferred_usd"))


def closing_rate_translation(silver: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Assets and liabilities at the rate of each month's end, beside the USD
    booked at daily rates. ``rates`` are those of ``normalize_fx_rates``; its
    month ends are reported, and a missing rate fails the job."""
    chart = chart_attributes(accounts).where(F.col("financial_class").isin("ACTIVO", "PASIVO")).select("account_code")
    balance = ["entity_id", "account_code", "currency_code"]
    side = F.when(F.col("entry_type") == DEBIT, 1).when(F.col("entry_type") == "CREDIT", -1).otherwise(0)
    moved = (silver.join(chart, "account_code").groupBy(*balance, F.trunc("entry_date", "month").alias("moved_in"))
             .agg(*[to_total(F.sum(F.col(c) * side)).alias(c) for c in ("amount_local", "amount_usd")]))
    order = Window.partitionBy(*balance).orderBy("moved_in")
    sums = moved.select(*balance, "moved_in", to_total(F.sum("amount_local").over(order)).alias("local_balance"),
                        to_total(F.sum("amount_usd").over(order)).alias("booked_usd"))
    ends = rates.where(F.col("rate_date") == F.last_day("rate_date"))
    last = ends.agg(F.max(F.trunc("rate_date", "month"))).first()[0]
    at_end = (_every_month(sums, balance, last).withColumn("month_end", F.last_day("month_start"))
              .join(ends.select(F.col("rate_date").alias("month_end")).distinct(), "month_end"))
    rated = at_end.join(ends.select(F.col("rate_date").alias("month_end"), F.col("currency").alias("currency_code"),
                                    "rate_to_usd"), ["month_end", "currency_code"], "left")
    rate = F.when(F.col("currency_code") == USD, F.lit(1)).otherwise(F.col("rate_to_usd")).cast("decimal(18,12)")
    missing = F.concat(F.lit("no closing rate for "), F.coalesce("currency_code", F.lit("<null>")), F.lit(" on "),
                       F.col("month_end").cast("string"))
    return (rated.withColumn("closing_rate", rate)
            .where(F.when(F.col("closing_rate").isNull(), F.raise_error(missing)).otherwise(F.lit(True)))
            .withColumn("translated_usd", convert_total("local_balance", "closing_rate"))
            .select(*balance, "month_end", "local_balance", "booked_usd", "closing_rate", "translated_usd",
                    to_total(F.col("translated_usd") - F.col("booked_usd")).alias("adjustment")))


def general_ledger_book(silver: DataFrame) -> DataFrame:
    """Every line under its entity and account in order of time, with the
    account's running balance (debits less credits).

    Balances run within a day and start from the account's balance of the days
    before, so that a busy account is spread over as many tasks as it has days.
    The lines are stored once for both steps.
    """
    checkpoint_dir(silver.sparkSession)
    debits, credits = _sides(silver)
    lines = silver.select(
        "entity_id", "account_code", "entry_date", "timestamp", "entry_id", "line_number", "document_reference",
        debits.cast(MONEY).alias("debit_usd"), credits.cast(MONEY).alias("credit_usd")).checkpoint()
    account = ["entity_id", "account_code"]
    net = F.col("debit_usd") - F.col("credit_usd")
    before = Window.partitionBy(*account).orderBy("entry_date").rowsBetween(Window.unboundedPreceding, -1)
    opening = (lines.groupBy(*account, "entry_date").agg(to_total(F.sum(net)).alias("net"))
               .select(*account, "entry_date", F.sum("net").over(before).alias("net"), F.lit(False).alias("is_line")))
    rows = lines.withColumns({"net": to_total(net), "is_line": F.lit(True)}).unionByName(
        opening, allowMissingColumns=True)
    day = (Window.partitionBy(*account, "entry_date").orderBy("is_line", "timestamp", "entry_id", "line_number")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.withColumn("running_balance", to_total(F.sum("net").over(day))).where("is_line").select(
        *lines.columns, "running_balance")


def period_restatement(bronze: DataFrame, accounts: DataFrame, closing_day: int = CLOSING_DAY) -> DataFrame:
    """Revenue and expenses of each month as its books closed, and as of now.

    A month closes at the start of ``closing_day`` of the next month. A line's
    version counts at the close of its own month if it had arrived and no later
    version had; both views come from one pass over the versions of each line.
    """
    newer = Window.partitionBy(*LEDGER_KEY).orderBy(F.desc("ingest_seq"), F.asc_nulls_last("loaded_at"))
    versions = normalize_ledger_codes(bronze).withColumns({
        "is_last": F.row_number().over(newer) == 1,
        "replaced_at": F.min("loaded_at").over(newer.rowsBetween(Window.unboundedPreceding, -1))})
    lines = cast_ledger_types(versions)
    close = F.date_add(F.add_months(F.trunc("entry_date", "month"), 1), closing_day - 1).cast("timestamp_ntz")
    at_close = (F.col("loaded_at") < close) & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= close))
    debits, credits = _sides(lines)
    seen = (lines.select("account_code", "is_last", F.coalesce(at_close, F.lit(False)).alias("at_close"),
                         F.year("entry_date").alias("year"), F.month("entry_date").alias("month"),
                         (debits - credits).alias("net")).where("is_last or at_close")
            .join(chart_attributes(accounts).where(F.col("financial_statement") == INCOME_STATEMENT), "account_code"))

    def total(kind: str, view: str, sign: int) -> Column:
        counts = (F.col("financial_class") == kind) & F.col(view)
        return to_total(F.sum(F.when(counts, F.col("net") * sign).otherwise(0)))

    sums = seen.groupBy("year", "month").agg(
        total(REVENUE_CLASS, "at_close", -1).alias("revenue_at_close"), total(REVENUE_CLASS, "is_last", -1).alias("revenue_now"),
        total(EXPENSE_CLASS, "at_close", 1).alias("expenses_at_close"), total(EXPENSE_CLASS, "is_last", 1).alias("expenses_now"))
    return sums.select(
        "year", "month", F.format_string("%04d-%02d", "year", "month").alias("year_month"),
        "revenue_at_close", "revenue_now",
        to_total(F.col("revenue_now") - F.col("revenue_at_close")).alias("revenue_change"),
        "expenses_at_close", "expenses_now",
        to_total(F.col("expenses_now") - F.col("expenses_at_close")).alias("expenses_change"))


def repeated_entries_audit(silver: DataFrame, days: int = REPEAT_DAYS) -> DataFrame:
    """Entries whose lines another entry has too, dated at most ``days`` before.

    Lines agree in entity, account, side, currency and local amount, each as
    often. An entry is known by its line count and two sums of line hashes, which
    don't depend on the order of lines and need no list of them. Equal entries
    are put in order day by day; of earlier days, one row tells the last entry,
    so a common price doesn't gather all its sales in one task.
    """
    checkpoint_dir(silver.sparkSession)
    same = ["entity_id", "account_code", "entry_type", "currency_code", "amount_local"]
    told = [*same, *(F.col(c).isNull() for c in same)]
    alike = ["line_count", "lines_0", "lines_1"]
    debits, _ = _sides(silver)
    entries = silver.groupBy("entry_id").agg(
        F.min("entry_date").alias("entry_date"), F.count("*").alias("line_count"),
        to_total(F.sum(debits)).alias("debit_usd"),
        *[F.sum(F.xxhash64(F.lit(k), *told).cast("decimal(20,0)")).alias(f"lines_{k}") for k in range(2)]).checkpoint()
    dates = Window.partitionBy(*alike).orderBy("entry_date")
    before = (entries.groupBy(*alike, "entry_date").agg(F.max("entry_id").alias("last_id"))
              .select(*alike, "entry_date", F.lag("last_id").over(dates).alias("entry_id"),
                      F.lag("entry_date").over(dates).alias("dated"), F.lit(False).alias("is_entry")))
    day = Window.partitionBy(*alike, "entry_date").orderBy("is_entry", "entry_id")
    return (entries.withColumns({"dated": F.col("entry_date"), "is_entry": F.lit(True)})
            .unionByName(before, allowMissingColumns=True)
            .withColumns({"previous_entry_id": F.lag("entry_id").over(day),
                          "days_apart": F.date_diff("entry_date", F.lag("dated").over(day))})
            .where(F.col("is_entry") & (F.col("days_apart") <= days))
            .select("entry_id", "previous_entry_id", "entry_date", "days_apart", "line_count", "debit_usd"))


def entry_faults(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Normalized, deduplicated raw lines with the ``reasons`` to hold their
    whole entry back, joined by commas, or null: ``invalid_date``,
    ``missing_value``, ``unknown_account``, ``unbalanced``."""
    def real(column: str, form: str, pattern: str) -> Column:
        return F.coalesce(F.col(column).rlike(pattern) & F.try_to_timestamp(F.col(column), F.lit(form)).isNotNull(), F.lit(False))

    day = r"\d{4}-\d{2}-\d{2}"
    chart = accounts.select(ustrip("account_code").alias("account_code"), F.lit(True).alias("_known")).distinct()
    entry = Window.partitionBy("entry_id")
    debits, credits = (side("entry_type", F.col("amount_usd").cast(MONEY)) for side in (debit_amount, credit_amount))
    faults = {
        "invalid_date": F.max(~(real("entry_date", "yyyy-MM-dd", f"^{day}$")
                                & real("timestamp", "yyyy-MM-dd HH:mm:ss", rf"^{day} \d{{2}}:\d{{2}}:\d{{2}}$"))).over(entry),
        "missing_value": F.max(F.col("line_number").isNull() | F.col("account_code").isNull()).over(entry),
        "unknown_account": F.max(F.col("account_code").isNotNull() & F.col("_known").isNull()).over(entry),
        "unbalanced": F.sum(debits).over(entry) != F.sum(credits).over(entry),
    }
    reasons = F.concat_ws(",", *[F.when(found, name) for name, found in faults.items()])
    return (lines.join(chart, "account_code", "left").withColumn("reasons", F.nullif(reasons, F.lit("")))
            .select(*lines.columns, "reasons"))


# The same results stated in DuckDB SQL over the landing tables (test expectations).

_DEBIT = "CASE WHEN entry_type = 'DEBIT' THEN amount_usd ELSE 0 END"
_CREDIT = "CASE WHEN entry_type = 'CREDIT' THEN amount_usd ELSE 0 END"

TRIAL_BALANCE_BY_ENTITY_MONTH_SQL = f"""
WITH lines AS (
    SELECT l.entity_id, l.account_code, a.account_name, a.normal_balance,
           cast(date_trunc('month', l.entry_date) AS date) AS m, debit_usd, credit_usd
    FROM ({_duck.CLASSIFIED_LEDGER}) l JOIN ({_duck.ACCOUNTS}) a ON l.account_code = a.account_code),
pairs AS (
    SELECT entity_id, account_code, account_name, normal_balance, min(m) AS low FROM lines GROUP BY 1, 2, 3, 4),
months AS (
    SELECT * EXCLUDE (low), cast(unnest(generate_series(low, (SELECT max(m) FROM lines), INTERVAL 1 MONTH)) AS date) AS m
    FROM pairs)
SELECT p.entity_id, p.account_code, cast(year(p.m) AS integer) AS year, cast(month(p.m) AS integer) AS month,
       strftime(p.m, '%Y-%m') AS year_month, p.account_name,
       sum(CASE WHEN l.m = p.m THEN debit_usd ELSE 0 END)::decimal(38,2) AS debit_usd,
       sum(CASE WHEN l.m = p.m THEN credit_usd ELSE 0 END)::decimal(38,2) AS credit_usd,
       (sum(debit_usd - credit_usd) * CASE p.normal_balance WHEN 'DEBIT' THEN 1 WHEN 'CREDIT' THEN -1 ELSE 0 END)
       ::decimal(38,2) AS closing_balance
FROM months p JOIN lines l ON l.entity_id = p.entity_id AND l.account_code = p.account_code AND l.m <= p.m
GROUP BY p.entity_id, p.account_code, p.account_name, p.normal_balance, p.m
"""

FISCAL_YEAR_CLOSE_SQL = f"""
WITH nets AS (
    SELECT entity_id, year, account_code, sum(debit_usd - credit_usd) AS net FROM ({_duck.CLASSIFIED_LEDGER})
    WHERE chart_statement = 'INCOME_STATEMENT' AND account_code <> '{RETAINED_EARNINGS}' GROUP BY 1, 2, 3),
posted AS (
    SELECT entity_id, year, account_code, -net AS amount FROM nets
    UNION ALL SELECT entity_id, year, '{RETAINED_EARNINGS}', sum(net) FROM nets GROUP BY 1, 2)
SELECT entity_id, 'FY' || year AS fiscal_year, account_code, make_date(year, 12, 31) AS entry_date,
       CASE WHEN amount > 0 THEN 'DEBIT' ELSE 'CREDIT' END AS entry_type, abs(amount)::decimal(38,2) AS amount_usd
FROM posted WHERE amount <> 0
"""

CASH_FLOW_BY_MONTH_SQL = f"""
SELECT l.year, l.month, l.account_code, a.account_name, a.financial_class,
       sum({_CREDIT})::decimal(38,2) AS cash_in_usd, sum({_DEBIT})::decimal(38,2) AS cash_out_usd,
       (sum({_CREDIT}) - sum({_DEBIT}))::decimal(38,2) AS net_cash_usd
FROM ({_duck.SILVER_LEDGER}) l LEFT JOIN ({_duck.ACCOUNTS}) a ON l.account_code = a.account_code
WHERE l.entry_id IN (SELECT entry_id FROM ({_duck.SILVER_LEDGER}) WHERE account_code LIKE '{CASH_ACCOUNTS}%')
  AND (l.account_code IS NULL OR l.account_code NOT LIKE '{CASH_ACCOUNTS}%')
GROUP BY 1, 2, 3, 4, 5
"""

CLOSING_RATE_TRANSLATION_SQL = f"""
WITH lines AS (
    SELECT entity_id, account_code, currency_code, entry_date, amount_local, amount_usd,
           CASE entry_type WHEN 'DEBIT' THEN 1 WHEN 'CREDIT' THEN -1 ELSE 0 END AS side
    FROM ({_duck.CLASSIFIED_LEDGER}) WHERE chart_class IN ('ACTIVO', 'PASIVO')),
ends AS (SELECT DISTINCT rate_date AS month_end FROM fx_quotes WHERE rate_date = last_day(rate_date)),
sums AS (
    SELECT entity_id, account_code, currency_code, month_end, sum(amount_local * side)::decimal(38,2) AS local_balance,
           sum(amount_usd * side)::decimal(38,2) AS booked_usd
    FROM lines JOIN ends ON entry_date <= month_end GROUP BY 1, 2, 3, 4),
rated AS (
    SELECT s.*, r.rate_to_usd AS closing_rate,
           cast(local_balance * 100 AS hugeint) * cast(r.rate_to_usd * 1000000000000 AS hugeint) AS n
    FROM sums s JOIN ({posting.NORMALIZE_FX_RATES_SQL}) r ON r.rate_date = month_end AND r.currency = currency_code),
translated AS (
    SELECT *, (cast(sign(n) * ((2 * abs(n) + 1000000000000) // 2000000000000) AS decimal(30,0))
               * cast(0.01 AS decimal(3,2)))::decimal(38,2) AS translated_usd FROM rated)
SELECT * EXCLUDE (n), (translated_usd - booked_usd)::decimal(38,2) AS adjustment FROM translated
"""

GENERAL_LEDGER_BOOK_SQL = f"""
SELECT entity_id, account_code, entry_date, "timestamp", entry_id, line_number, document_reference,
       ({_DEBIT})::decimal(18,2) AS debit_usd, ({_CREDIT})::decimal(18,2) AS credit_usd,
       sum({_DEBIT} - {_CREDIT}) OVER (
           PARTITION BY entity_id, account_code ORDER BY entry_date, "timestamp", entry_id, line_number NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::decimal(38,2) AS running_balance
FROM ({_duck.SILVER_LEDGER})
"""

# Rebuilds the ledger as it stood at each month's close.
PERIOD_RESTATEMENT_SQL = f"""
WITH versions AS (
    SELECT entry_id, line_number, ingest_seq, loaded_at, account_code, entry_type, {_duck.money('amount_usd')} AS amount_usd,
           cast(date_trunc('month', cast(entry_date AS date)) AS date) AS m
    FROM ({_duck.NORMALIZED_LEDGER})),
closes AS (SELECT DISTINCT m AS closed, m + INTERVAL 1 MONTH + INTERVAL {CLOSING_DAY - 1} DAY AS shut_at FROM versions),
known AS (
    SELECT *, row_number() OVER (PARTITION BY closed, entry_id, line_number ORDER BY ingest_seq DESC) AS place
    FROM closes JOIN versions ON loaded_at < shut_at),
views AS (
    SELECT m, true AS at_close, account_code, {_DEBIT} - {_CREDIT} AS net FROM known WHERE place = 1 AND m = closed
    UNION ALL SELECT cast(date_trunc('month', entry_date) AS date), false, account_code, {_DEBIT} - {_CREDIT}
    FROM ({_duck.SILVER_LEDGER})),
sums AS (
    SELECT m, sum(CASE WHEN financial_class = 'INGRESOS' AND at_close THEN -net ELSE 0 END)::decimal(38,2) AS revenue_at_close,
           sum(CASE WHEN financial_class = 'INGRESOS' AND NOT at_close THEN -net ELSE 0 END)::decimal(38,2) AS revenue_now,
           sum(CASE WHEN financial_class = 'GASTOS' AND at_close THEN net ELSE 0 END)::decimal(38,2) AS expenses_at_close,
           sum(CASE WHEN financial_class = 'GASTOS' AND NOT at_close THEN net ELSE 0 END)::decimal(38,2) AS expenses_now
    FROM views v JOIN ({_duck.ACCOUNTS}) a ON v.account_code = a.account_code
    WHERE financial_statement = 'INCOME_STATEMENT' GROUP BY m)
SELECT cast(year(m) AS integer) AS year, cast(month(m) AS integer) AS month, strftime(m, '%Y-%m') AS year_month,
       * EXCLUDE (m), revenue_now - revenue_at_close AS revenue_change, expenses_now - expenses_at_close AS expenses_change
FROM sums
"""

REPEATED_ENTRIES_AUDIT_SQL = f"""
WITH lines AS (
    SELECT *, concat_ws('|', coalesce(entity_id, '-'), coalesce(account_code, '-'), coalesce(entry_type, '-'),
                        coalesce(currency_code, '-'), coalesce(amount_local::varchar, '-')) AS line
    FROM ({_duck.SILVER_LEDGER})),
entries AS (
    SELECT entry_id, min(entry_date) AS entry_date, count(*) AS line_count, sum({_DEBIT})::decimal(38,2) AS debit_usd,
           string_agg(line, ';' ORDER BY line) AS lines
    FROM lines GROUP BY entry_id),
placed AS (
    SELECT *, lag(entry_id) OVER equals AS previous_entry_id,
           cast(entry_date - lag(entry_date) OVER equals AS integer) AS days_apart
    FROM entries WINDOW equals AS (PARTITION BY lines ORDER BY entry_date, entry_id))
SELECT * EXCLUDE (lines) FROM placed WHERE days_apart <= {REPEAT_DAYS}
"""

BRONZE_QUARANTINE_LOAD_SQL = f"""
WITH lines AS (
    SELECT *, account_code IN (SELECT account_code FROM ({_duck.ACCOUNTS})) AS known,
           {_duck.money('amount_usd')} AS usd
    FROM ({_duck.NORMALIZED_LEDGER})
    QUALIFY row_number() OVER (PARTITION BY entry_id, line_number ORDER BY ingest_seq DESC) = 1),
entries AS (
    SELECT entry_id, nullif(concat_ws(',',
        CASE WHEN bool_or(try_strptime(entry_date, '%Y-%m-%d') IS NULL
                          OR try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NULL) THEN 'invalid_date' END,
        CASE WHEN bool_or(line_number IS NULL OR account_code IS NULL) THEN 'missing_value' END,
        CASE WHEN bool_or(NOT known) THEN 'unknown_account' END,
        CASE WHEN sum(CASE entry_type WHEN 'DEBIT' THEN usd WHEN 'CREDIT' THEN -usd ELSE 0 END) <> 0
             THEN 'unbalanced' END), '') AS reasons
    FROM lines GROUP BY entry_id)
SELECT entry_id, line_number, reasons IS NULL AS accepted, reasons FROM lines JOIN entries USING (entry_id)
"""

REVENUE_RECOGNITION_BY_MONTH_SQL = f"""
WITH sales AS (
  SELECT entity_id, date_trunc('month', entry_date) AS sold_in,
         CAST(amount_usd * 100 AS BIGINT) * CASE entry_type WHEN 'DEBIT' THEN -1 ELSE 1 END AS cents
  FROM ({_duck.SILVER_LEDGER})
  WHERE account_code = '{ANNUAL_PLANS}' AND entry_type IN ('DEBIT', 'CREDIT')
), parts AS (
  SELECT entity_id, CAST(sold_in + to_months(CAST(k AS INTEGER)) AS DATE) AS m,
         CASE WHEN k = 0 THEN cents ELSE 0 END AS billed,
         CASE WHEN k < 11 THEN sign(cents) * ((abs(cents) + 6) // 12)
              ELSE cents - 11 * sign(cents) * ((abs(cents) + 6) // 12) END AS earned
  FROM sales, range(12) AS t(k)
), months AS (
  SELECT entity_id, CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m
  FROM parts GROUP BY entity_id
), sums AS (
  SELECT entity_id, m, coalesce(sum(billed), 0) AS billed, coalesce(sum(earned), 0) AS earned
  FROM (SELECT * FROM parts UNION ALL SELECT entity_id, m, 0, 0 FROM months) GROUP BY entity_id, m
)
SELECT entity_id, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month,
       strftime(m, '%Y-%m') AS year_month,
       CAST(billed AS DECIMAL(30, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS billed_usd,
       CAST(earned AS DECIMAL(30, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS earned_usd,
       CAST(sum(billed - earned) OVER (PARTITION BY entity_id ORDER BY m) AS DECIMAL(30, 0))
         * CAST(0.01 AS DECIMAL(3, 2)) AS deferred_usd
FROM sums
"""
