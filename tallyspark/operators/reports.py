"""Financial reports over the star schema.

Three measures underlie every report, with the class taken from the account
dimension (not from the copy on the line), and sides other than DEBIT and
CREDIT adding nothing:

* revenue       = sum(credit - debit) on ``INGRESOS`` accounts
* cost_of_sales = sum(debit - credit) on ``COSTOS`` accounts
* expenses      = sum(debit - credit) on ``GASTOS`` accounts

Each report is one pass: the fact is joined to the small dimensions (which Spark
broadcasts by their real size, without a shuffle of the fact), partially aggregated in
every task, and only the per-group partial sums cross the network. Sums are
exact decimals, reported as ``decimal(38,2)``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import credit_amount, debit_amount, div_half_up, hash_key, to_money, to_total
from tallyspark.operators import _duck
from tallyspark.operators.star import Star
from tallyspark.schemas import (
    BALANCE_SHEET,
    COST_CLASS,
    EXPENSE_CLASS,
    INCOME_STATEMENT,
    REVENUE_CLASS,
)
from tallyspark.session import checkpoint_dir

_CLASS = "chart_class"
_STATEMENT = "chart_statement"


def classified_lines(star: Star, with_entities: bool = False,
                     with_cost_centers: bool = False,
                     calendar: DataFrame | None = None) -> DataFrame:
    """Fact lines with the chart's class and statement (inner join: lines
    whose account is unknown drop out), optionally with entity and cost-centre
    attributes, and optionally restricted to a calendar's days."""
    accounts = star.accounts.select(
        "account_key", F.col("financial_class").alias(_CLASS),
        F.col("financial_statement").alias(_STATEMENT),
        F.col("account_code").alias("chart_account_code"),
        F.col("account_name").alias("chart_account_name"),
        "normal_balance_multiplier")
    lines = star.fact.join(accounts, "account_key")
    # a working fact carries the natural codes; a published one only the
    # keys, and then the codes come from the dimensions (equal on a match)
    if with_entities:
        entities = star.entities
        if "entity_id" in star.fact.columns:
            entities = entities.drop("entity_id")
        lines = lines.join(entities, "entity_key")
    if with_cost_centers:
        centers = star.cost_centers
        if "cost_center_id" in star.fact.columns:
            centers = centers.drop("cost_center_id")
        lines = lines.join(centers, "cost_center_key")
    if calendar is not None:
        lines = lines.join(calendar.select("date_key"), "date_key")
    return lines


def summarize_fact(fact: DataFrame) -> DataFrame:
    """The fact rolled up to (account, entity, cost centre, month), with the
    debit and credit sums and the number of lines of each group.

    Every report groups by coarser keys than these, so a refresh that runs
    several reports reads and shuffles the line-grain fact once and derives
    the reports from this summary, whose size is bounded by the masters and
    the months covered, not by the number of lines. ``entry_date`` becomes
    the first day of the month.
    """
    month = F.trunc("entry_date", "month").alias("entry_date")
    keys = [c for c in ("account_key", "entity_key", "cost_center_key", "account_code",
                        "entity_id", "cost_center_id") if c in fact.columns]
    return (fact.groupBy(*keys, month)
            .agg(F.sum("debit_amount_usd").alias("debit_amount_usd"),
                 F.sum("credit_amount_usd").alias("credit_amount_usd"),
                 _line_count(fact).alias("line_count")))


def monthly_summary(silver: DataFrame) -> DataFrame:
    """Silver lines rolled up to month, entity, account and cost centre, with their
    number and the sums of both sides. Every line counts, also with unknown codes or
    sides; a missing code is a value of its own."""
    return silver.groupBy("year", "month", "entity_id", "account_code", "cost_center_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        *(to_total(F.sum(side("entry_type", to_money("amount_usd")))).alias(name)
          for name, side in (("debit_usd", debit_amount), ("credit_usd", credit_amount))))


def star_over_summary(summary: DataFrame, star: Star) -> Star:
    """``star`` with the monthly summary in place of its fact, for every report that
    does not ask for single lines or days."""
    return replace(star, fact=summary.select(
        *(hash_key(code).alias(key) for code, key in (
            ("account_code", "account_key"), ("entity_id", "entity_key"), ("cost_center_id", "cost_center_key"))),
        "account_code", "entity_id", "cost_center_id", F.make_date("year", "month", F.lit(1)).alias("entry_date"),
        F.col("debit_usd").alias("debit_amount_usd"), F.col("credit_usd").alias("credit_amount_usd"), "line_count"))


def _line_count(lines: DataFrame) -> Column:
    """Number of ledger lines: a plain count on the fact, the sum of the
    group sizes on a summary."""
    if "line_count" in lines.columns:
        return F.coalesce(F.sum("line_count"), F.lit(0)).cast("long")
    return F.count(F.lit(1))


def _sum_where(cls: str, positive: str, negative: str) -> Column:
    return F.sum(F.when(F.col(_CLASS) == cls, F.col(positive) - F.col(negative))
                 .otherwise(F.lit(0)))


def revenue() -> Column:
    return to_total(F.coalesce(_sum_where(REVENUE_CLASS, "credit_amount_usd",
                                          "debit_amount_usd"), F.lit(0)))


def cost_of_sales() -> Column:
    return to_total(F.coalesce(_sum_where(COST_CLASS, "debit_amount_usd",
                                          "credit_amount_usd"), F.lit(0)))


def expenses() -> Column:
    return to_total(F.coalesce(_sum_where(EXPENSE_CLASS, "debit_amount_usd",
                                          "credit_amount_usd"), F.lit(0)))


def _cents(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return (c * 100).cast("decimal(38,0)")


def ratio_pct(numerator: Column | str, denominator: Column | str, places: int) -> Column:
    """``numerator / denominator * 100`` rounded half up to ``places``, from
    exact two-place decimals; null when the denominator is 0."""
    scale = 10 ** places
    n = _cents(numerator) * F.lit(100 * scale).cast("decimal(38,0)")
    d = _cents(denominator)
    units = div_half_up(n, d)
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(
        units.cast("double") / F.lit(float(scale)))


def _ordered(report: DataFrame, *order: Column | str) -> DataFrame:
    """Sort a report after its groups are combined in parallel."""
    return report.orderBy(*order)


def _fiscal_year(date_col: str = "entry_date") -> Column:
    return F.concat(F.lit("FY"), F.year(date_col).cast("string"))


def _income_statement(lines: DataFrame) -> DataFrame:
    return lines.where(F.col(_STATEMENT) == INCOME_STATEMENT)


def pnl_by_fiscal_year(star: Star, calendar: DataFrame | None = None) -> DataFrame:
    """Profit and loss per fiscal year (the calendar year of the entry):
    revenue, cost of sales, gross profit, expenses and net result from
    income-statement accounts, ascending by year. With ``calendar``, lines
    dated outside it are left out, as a calendar-joined report does."""
    lines = _income_statement(classified_lines(star, calendar=calendar))
    return (lines.groupBy(_fiscal_year().alias("fiscal_year"))
            .agg(revenue().alias("revenue"), cost_of_sales().alias("cost_of_sales"),
                 expenses().alias("expenses"))
            .select("fiscal_year", "revenue", "cost_of_sales",
                    to_total(F.col("revenue") - F.col("cost_of_sales")).alias("gross_profit"),
                    "expenses",
                    to_total(F.col("revenue") - F.col("cost_of_sales") - F.col("expenses"))
                    .alias("net_result"))
            .transform(lambda r: _ordered(r, "fiscal_year")))


def pnl_by_entity_year(star: Star) -> DataFrame:
    """Profit and loss per legal entity (the line's entity id) and fiscal
    year; summed over entities each year equals ``pnl_by_fiscal_year``."""
    lines = _income_statement(classified_lines(star))
    return (lines.groupBy("entity_id", _fiscal_year().alias("fiscal_year"))
            .agg(revenue().alias("revenue"), cost_of_sales().alias("cost_of_sales"),
                 expenses().alias("expenses"))
            .select("entity_id", "fiscal_year", "revenue", "cost_of_sales",
                    to_total(F.col("revenue") - F.col("cost_of_sales")).alias("gross_profit"),
                    "expenses",
                    to_total(F.col("revenue") - F.col("cost_of_sales") - F.col("expenses"))
                    .alias("net_result"))
            .transform(lambda r: _ordered(r, "entity_id", "fiscal_year")))


def entity_performance(star: Star) -> DataFrame:
    """Per entity: all its lines (every statement), revenue, expenses and the
    operating margin (revenue - cost - expenses) / revenue in percent, half up
    to two places and null at zero revenue; largest revenue first."""
    lines = classified_lines(star, with_entities=True)
    agg = (lines.groupBy("entity_id", "entity_name", "functional_currency")
           .agg(_line_count(lines).alias("line_count"), revenue().alias("revenue"),
                expenses().alias("expenses"), cost_of_sales().alias("cost")))
    return agg.select(
        "entity_id", "entity_name", "functional_currency", "line_count", "revenue",
        "expenses",
        ratio_pct(F.col("revenue") - F.col("cost") - F.col("expenses"), "revenue", 2)
        .alias("operating_margin_pct"),
    ).transform(lambda r: _ordered(r, F.desc("revenue"), "entity_id"))


def entity_summary(star: Star) -> DataFrame:
    """Per entity name, country and currency (two entities sharing all three
    merge): line count, revenue and expenses; largest revenue first."""
    lines = classified_lines(star, with_entities=True)
    return (lines.groupBy("entity_name", "country", "functional_currency")
            .agg(_line_count(lines).alias("line_count"), revenue().alias("revenue"),
                 expenses().alias("expenses"))
            .transform(lambda r: _ordered(r, F.desc("revenue"), "entity_name", "country")))


def cost_center_expenses(star: Star) -> DataFrame:
    """Operating expenses per cost-centre name, largest first. A centre with
    lines but no expense shows 0; a centre without lines is absent."""
    lines = classified_lines(star, with_cost_centers=True)
    return (lines.groupBy("cost_center_name").agg(expenses().alias("expenses"))
            .transform(lambda r: _ordered(r, F.desc("expenses"), "cost_center_name")))


def cost_center_expenses_by_month(star: Star) -> DataFrame:
    """Expenses per cost-centre id and month, over ``GASTOS`` lines of any
    statement; a null cost centre forms its own group."""
    lines = classified_lines(star).where(F.col(_CLASS) == EXPENSE_CLASS)
    return (lines.groupBy("cost_center_id", F.year("entry_date").alias("year"),
                          F.month("entry_date").alias("month"))
            .agg(expenses().alias("expenses"))
            .select("cost_center_id", "year", "month",
                    F.format_string("%04d-%02d", "year", "month").alias("year_month"),
                    "expenses")
            .transform(lambda r: _ordered(r, "year", "month", "cost_center_id")))


def monthly_trend(star: Star) -> DataFrame:
    """Monthly revenue and expenses from income-statement accounts, in
    chronological order; months without lines are not filled."""
    lines = _income_statement(classified_lines(star))
    return (lines.groupBy(F.year("entry_date").alias("year"),
                          F.month("entry_date").alias("month"))
            .agg(revenue().alias("revenue"), expenses().alias("expenses"))
            .select("year", "month",
                    F.format_string("%04d-%02d", "year", "month").alias("year_month"),
                    "revenue", "expenses")
            .transform(lambda r: _ordered(r, "year", "month")))


def kpi_totals(pnl: DataFrame) -> DataFrame:
    """One row of headline totals over all fiscal years, with the overall
    gross margin in percent to one place (null at zero revenue)."""
    totals = pnl.agg(
        to_total(F.coalesce(F.sum("revenue"), F.lit(0))).alias("total_revenue"),
        to_total(F.coalesce(F.sum("cost_of_sales"), F.lit(0))).alias("total_cost_of_sales"),
        to_total(F.coalesce(F.sum("expenses"), F.lit(0))).alias("total_expenses"),
        to_total(F.coalesce(F.sum("net_result"), F.lit(0))).alias("total_net_result"),
    )
    return totals.withColumn(
        "gross_margin_pct",
        ratio_pct(F.col("total_revenue") - F.col("total_cost_of_sales"), "total_revenue", 1))


def gross_margin_by_year(pnl: DataFrame) -> DataFrame:
    """Gross profit / revenue per fiscal year in percent, half up to one
    place; null when revenue is 0."""
    return pnl.select("fiscal_year",
                      ratio_pct("gross_profit", "revenue", 1).alias("gross_margin_pct"))


def trial_balance_by_entity(star: Star) -> DataFrame:
    """Debit and credit totals per entity and account (all statements), and
    the balance signed by the account's normal side."""
    lines = classified_lines(star)
    agg = (lines.groupBy("entity_id", F.col("chart_account_code").alias("account_code"),
                         F.col("chart_account_name").alias("account_name"),
                         F.col(_CLASS).alias("financial_class"),
                         "normal_balance_multiplier")
           .agg(to_total(F.sum("debit_amount_usd")).alias("debit_usd"),
                to_total(F.sum("credit_amount_usd")).alias("credit_usd")))
    return agg.select(
        "entity_id", "account_code", "account_name", "financial_class", "debit_usd",
        "credit_usd",
        to_total((F.col("debit_usd") - F.col("credit_usd")) * F.col("normal_balance_multiplier"))
        .alias("balance"),
    ).transform(lambda r: _ordered(r, "entity_id", "account_code"))


# Balance-sheet classes and the side that increases each.
BALANCE_SHEET_SIDES = {"ACTIVO": "DEBIT", "PASIVO": "CREDIT", "PATRIMONIO": "CREDIT"}


def balance_sheet_by_fiscal_year(star: Star) -> DataFrame:
    """Balance-sheet movement and closing balance per fiscal year and class.

    Over balance-sheet accounts (class from the chart), ``movement`` is the
    year's debits minus credits for asset classes and credits minus debits
    for liability and equity classes; ``closing_balance`` accumulates the
    movements of all years up to and including the row's year. The running
    sum is a window over the small per-year result, partitioned by class.
    """
    lines = classified_lines(star).where(F.col(_STATEMENT) == BALANCE_SHEET)
    debit_side = F.col(_CLASS).isin([c for c, s in BALANCE_SHEET_SIDES.items() if s == "DEBIT"])
    signed = F.when(debit_side, F.col("debit_amount_usd") - F.col("credit_amount_usd")) \
        .otherwise(F.col("credit_amount_usd") - F.col("debit_amount_usd"))
    per_year = (lines.groupBy(_fiscal_year().alias("fiscal_year"),
                              F.col(_CLASS).alias("financial_class"))
                .agg(to_total(F.sum(signed)).alias("movement")))
    running = Window.partitionBy("financial_class").orderBy("fiscal_year") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (per_year.withColumn("closing_balance", to_total(F.sum("movement").over(running)))
            .transform(lambda r: _ordered(r, "fiscal_year", "financial_class")))


def report_reconciliation(star: Star) -> DataFrame:
    """Per fiscal year of the P&L, its revenue and expenses against the sums
    of the monthly trend and of the cost-centre expenses by month, with the
    gaps (zero unless an expense account sits outside the income statement).

    The three reports are the real report functions, run on one monthly
    summary of the fact; the summary is small (bounded by the masters and the
    months covered) and is checkpointed, so the fact is read once.
    """
    checkpoint_dir(star.fact.sparkSession)
    summary = replace(star, fact=summarize_fact(star.fact).checkpoint(eager=True))
    pnl = pnl_by_fiscal_year(summary).select(
        "fiscal_year", F.col("revenue").alias("pnl_revenue"),
        F.col("expenses").alias("pnl_expenses"))
    fiscal = F.concat(F.lit("FY"), F.col("year").cast("string")).alias("fiscal_year")
    monthly = (monthly_trend(summary).groupBy(fiscal)
               .agg(to_total(F.sum("revenue")).alias("monthly_revenue"),
                    to_total(F.sum("expenses")).alias("monthly_expenses")))
    by_center = (cost_center_expenses_by_month(summary).groupBy(fiscal)
                 .agg(to_total(F.sum("expenses")).alias("cc_expenses")))
    joined = (pnl.join(monthly, "fiscal_year", "left").join(by_center, "fiscal_year", "left")
              .withColumn("cc_expenses", to_total(F.coalesce("cc_expenses", F.lit(0)))))
    return joined.select(
        "fiscal_year", "pnl_revenue", "monthly_revenue", "pnl_expenses", "monthly_expenses",
        "cc_expenses",
        to_total(F.col("pnl_revenue") - F.col("monthly_revenue")).alias("revenue_gap"),
        to_total(F.col("pnl_expenses") - F.col("monthly_expenses")).alias("expense_gap"),
        to_total(F.col("pnl_expenses") - F.col("cc_expenses")).alias("cc_gap"),
    ).transform(lambda r: _ordered(r, "fiscal_year"))


# The same results stated in DuckDB SQL over the landing tables (test expectations).

PNL_BY_FISCAL_YEAR_SQL = f"""
SELECT fiscal_year, revenue::decimal(38,2) AS revenue,
       cost_of_sales::decimal(38,2) AS cost_of_sales,
       (revenue - cost_of_sales)::decimal(38,2) AS gross_profit,
       expenses::decimal(38,2) AS expenses,
       (revenue - cost_of_sales - expenses)::decimal(38,2) AS net_result
FROM (SELECT 'FY' || year(entry_date) AS fiscal_year, {_duck.REVENUE} AS revenue,
             {_duck.COST} AS cost_of_sales, {_duck.EXPENSES} AS expenses
      FROM ({_duck.CLASSIFIED_LEDGER}) WHERE chart_statement = 'INCOME_STATEMENT'
      GROUP BY 1)
ORDER BY fiscal_year
"""

PNL_BY_ENTITY_YEAR_SQL = f"""
SELECT entity_id, fiscal_year, revenue::decimal(38,2) AS revenue,
       cost_of_sales::decimal(38,2) AS cost_of_sales,
       (revenue - cost_of_sales)::decimal(38,2) AS gross_profit,
       expenses::decimal(38,2) AS expenses,
       (revenue - cost_of_sales - expenses)::decimal(38,2) AS net_result
FROM (SELECT entity_id, 'FY' || year(entry_date) AS fiscal_year, {_duck.REVENUE} AS revenue,
             {_duck.COST} AS cost_of_sales, {_duck.EXPENSES} AS expenses
      FROM ({_duck.CLASSIFIED_LEDGER}) WHERE chart_statement = 'INCOME_STATEMENT'
      GROUP BY 1, 2)
"""


def _pct_sql(num: str, den: str, places: int) -> str:
    """Exact half-up percentage in DuckDB, from two-place decimals."""
    n = f"(cast(({num}) * 100 AS hugeint) * {100 * 10 ** places})"
    d = f"cast(({den}) * 100 AS hugeint)"
    mag = f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    return (f"CASE WHEN {d} = 0 THEN NULL ELSE "
            f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{mag} ELSE {mag} END)::double "
            f"/ {float(10 ** places)} END")


ENTITY_PERFORMANCE_SQL = f"""
SELECT entity_id, entity_name, functional_currency, line_count,
       revenue::decimal(38,2) AS revenue, expenses::decimal(38,2) AS expenses,
       {_pct_sql('revenue - cost - expenses', 'revenue', 2)} AS operating_margin_pct
FROM (SELECT e.entity_id, e.entity_name, e.functional_currency, count(*) AS line_count,
             {_duck.REVENUE} AS revenue, {_duck.EXPENSES} AS expenses, {_duck.COST} AS cost
      FROM ({_duck.CLASSIFIED_LEDGER}) l JOIN ({_duck.ENTITIES}) e ON l.entity_id = e.entity_id
      GROUP BY 1, 2, 3)
"""

ENTITY_SUMMARY_SQL = f"""
SELECT e.entity_name, e.country, e.functional_currency, count(*) AS line_count,
       {_duck.REVENUE}::decimal(38,2) AS revenue, {_duck.EXPENSES}::decimal(38,2) AS expenses
FROM ({_duck.CLASSIFIED_LEDGER}) l JOIN ({_duck.ENTITIES}) e ON l.entity_id = e.entity_id
GROUP BY 1, 2, 3
"""

COST_CENTER_EXPENSES_SQL = f"""
SELECT c.cost_center_name, {_duck.EXPENSES}::decimal(38,2) AS expenses
FROM ({_duck.CLASSIFIED_LEDGER}) l
JOIN ({_duck.COST_CENTERS}) c ON l.cost_center_id = c.cost_center_id
GROUP BY 1
"""

COST_CENTER_EXPENSES_BY_MONTH_SQL = f"""
SELECT cost_center_id, cast(year(entry_date) AS integer) AS year,
       cast(month(entry_date) AS integer) AS month, strftime(entry_date, '%Y-%m') AS year_month,
       {_duck.EXPENSES}::decimal(38,2) AS expenses
FROM ({_duck.CLASSIFIED_LEDGER}) WHERE chart_class = 'GASTOS'
GROUP BY 1, 2, 3, 4
"""

MONTHLY_TREND_SQL = f"""
SELECT cast(year(entry_date) AS integer) AS year, cast(month(entry_date) AS integer) AS month,
       strftime(entry_date, '%Y-%m') AS year_month,
       {_duck.REVENUE}::decimal(38,2) AS revenue, {_duck.EXPENSES}::decimal(38,2) AS expenses
FROM ({_duck.CLASSIFIED_LEDGER}) WHERE chart_statement = 'INCOME_STATEMENT'
GROUP BY 1, 2, 3 ORDER BY 1, 2
"""

KPI_TOTALS_SQL = f"""
SELECT coalesce(sum(revenue), 0)::decimal(38,2) AS total_revenue,
       coalesce(sum(cost_of_sales), 0)::decimal(38,2) AS total_cost_of_sales,
       coalesce(sum(expenses), 0)::decimal(38,2) AS total_expenses,
       coalesce(sum(net_result), 0)::decimal(38,2) AS total_net_result,
       {_pct_sql('coalesce(sum(revenue), 0) - coalesce(sum(cost_of_sales), 0)',
                 'coalesce(sum(revenue), 0)', 1)} AS gross_margin_pct
FROM ({PNL_BY_FISCAL_YEAR_SQL})
"""

GROSS_MARGIN_BY_YEAR_SQL = f"""
SELECT fiscal_year, {_pct_sql('gross_profit', 'revenue', 1)} AS gross_margin_pct
FROM ({PNL_BY_FISCAL_YEAR_SQL})
"""

TRIAL_BALANCE_BY_ENTITY_SQL = f"""
SELECT l.entity_id, a.account_code, a.account_name, a.financial_class,
       sum(debit_usd)::decimal(38,2) AS debit_usd, sum(credit_usd)::decimal(38,2) AS credit_usd,
       ((sum(debit_usd) - sum(credit_usd)) *
        CASE a.normal_balance WHEN 'DEBIT' THEN 1 WHEN 'CREDIT' THEN -1 ELSE 0 END)
        ::decimal(38,2) AS balance
FROM ({_duck.CLASSIFIED_LEDGER}) l JOIN ({_duck.ACCOUNTS}) a ON l.account_code = a.account_code
GROUP BY l.entity_id, a.account_code, a.account_name, a.financial_class, a.normal_balance
"""

REPORT_RECONCILIATION_SQL = f"""
WITH p AS ({PNL_BY_FISCAL_YEAR_SQL}),
     m AS (SELECT 'FY' || year AS fiscal_year, sum(revenue) AS r, sum(expenses) AS e
           FROM ({MONTHLY_TREND_SQL}) GROUP BY 1),
     c AS (SELECT 'FY' || year AS fiscal_year, sum(expenses) AS e
           FROM ({COST_CENTER_EXPENSES_BY_MONTH_SQL}) GROUP BY 1)
SELECT p.fiscal_year, p.revenue AS pnl_revenue, m.r::decimal(38,2) AS monthly_revenue,
       p.expenses AS pnl_expenses, m.e::decimal(38,2) AS monthly_expenses,
       coalesce(c.e, 0)::decimal(38,2) AS cc_expenses,
       (p.revenue - m.r)::decimal(38,2) AS revenue_gap,
       (p.expenses - m.e)::decimal(38,2) AS expense_gap,
       (p.expenses - coalesce(c.e, 0))::decimal(38,2) AS cc_gap
FROM p LEFT JOIN m USING (fiscal_year) LEFT JOIN c USING (fiscal_year)
"""

BALANCE_SHEET_BY_FISCAL_YEAR_SQL = f"""
SELECT fiscal_year, financial_class, movement,
       sum(movement) OVER (PARTITION BY financial_class ORDER BY fiscal_year
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::decimal(38,2)
           AS closing_balance
FROM (SELECT 'FY' || year(entry_date) AS fiscal_year, chart_class AS financial_class,
             sum(CASE WHEN chart_class = 'ACTIVO' THEN debit_usd - credit_usd
                      ELSE credit_usd - debit_usd END)::decimal(38,2) AS movement
      FROM ({_duck.CLASSIFIED_LEDGER}) WHERE chart_statement = 'BALANCE_SHEET'
      GROUP BY 1, 2)
"""
