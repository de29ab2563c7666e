"""The Gold star schema: four dimensions and the line-grain ledger fact.

Dimension keys are MD5 hashes of the natural codes, so the fact computes its
foreign keys from its own columns without any lookup (and without a shuffle);
an orphan code still gets a key, which ``orphan_key_audit`` reports.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions import (
    credit_amount,
    debit_amount,
    hash_key,
    line_key,
    net_amount,
    strip_upper,
    to_money,
    ustrip,
)
from tallyspark.operators import _duck
from tallyspark.schemas import CREDIT, DEBIT, MONEY


def _calendar_from(days: DataFrame, day: Column) -> DataFrame:
    return days.select(
        F.date_format(day, "yyyyMMdd").cast("int").alias("date_key"),
        day.alias("full_date"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.quarter(day).alias("quarter"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.date_format(day, "EEEE").alias("day_name"),
        (F.dayofweek(day) - 1).alias("day_of_week"),  # 0 = Sunday
        F.dayofweek(day).isin(1, 7).alias("is_weekend"),
        F.concat(F.lit("FY"), F.year(day).cast("string")).alias("fiscal_year"),
        F.concat(F.lit("Q"), F.quarter(day).cast("string"), F.lit("-"),
                 F.year(day).cast("string")).alias("fiscal_quarter"),
    )


def dim_calendar(spark: SparkSession, start: _dt.date | str, end: _dt.date | str) -> DataFrame:
    """Daily calendar from ``start`` to ``end`` inclusive; the fiscal year is
    the calendar year. Raises when ``start`` is after ``end``."""
    s = _dt.date.fromisoformat(str(start))
    e = _dt.date.fromisoformat(str(end))
    if s > e:
        raise ValueError(f"calendar start {s} is after its end {e}")
    days = spark.range((e - s).days + 1).select(
        F.date_add(F.lit(s), F.col("id").cast("int")).alias("d"))
    return _calendar_from(days, F.col("d"))


def calendar_over(dates: DataFrame, date_col: str = "entry_date") -> DataFrame:
    """Calendar spanning the earliest to the latest value of ``date_col``
    (a date, or a ``yyyy-MM-dd`` string), computed lazily. The span is a few
    thousand days at most, so one task generates it."""
    d = F.col(date_col).cast("date")
    bounds = dates.agg(F.min(d).alias("lo"), F.max(d).alias("hi"))
    checked = bounds.where(F.when(F.col("lo") > F.col("hi"),
                                  F.raise_error(F.lit("calendar start is after its end")))
                           .otherwise(F.lit(True)))
    days = checked.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("d"))
    return _calendar_from(days, F.col("d"))


def dim_accounts(accounts: DataFrame) -> DataFrame:
    """Account dimension from the raw chart: every column Unicode-stripped,
    classification upper-cased, key ``md5(account_code)``, and the normal
    balance as a multiplier (+1 DEBIT, -1 CREDIT, 0 otherwise)."""
    a = accounts.select(
        ustrip("account_code").alias("account_code"),
        ustrip("account_name").alias("account_name"),
        strip_upper("statement").alias("financial_statement"),
        strip_upper("financial_class").alias("financial_class"),
        strip_upper("subclass").alias("subclass"),
        strip_upper("normal_balance").alias("normal_balance"),
    )
    return a.select(
        hash_key("account_code").alias("account_key"), "*",
        F.when(F.col("normal_balance") == DEBIT, 1)
        .when(F.col("normal_balance") == CREDIT, -1)
        .otherwise(0).cast("int").alias("normal_balance_multiplier"),
    )


def dim_entities(entities: DataFrame) -> DataFrame:
    """Entity dimension: stripped text, key ``md5(entity_id)``, upper-cased
    functional currency; the weight is not carried."""
    return entities.select(
        hash_key(ustrip("entity_id")).alias("entity_key"),
        ustrip("entity_id").alias("entity_id"),
        ustrip("entity_name").alias("entity_name"),
        ustrip("country").alias("country"),
        strip_upper("currency").alias("functional_currency"),
    )


def dim_cost_centers(cost_centers: DataFrame) -> DataFrame:
    """Cost-centre dimension with key ``md5(cost_center_id)``."""
    return cost_centers.select(
        hash_key(ustrip("cost_center_id")).alias("cost_center_key"),
        ustrip("cost_center_id").alias("cost_center_id"),
        ustrip("cost_center_name").alias("cost_center_name"),
    )


FACT_COLUMNS = [
    "ledger_line_key", "date_key", "account_key", "entity_key", "cost_center_key",
    "entry_id", "line_number", "entry_date", "entry_timestamp", "document_reference",
    "entry_type", "currency_code", "description", "amount_local",
    "exchange_rate_to_usd", "amount_usd", "debit_amount_usd", "credit_amount_usd",
    "net_debit_credit_usd",
]


# Natural codes the reports group by; carried on the working fact only.
FACT_CODES = ["account_code", "entity_id", "cost_center_id"]


def fact_ledger(staged: DataFrame, keep_codes: bool = False) -> DataFrame:
    """Line-grain fact from the staged ledger: hashed line and dimension keys,
    an integer ``yyyyMMdd`` date key and side-split USD measures. An unknown
    side gets debit 0 and credit 0 but a negative net amount.

    With ``keep_codes`` the natural account, entity and cost-centre codes are
    kept as extra columns, so reports can group by a code that has no
    dimension row; the published fact has exactly ``FACT_COLUMNS``.
    """
    amount = to_money("amount_usd")
    extra = FACT_CODES if keep_codes else []
    return staged.select(
        line_key("entry_id", "line_number").alias("ledger_line_key"),
        F.date_format("entry_date", "yyyyMMdd").cast("int").alias("date_key"),
        hash_key("account_code").alias("account_key"),
        hash_key("entity_id").alias("entity_key"),
        hash_key("cost_center_id").alias("cost_center_key"),
        "entry_id", "line_number", "entry_date", "entry_timestamp",
        "document_reference", "entry_type", "currency_code", "description",
        "amount_local", "exchange_rate_to_usd", amount.alias("amount_usd"),
        debit_amount("entry_type", amount).cast(MONEY).alias("debit_amount_usd"),
        credit_amount("entry_type", amount).cast(MONEY).alias("credit_amount_usd"),
        net_amount("entry_type", amount).cast(MONEY).alias("net_debit_credit_usd"),
        *extra,
    )


@dataclass(frozen=True)
class Star:
    """The Gold star schema: the fact and its four dimensions."""

    fact: DataFrame
    accounts: DataFrame
    entities: DataFrame
    cost_centers: DataFrame
    calendar: DataFrame


# The same results stated in DuckDB SQL over the landing tables (test expectations).

_FACT_SQL = f"""
SELECT md5(entry_id || '-' || cast(line_number AS varchar)) AS ledger_line_key,
       cast(strftime(entry_date, '%Y%m%d') AS integer) AS date_key,
       md5(account_code) AS account_key, md5(entity_id) AS entity_key,
       md5(cost_center_id) AS cost_center_key,
       entry_id, line_number, entry_date, "timestamp" AS entry_timestamp,
       trim(document_reference) AS document_reference, entry_type, currency_code,
       trim(description) AS description, amount_local, exchange_rate_to_usd, amount_usd,
       CASE WHEN entry_type = 'DEBIT' THEN amount_usd ELSE 0 END::decimal(18,2) AS debit_amount_usd,
       CASE WHEN entry_type = 'CREDIT' THEN amount_usd ELSE 0 END::decimal(18,2) AS credit_amount_usd,
       CASE WHEN entry_type = 'DEBIT' THEN amount_usd ELSE -amount_usd END::decimal(18,2)
           AS net_debit_credit_usd
FROM ({_duck.SILVER_LEDGER})
"""

GOLD_FACT_SQL = _FACT_SQL

FACT_LEDGER_SQL = f"""
SELECT ledger_line_key, date_key, account_key, entity_key, cost_center_key, entry_id,
       line_number, entry_date, entry_type, amount_usd, debit_amount_usd,
       credit_amount_usd, net_debit_credit_usd
FROM ({_FACT_SQL})
"""

DIM_ACCOUNTS_SQL = f"""
SELECT md5(account_code) AS account_key, *,
       CAST(CASE normal_balance WHEN 'DEBIT' THEN 1 WHEN 'CREDIT' THEN -1 ELSE 0 END
            AS integer) AS normal_balance_multiplier
FROM ({_duck.ACCOUNTS})
"""

DIM_ENTITIES_SQL = f"""
SELECT md5(entity_id) AS entity_key, * FROM ({_duck.ENTITIES})
"""

DIM_COST_CENTERS_SQL = f"""
SELECT md5(cost_center_id) AS cost_center_key, * FROM ({_duck.COST_CENTERS})
"""

DIM_CALENDAR_SQL = """
SELECT cast(strftime(d, '%Y%m%d') AS integer) AS date_key, d AS full_date,
       cast(year(d) AS integer) AS year, cast(month(d) AS integer) AS month,
       cast(quarter(d) AS integer) AS quarter, strftime(d, '%B') AS month_name,
       strftime(d, '%A') AS day_name, cast(dayofweek(d) AS integer) AS day_of_week,
       dayofweek(d) IN (0, 6) AS is_weekend, 'FY' || year(d) AS fiscal_year,
       'Q' || quarter(d) || '-' || year(d) AS fiscal_quarter
FROM (SELECT cast(unnest(generate_series(min(cast(entry_date AS date)),
                                        max(cast(entry_date AS date)),
                                        INTERVAL 1 DAY)) AS date) AS d
      FROM journal_lines)
"""
