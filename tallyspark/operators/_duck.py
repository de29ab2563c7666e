"""DuckDB SQL fragments used to state, independently of Spark, what the
queries return. They read the landing tables as views under their own names
and serve as expected results in the tests."""

from __future__ import annotations

# Unicode white space for RE2: tab, line feed, vertical tab, form feed,
# carriage return, next line, and every space separator (\pZ).
_WS = r"[\t\n\x{0B}\f\r\x{85}\pZ]"


def strip(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def money(col: str) -> str:
    # double -> shortest text -> decimal, rounding half up like Spark's cast
    return f"cast(cast({col} as varchar) as decimal(18,2))"


def rate(col: str) -> str:
    return f"cast(cast({col} as varchar) as decimal(18,12))"


NORMALIZED_LEDGER = f"""
SELECT * REPLACE (
    {strip('entry_id')} AS entry_id,
    {strip('entity_id')} AS entity_id,
    {strip('cost_center_id')} AS cost_center_id,
    {strip('account_code')} AS account_code,
    upper({strip('entry_type')}) AS entry_type,
    upper({strip('currency_code')}) AS currency_code)
FROM journal_lines
"""

SILVER_LEDGER = f"""
SELECT entry_id, line_number,
       cast(entry_date AS date) AS entry_date,
       strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS "timestamp",
       entity_id, cost_center_id, account_code, account_name,
       financial_statement, financial_class, entry_type, currency_code,
       {money('amount_local')} AS amount_local,
       {rate('exchange_rate_to_usd')} AS exchange_rate_to_usd,
       {money('amount_usd')} AS amount_usd,
       document_reference, description, ingest_seq, loaded_at,
       cast(year(cast(entry_date AS date)) AS integer) AS year,
       cast(month(cast(entry_date AS date)) AS integer) AS month,
       cast(quarter(cast(entry_date AS date)) AS integer) AS quarter,
       strftime(cast(entry_date AS date), '%A') AS day_name,
       dayofweek(cast(entry_date AS date)) IN (0, 6) AS is_weekend
FROM (
    SELECT *, row_number() OVER (PARTITION BY entry_id, line_number
                                 ORDER BY ingest_seq DESC) AS rn_
    FROM ({NORMALIZED_LEDGER})
) WHERE rn_ = 1
"""

ACCOUNTS = f"""
SELECT {strip('account_code')} AS account_code,
       {strip('account_name')} AS account_name,
       upper({strip('statement')}) AS financial_statement,
       upper({strip('financial_class')}) AS financial_class,
       upper({strip('subclass')}) AS subclass,
       upper({strip('normal_balance')}) AS normal_balance
FROM gl_accounts
"""

ENTITIES = f"""
SELECT {strip('entity_id')} AS entity_id,
       {strip('entity_name')} AS entity_name,
       {strip('country')} AS country,
       upper({strip('currency')}) AS functional_currency
FROM legal_entities
"""

COST_CENTERS = f"""
SELECT {strip('cost_center_id')} AS cost_center_id,
       {strip('cost_center_name')} AS cost_center_name
FROM cost_centers
"""

# Silver lines with the chart's class and statement (inner join on code).
CLASSIFIED_LEDGER = f"""
SELECT l.*, a.financial_class AS chart_class, a.financial_statement AS chart_statement,
       CASE WHEN l.entry_type = 'DEBIT' THEN l.amount_usd ELSE 0 END AS debit_usd,
       CASE WHEN l.entry_type = 'CREDIT' THEN l.amount_usd ELSE 0 END AS credit_usd
FROM ({SILVER_LEDGER}) l JOIN ({ACCOUNTS}) a ON l.account_code = a.account_code
"""

REVENUE = "sum(CASE WHEN chart_class = 'INGRESOS' THEN credit_usd - debit_usd ELSE 0 END)"
COST = "sum(CASE WHEN chart_class = 'COSTOS' THEN debit_usd - credit_usd ELSE 0 END)"
EXPENSES = "sum(CASE WHEN chart_class = 'GASTOS' THEN debit_usd - credit_usd ELSE 0 END)"
