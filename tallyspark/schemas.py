"""Declared schemas, money types and accounting labels of the ledger."""

from __future__ import annotations

from pyspark.sql import types as T

# Exact money and FX types: amounts carry cents, rates carry twelve places so
# that a rate such as 1/3950 keeps its significant digits.
MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(18, 12)
TOTAL = T.DecimalType(38, 2)

# Sides of a journal line.
DEBIT = "DEBIT"
CREDIT = "CREDIT"

# Financial statements and the account classes used by the reports.
BALANCE_SHEET = "BALANCE_SHEET"
INCOME_STATEMENT = "INCOME_STATEMENT"
REVENUE_CLASS = "INGRESOS"
COST_CLASS = "COSTOS"
EXPENSE_CLASS = "GASTOS"

LEDGER_KEY = ("entry_id", "line_number")

BRONZE_LEDGER = T.StructType(
    [
        T.StructField("entry_id", T.StringType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("entry_date", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("entity_id", T.StringType()),
        T.StructField("cost_center_id", T.StringType()),
        T.StructField("account_code", T.StringType()),
        T.StructField("account_name", T.StringType()),
        T.StructField("financial_statement", T.StringType()),
        T.StructField("financial_class", T.StringType()),
        T.StructField("entry_type", T.StringType()),
        T.StructField("currency_code", T.StringType()),
        T.StructField("amount_local", T.DoubleType()),
        T.StructField("exchange_rate_to_usd", T.DoubleType()),
        T.StructField("amount_usd", T.DoubleType()),
        T.StructField("document_reference", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# The seventeen columns a posting run produces (Bronze without load metadata).
POSTED_COLUMNS = [f.name for f in BRONZE_LEDGER.fields[:17]]

SILVER_COLUMNS = [
    "entry_id", "line_number", "entry_date", "timestamp", "entity_id",
    "cost_center_id", "account_code", "account_name", "financial_statement",
    "financial_class", "entry_type", "currency_code", "amount_local",
    "exchange_rate_to_usd", "amount_usd", "document_reference", "description",
    "ingest_seq", "loaded_at", "year", "month", "quarter", "day_name",
    "is_weekend",
]

GL_ACCOUNTS = T.StructType(
    [
        T.StructField("account_code", T.StringType()),
        T.StructField("account_name", T.StringType()),
        T.StructField("statement", T.StringType()),
        T.StructField("financial_class", T.StringType()),
        T.StructField("subclass", T.StringType()),
        T.StructField("normal_balance", T.StringType()),
    ]
)

LEGAL_ENTITIES = T.StructType(
    [
        T.StructField("entity_id", T.StringType()),
        T.StructField("entity_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

COST_CENTERS = T.StructType(
    [
        T.StructField("cost_center_id", T.StringType()),
        T.StructField("cost_center_name", T.StringType()),
    ]
)

BUSINESS_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("entity_id", T.StringType()),
        T.StructField("amount_usd", MONEY),
        T.StructField("document_number", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

POSTING_TEMPLATES = T.StructType(
    [
        T.StructField("event_type", T.StringType()),
        T.StructField("description_prefix", T.StringType()),
        T.StructField("cost_center_id", T.StringType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("entry_type", T.StringType()),
        T.StructField("account_code", T.StringType()),
        T.StructField("ratio", T.DoubleType()),
    ]
)

FX_QUOTES = T.StructType(
    [
        T.StructField("rate_date", T.DateType()),
        T.StructField("currency", T.StringType()),
        T.StructField("quote", T.DoubleType()),
    ]
)

FX_BOUNDS = T.StructType(
    [
        T.StructField("currency", T.StringType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("inverted", T.BooleanType()),
    ]
)
