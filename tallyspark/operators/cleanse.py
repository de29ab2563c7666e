"""Cleansing: conform masters, normalize codes, deduplicate, type, enrich.

The Silver ledger is ``normalize_ledger_codes`` -> ``dedup_keep_last`` ->
``cast_ledger_types`` -> ``add_date_parts``. Codes are stripped *before*
deduplication so that a padded copy of a key is recognised as the same line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import (
    date_parts,
    parse_date,
    parse_timestamp_ntz,
    strip_upper,
    to_money,
    to_rate,
    ustrip,
)
from tallyspark.operators import _duck
from tallyspark.schemas import LEDGER_KEY, SILVER_COLUMNS

LEDGER_IDS = ("entry_id", "entity_id", "cost_center_id", "account_code")
LEDGER_LABELS = ("entry_type", "currency_code")


def conform_accounts(accounts: DataFrame) -> DataFrame:
    """Strip code and name; upper-case (without stripping) statement, class,
    subclass and normal balance."""
    return accounts.withColumns({
        "account_code": ustrip("account_code"),
        "account_name": ustrip("account_name"),
        "statement": F.upper("statement"),
        "financial_class": F.upper("financial_class"),
        "subclass": F.upper("subclass"),
        "normal_balance": F.upper("normal_balance"),
    })


def conform_entities(entities: DataFrame) -> DataFrame:
    """Strip id, name and country; strip and upper-case currency; keep weight."""
    return entities.withColumns({
        "entity_id": ustrip("entity_id"),
        "entity_name": ustrip("entity_name"),
        "country": ustrip("country"),
        "currency": strip_upper("currency"),
    })


def conform_cost_centers(cost_centers: DataFrame) -> DataFrame:
    """Strip cost-centre id and name."""
    return cost_centers.withColumns({
        "cost_center_id": ustrip("cost_center_id"),
        "cost_center_name": ustrip("cost_center_name"),
    })


def normalize_ledger_codes(lines: DataFrame) -> DataFrame:
    """Strip ledger ids and strip + upper-case side and currency. Unknown
    sides such as DR or OTHER are kept, only cleaned."""
    cols = {c: ustrip(c) for c in LEDGER_IDS}
    cols.update({c: strip_upper(c) for c in LEDGER_LABELS})
    return lines.withColumns(cols)


def dedup_keep_last(lines: DataFrame, keys: Sequence[str] = LEDGER_KEY,
                    order_by: str = "ingest_seq") -> DataFrame:
    """Keep, per key, the row with the greatest ``order_by`` (a null key part
    is one key value). Rows tied on ``order_by`` must be identical copies.

    Planned as one shuffle on the key: Spark inserts a partial top-1 before
    the exchange, so a key re-sent many times costs one row per map task.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).desc())
    return (lines.withColumn("_version_rank", F.row_number().over(w))
            .where(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def dedup_any(lines: DataFrame, keys: Sequence[str] = LEDGER_KEY) -> DataFrame:
    """Keep one whole, arbitrary row per key."""
    return lines.dropDuplicates(list(keys))


def cast_ledger_types(lines: DataFrame) -> DataFrame:
    """Parse dates and zone-less timestamps strictly, fix money at two places
    and rates at twelve (half up from each double's shortest text)."""
    return lines.withColumns({
        "entry_date": parse_date("entry_date"),
        "timestamp": parse_timestamp_ntz("timestamp"),
        "amount_local": to_money("amount_local"),
        "exchange_rate_to_usd": to_rate("exchange_rate_to_usd"),
        "amount_usd": to_money("amount_usd"),
        "line_number": F.col("line_number").cast("int"),
    })


def add_date_parts(lines: DataFrame, date_col: str = "entry_date") -> DataFrame:
    """Add ``year, month, quarter, day_name, is_weekend`` from a date column
    (a ``yyyy-MM-dd`` string is parsed first)."""
    d = F.col(date_col)
    if dict(lines.dtypes)[date_col] == "string":
        d = parse_date(date_col)
    return lines.withColumns(date_parts(d))


def silver_ledger(bronze: DataFrame) -> DataFrame:
    """The cleansed Silver ledger: codes normalized, the latest version of
    each line kept, columns typed and date parts added. Unbalanced entries,
    unknown sides and orphan codes stay in; the audits report them."""
    return (bronze.transform(normalize_ledger_codes)
            .transform(dedup_keep_last)
            .transform(cast_ledger_types)
            .transform(add_date_parts)
            .select(*SILVER_COLUMNS))


STAGED_LEDGER_COLUMNS = [
    "entry_id", "line_number", "entry_date", "entry_timestamp", "entity_id",
    "cost_center_id", "account_code", "entry_type", "currency_code",
    "amount_local", "exchange_rate_to_usd", "amount_usd", "document_reference",
    "description", "year", "month",
]


def stage_ledger(silver: DataFrame) -> DataFrame:
    """Project the sixteen staged columns: strings trimmed of spaces, money
    and rates re-fixed, ``timestamp`` renamed ``entry_timestamp``."""
    def trimmed(c: str) -> Column:
        return F.trim(c).alias(c)

    return silver.select(
        trimmed("entry_id"), F.col("line_number"), F.col("entry_date"),
        F.col("timestamp").cast("timestamp_ntz").alias("entry_timestamp"),
        trimmed("entity_id"), trimmed("cost_center_id"), trimmed("account_code"),
        trimmed("entry_type"), trimmed("currency_code"),
        to_money("amount_local").alias("amount_local"),
        to_rate("exchange_rate_to_usd").alias("exchange_rate_to_usd"),
        to_money("amount_usd").alias("amount_usd"),
        trimmed("document_reference"), trimmed("description"),
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
    )


def stage_masters(accounts: DataFrame, entities: DataFrame,
                  cost_centers: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Trim every column of the conformed masters and drop the entity weight."""
    def trim_all(df: DataFrame, cols: Sequence[str]) -> DataFrame:
        return df.select(*[F.trim(c).alias(c) for c in cols])
    return (
        trim_all(accounts, ["account_code", "account_name", "statement",
                            "financial_class", "subclass", "normal_balance"]),
        trim_all(entities, ["entity_id", "entity_name", "country", "currency"]),
        trim_all(cost_centers, ["cost_center_id", "cost_center_name"]),
    )


# The same results stated in DuckDB SQL over the landing tables (test expectations).

CONFORM_ACCOUNTS_SQL = f"""
SELECT {_duck.strip('account_code')} AS account_code,
       {_duck.strip('account_name')} AS account_name,
       upper(statement) AS statement, upper(financial_class) AS financial_class,
       upper(subclass) AS subclass, upper(normal_balance) AS normal_balance
FROM gl_accounts
"""

CONFORM_ENTITIES_SQL = f"""
SELECT {_duck.strip('entity_id')} AS entity_id, {_duck.strip('entity_name')} AS entity_name,
       {_duck.strip('country')} AS country, upper({_duck.strip('currency')}) AS currency,
       weight
FROM legal_entities
"""

CONFORM_COST_CENTERS_SQL = _duck.COST_CENTERS

NORMALIZE_LEDGER_CODES_SQL = f"""
SELECT ingest_seq, entry_id, line_number, entity_id, cost_center_id, account_code,
       entry_type, currency_code
FROM ({_duck.NORMALIZED_LEDGER})
"""

DEDUP_KEEP_LAST_SQL = """
SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY entry_id, line_number
                                 ORDER BY ingest_seq DESC) AS rn_
    FROM journal_lines) WHERE rn_ = 1
"""

CAST_LEDGER_TYPES_SQL = f"""
SELECT ingest_seq, entry_id, line_number, cast(entry_date AS date) AS entry_date,
       strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS "timestamp",
       {_duck.money('amount_local')} AS amount_local,
       {_duck.rate('exchange_rate_to_usd')} AS exchange_rate_to_usd,
       {_duck.money('amount_usd')} AS amount_usd
FROM journal_lines
"""

ADD_DATE_PARTS_SQL = """
SELECT ingest_seq, d AS entry_date, cast(year(d) AS integer) AS year,
       cast(month(d) AS integer) AS month, cast(quarter(d) AS integer) AS quarter,
       strftime(d, '%A') AS day_name, dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT ingest_seq, cast(entry_date AS date) AS d FROM journal_lines)
"""

SILVER_LEDGER_SQL = _duck.SILVER_LEDGER

STAGE_LEDGER_SQL = f"""
SELECT trim(entry_id) AS entry_id, line_number, entry_date,
       "timestamp" AS entry_timestamp, trim(entity_id) AS entity_id,
       trim(cost_center_id) AS cost_center_id, trim(account_code) AS account_code,
       trim(entry_type) AS entry_type, trim(currency_code) AS currency_code,
       amount_local, exchange_rate_to_usd, amount_usd,
       trim(document_reference) AS document_reference, trim(description) AS description,
       year, month
FROM ({_duck.SILVER_LEDGER})
"""

STAGE_ACCOUNTS_SQL = f"""
SELECT trim(account_code) AS account_code, trim(account_name) AS account_name,
       trim(statement) AS statement, trim(financial_class) AS financial_class,
       trim(subclass) AS subclass, trim(normal_balance) AS normal_balance
FROM ({CONFORM_ACCOUNTS_SQL})
"""
