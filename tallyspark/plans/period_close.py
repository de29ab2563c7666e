"""Jobs that write only what balances: closing entries, and a Silver load that
holds faulty entries back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions import credit_amount, debit_amount
from tallyspark.operators import cleanse
from tallyspark.operators.audit import QualityGateError
from tallyspark.operators.period_end import RETAINED_EARNINGS, closing_entries, entry_faults
from tallyspark.operators.star import Star
from tallyspark.schemas import MONEY, SILVER_COLUMNS
from tallyspark.session import checkpoint_dir
from tallyspark.sources.silver import read_silver
from tallyspark.sources.sinks import overwrite_table, write_parquet


def require_balance(lines: DataFrame, keys: list[str], what: str) -> None:
    """Raise unless debits equal credits in every group of ``keys``."""
    gap = F.sum(debit_amount("entry_type", "amount_usd")) - F.sum(credit_amount("entry_type", "amount_usd"))
    off = lines.groupBy(*keys).agg(gap.alias("gap")).where("gap <> 0").count()
    if off:
        raise QualityGateError(f"{what}: {off} of them do not balance")


def fiscal_year_close(spark: SparkSession, star: Star, path: str,
                      retained_earnings: str = RETAINED_EARNINGS) -> DataFrame:
    """Write each entity's closing entries of every year and return them.

    They are computed once and checked before anything is written; the table at
    ``path`` is replaced, so a rerun never doubles them.
    """
    checkpoint_dir(spark)
    entries = closing_entries(star, retained_earnings).checkpoint()
    require_balance(entries, ["entity_id", "fiscal_year"], "closing entries")
    write_parquet(entries, path)
    return spark.read.parquet(path)


def bronze_quarantine_load(spark: SparkSession, bronze: DataFrame, accounts: DataFrame, silver_path: str,
                           quarantine_path: str) -> DataFrame:
    """Load the entries without faults into Silver and set the others aside.

    An entry goes as a whole, see ``entry_faults``. Accepted lines are checked to
    balance before either table is written. The quarantine table has the lines as
    delivered, cleaned codes apart, with the ``reasons``. Returns the fate of
    every line, read from both tables.
    """
    checkpoint_dir(spark)
    lines = entry_faults(bronze.transform(cleanse.normalize_ledger_codes).transform(cleanse.dedup_keep_last),
                         accounts).checkpoint()
    accepted = lines.where("reasons is null")
    require_balance(accepted.withColumn("amount_usd", F.col("amount_usd").cast(MONEY)), [], "accepted lines")
    overwrite_table(accepted.transform(cleanse.cast_ledger_types).transform(cleanse.add_date_parts)
                    .select(*SILVER_COLUMNS), silver_path)
    write_parquet(lines.where("reasons is not null"), quarantine_path)
    loaded = read_silver(spark, silver_path).select(
        "entry_id", "line_number", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reasons"))
    return loaded.union(spark.read.parquet(quarantine_path).select(
        "entry_id", "line_number", F.lit(False), "reasons"))
