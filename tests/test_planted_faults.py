"""Faults planted into a copy of the sf0.001 ledger with Spark are found
exactly: dropped credit lines, nulled accounts, re-sent stale versions and
padded keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from tallyspark.functions import ustrip
from tallyspark.operators import audit, cleanse, star
from tallyspark.sources.bronze import read_bronze


@pytest.fixture(scope="module")
def bronze(spark, sf0001):
    return read_bronze(spark, f"{sf0001}/journal_lines.parquet").cache()


def _picked(col: str, modulus: int) -> F.Column:
    """A deterministic pick of about one entry in ``modulus``."""
    return F.pmod(F.xxhash64(ustrip(col)), F.lit(modulus)) == 0


def test_dropped_credit_lines_unbalance_exactly_those_entries(spark, bronze):
    silver = cleanse.silver_ledger(bronze)
    base = {r.entry_id for r in audit.unbalanced_entries(silver).collect()}
    balanced_two_line = (silver.groupBy("entry_id").agg(F.count(F.lit(1)).alias("n"))
                         .where("n = 2").select("entry_id"))
    victims = {r.entry_id for r in balanced_two_line.where(_picked("entry_id", 7)).collect()
               if r.entry_id not in base}
    assert victims
    planted = bronze.where(~(ustrip("entry_id").isin(list(victims))
                             & (F.col("line_number") == 2)))
    found = {r.entry_id for r in audit.unbalanced_entries(cleanse.silver_ledger(planted)).collect()}
    assert found == base | victims


def test_nulled_accounts_are_reported_by_the_not_null_check(spark, bronze):
    silver = cleanse.silver_ledger(bronze)
    fact = star.fact_ledger(cleanse.stage_ledger(silver))
    base = {(r.entry_id, r.line_number) for r in audit.check_not_null(fact, "account_key").collect()}
    # null every account of the latest version of some lines
    latest = silver.select("entry_id", "line_number", "ingest_seq")
    picked = latest.where(_picked("entry_id", 11) & F.col("line_number").isNotNull())
    keys = {(r.entry_id, r.line_number) for r in picked.collect()}
    seqs = [r.ingest_seq for r in picked.collect()]
    planted = bronze.withColumn("account_code", F.when(F.col("ingest_seq").isin(seqs), None)
                                .otherwise(F.col("account_code")))
    fact2 = star.fact_ledger(cleanse.stage_ledger(cleanse.silver_ledger(planted)))
    found = {(r.entry_id, r.line_number) for r in audit.check_not_null(fact2, "account_key").collect()}
    assert found == base | keys


def test_stale_padded_copies_are_removed_by_normalize_then_keep_last(spark, bronze):
    clean = cleanse.silver_ledger(bronze)
    # a made-up stale version of some lines: padded id, lower-case side, other amount
    stale = (bronze.where(_picked("entry_id", 5))
             .withColumns({"entry_id": F.concat(F.lit(" "), F.col("entry_id"), F.lit(" ")),
                           "entry_type": F.lower("entry_type"),
                           "amount_usd": F.col("amount_usd") + 100,
                           "ingest_seq": F.col("ingest_seq") - 10**9}))
    dirty = bronze.unionByName(stale)
    report = audit.dedup_report(cleanse.normalize_ledger_codes(dirty)).first()
    assert report.rows_read == bronze.count() + stale.count()
    assert rows_of(cleanse.silver_ledger(dirty)) == rows_of(clean)
