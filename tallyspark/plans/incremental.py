"""Incremental Silver maintenance, one nightly load (or group of loads) at
a time, restartable and idempotent."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tallyspark.operators import cleanse
from tallyspark.plans.line_index import LineIndex
from tallyspark.schemas import LEDGER_KEY, SILVER_COLUMNS
from tallyspark.session import checkpoint_dir
from tallyspark.sources.silver import read_silver
from tallyspark.sources.sinks import write_partitioned

PARTITIONS = ("year", "month")


def applied_loads(spark: SparkSession, state_path: str) -> dict[_dt.datetime | None, int | None]:
    """Every night's load whose merge completed, by its last ``loaded_at``, and the
    rows it had then, from the load log: one entry a night, some thousands over years."""
    try:
        log = spark.read.option("mergeSchema", True).parquet(f"{state_path}/log")
    except AnalysisException:
        return {}
    rows = F.max("rows") if "rows" in log.columns else F.lit(None).cast("long")
    return {row[0]: row[1] for row in log.groupBy("loaded_at").agg(rows).collect()}


def _record(spark: SparkSession, log_path: str, loads: dict[_dt.datetime | None, int]) -> None:
    now = _dt.datetime.now()
    spark.createDataFrame([(load, rows, now) for load, rows in loads.items()],
                          "loaded_at timestamp_ntz, rows long, applied_at timestamp_ntz") \
        .coalesce(1).write.mode("append").parquet(log_path)


def _step(loads: dict[_dt.datetime | None, int]) -> str:
    """A merge's name lists its loads and their rows, so that a stopped merge can be logged."""
    return ",".join(f"{load.isoformat() if load else ''}={rows}" for load, rows in loads.items())


def _of_nights(loads: Collection[_dt.datetime | None]) -> F.Column:
    """Selects the Bronze rows that arrived in the nights of ``loads``; the range lets
    the scan skip files and row groups of other nights."""
    at = F.col("loaded_at").cast("timestamp_ntz")
    nights = sorted({load.date() for load in loads if load})
    chosen = at.isNull() if None in loads else F.lit(False)
    if not nights:
        return chosen
    first, after = (F.lit(night).cast("timestamp_ntz") for night in (nights[0], nights[-1] + _dt.timedelta(days=1)))
    return chosen | ((at >= first) & (at < after) & at.cast("date").isin(nights))


def _loads(step: str) -> dict[_dt.datetime | None, int]:
    pairs = (load.partition("=") for load in step.split(","))
    return {_dt.datetime.fromisoformat(load) if load else None: int(rows or 0) for load, _, rows in pairs}


def _table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


class Staging:
    """A write-ahead area for merges: the merged months of one step are
    written here completely, with a marker naming the step, before they
    replace the stored months. A stop while months are being replaced is
    repaired by applying the staged months again, which does not depend on
    the (partly replaced) stored table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.data = f"{path}/months"
        self.marker = f"{path}/marker"

    def staged_step(self) -> str | None:
        """The step whose merged months are fully staged, if any."""
        try:
            row = self.spark.read.parquet(self.marker).first()
        except AnalysisException:
            return None
        return row["step"] if row else None

    def stage(self, merged: DataFrame, step: str, touched: list[tuple[int, int]]) -> None:
        """Stage the merged rows of ``touched`` months; a touched month
        without merged rows (its lines all moved away) is emptied on apply."""
        (merged.hint("rebalance", *PARTITIONS).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(*PARTITIONS).parquet(self.data))
        self.spark.createDataFrame(
            [(step, [{"year": y, "month": m} for y, m in touched])],
            "step string, touched array<struct<year: int, month: int>>") \
            .coalesce(1).write.mode("overwrite").parquet(self.marker)

    def apply(self, silver_path: str) -> list[tuple[int, int]]:
        staged = read_silver(self.spark, self.data).select(*SILVER_COLUMNS)
        touched = [(t["year"], t["month"]) for t in self.spark.read.parquet(self.marker)
                   .first()["touched"]]
        return replace_months(staged, silver_path, touched)


def replace_months(rows: DataFrame, path: str, touched: list[tuple[int, int]]
                   ) -> list[tuple[int, int]]:
    """Replace the ``touched`` months of a table by the stored or checkpointed
    ``rows``; a month without rows gets an empty file with the table's columns.
    Returns all months replaced."""
    write_partitioned(rows, path, PARTITIONS)
    written = {tuple(r) for r in rows.select(*PARTITIONS).distinct().collect()}
    empty = rows.sparkSession.createDataFrame(
        [], rows.select(*[c for c in rows.columns if c not in PARTITIONS]).schema)
    for year, month in sorted(set(touched) - written):
        empty.coalesce(1).write.mode("overwrite").parquet(f"{path}/year={year}/month={month}")
    return sorted(written.union(touched))


def merge_into_silver(spark: SparkSession, lines: DataFrame, silver_path: str,
                      stable_months: bool = False, staging: Staging | None = None,
                      step: str | None = None, index: LineIndex | None = None) -> list[tuple[int, int]]:
    """Upsert raw ledger rows into the stored Silver table on
    (entry_id, line_number): a stored row is replaced only by a version with
    a greater ``ingest_seq``.

    Only the months touched are rewritten: the months of the new rows and
    the months where an older version of one of their keys is stored (a
    line may move to another month). Those months are re-deduplicated with
    the new rows, materialized (the write replaces files it reads) and
    written back with dynamic partition overwrite; every other month keeps
    its files. With ``staging``, the merged months are first written to the
    staging area under ``step`` (see :class:`Staging`); otherwise they are
    checkpointed. Returns the (year, month) partitions rewritten.

    The month of an older version is looked up in ``index``, which reads only the
    parts that the new lines belong to; without an index the key columns of the whole
    stored table are scanned. When the producer guarantees that a line's later versions
    keep its entry month, ``stable_months=True`` skips both and only
    the incoming months are read and rewritten.
    """
    checkpoint_dir(spark)
    incoming = cleanse.silver_ledger(lines).checkpoint(eager=True)
    exists = _table_exists(spark, silver_path)
    # listed first, so that a stop before the merge leaves no line unlisted
    listed = index.add(incoming, read_silver(spark, silver_path) if exists else None) if index else []
    if not exists:
        # nothing stored yet: a stop part-way leaves only rows of this step,
        # which merging the step again completes
        write_partitioned(incoming, silver_path, PARTITIONS)
        return [tuple(r) for r in incoming.select(*PARTITIONS).distinct().collect()]
    stored = read_silver(spark, silver_path).select(*SILVER_COLUMNS)
    months = incoming.select(*PARTITIONS)
    if not stable_months and not index:
        keys = incoming.select(*[F.col(k).alias(f"_k_{k}") for k in LEDGER_KEY]).distinct()
        same_key = (stored.entry_id.eqNullSafe(keys["_k_entry_id"])
                    & stored.line_number.eqNullSafe(keys["_k_line_number"]))
        months = months.union(stored.join(keys, same_key, "left_semi").select(*PARTITIONS))
    # the touched months: one row per (year, month), a few hundred at most
    touched = listed if index else [tuple(r) for r in months.distinct().collect()]
    if not touched:
        return []
    kept = stored.where(_in_months(touched))
    merged = cleanse.dedup_keep_last(kept.unionByName(incoming)).select(*SILVER_COLUMNS)
    if staging is None:
        write_partitioned(merged.checkpoint(eager=True), silver_path, PARTITIONS)
        return touched
    staging.stage(merged, step or "", touched)
    staging.apply(silver_path)
    return touched


def _in_months(months: list[tuple[int, int]]) -> F.Column:
    """Filter on the partition columns, so the scan reads only those folders."""
    keys = [y * 100 + m for y, m in months]
    return (F.col("year") * 100 + F.col("month")).isin(keys) if keys else F.lit(False)


def in_months(months: list[tuple[int, int]]) -> F.Column:
    """Predicate selecting the given (year, month) partitions."""
    return _in_months(months)


def silver_upsert_by_load(spark: SparkSession, bronze: DataFrame, silver_path: str,
                          state_path: str, loads_per_batch: int = 1,
                          max_batches: int | None = None,
                          stable_months: bool = False,
                          after_merge: Callable[[list[tuple[int, int]]], None] | None = None) -> DataFrame:
    """Apply the Bronze ledger to Silver load by load, in order of delivery,
    and return the stored table.

    A load is all rows whose ``loaded_at`` lies in one night (one date), however many
    moments of arrival they carry. The load log under ``state_path`` lists every load
    merged with its last ``loaded_at`` and its rows, so a load that has grown since, or
    got a later delivery, is merged again;
    a restarted run goes on with what is not listed, and re-merging an applied
    load changes nothing (the merge keeps the greatest ``ingest_seq`` per line).
    Each merge is staged under ``state_path`` before it replaces stored months,
    so a run stopped in the middle of replacing months is completed from the
    staged copy on restart and no month is left half-written. An index under
    ``state_path`` tells which months hold older versions of a load's lines.
    ``loads_per_batch`` consecutive loads are merged together, which
    gives the same table as merging them one by one. ``max_batches`` stops early
    (as a scheduler stopping the run would). ``stable_months`` is passed to
    :func:`merge_into_silver`. ``after_merge`` is called with the months each merge
    changed, before its loads are logged: after a stop in between it is called again.
    """
    done = applied_loads(spark, state_path)
    staging = Staging(spark, f"{state_path}/_staging")
    index = None if stable_months else LineIndex(spark, f"{state_path}/lines")

    def finish(loads: dict[_dt.datetime | None, int], touched: list[tuple[int, int]]) -> None:
        if after_merge and touched:
            after_merge(touched)
        _record(spark, f"{state_path}/log", loads)

    def logged(load: _dt.datetime | None, rows: int) -> bool:
        return load in done and (done[load] is None or rows <= done[load])

    staged = staging.staged_step()
    if staged is not None and not all(logged(*load) for load in _loads(staged).items()):
        # the previous run stopped while replacing months: finish that step
        finish(_loads(staged), staging.apply(silver_path))
        done |= _loads(staged)
    at = F.col("loaded_at").cast("timestamp_ntz")
    # one row per night: some thousands over years of loads
    arrived = bronze.groupBy(at.cast("date").alias("night")).agg(F.max(at).alias("last"), F.count(F.lit(1)).alias("rows"))
    nights = [(row["last"], row["rows"]) for row in arrived.orderBy("night").collect() if not logged(row["last"], row["rows"])]
    batches = [dict(nights[i:i + loads_per_batch]) for i in range(0, len(nights), loads_per_batch)]
    for loads in batches[:max_batches] if max_batches is not None else batches:
        rows = bronze.where(_of_nights(loads))
        finish(loads, merge_into_silver(spark, rows, silver_path, stable_months, staging, _step(loads), index))
    return read_silver(spark, silver_path).select(*SILVER_COLUMNS)
