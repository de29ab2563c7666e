"""Exact duplicates of whole texts, by composable polynomial fingerprints.

The fingerprint of two joined strings follows from theirs and the length of the
second, so the pieces of a huge text are hashed in parallel and summed. Texts
with equal fingerprints are then compared piece by piece: a group is sound if
the smallest and the largest piece at every place are the same, which partial
aggregation finds without bringing the group together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tallyspark.llm._tables import KEY, documents, few, row_key, stored
from tallyspark.llm._text import texts

PRIMES = (2147483647, 2147483629)
BASE = 1_000_003
CHUNK = 1 << 14

#: Characters of a piece; a longer text is hashed and compared in several.
PIECE = 1 << 22


def _falling_powers(prime: int) -> np.ndarray:
    out = [1]
    for _ in range(CHUNK - 1):
        out.append(out[-1] * BASE % prime)
    return np.array(out[::-1], np.int64)


_FALLING = [_falling_powers(p) for p in PRIMES]


def joined(left: int, right: int, length: int, prime: int) -> int:
    """The fingerprint of two strings in a row; ``length`` is the second's."""
    return (left * pow(BASE, length, prime) + right) % prime


def fingerprint(data: bytes | memoryview) -> int:
    """Two residues in one 62-bit number. Bytes count from 1, so that leading
    zero bytes tell."""
    parts = []
    values = np.frombuffer(data, np.uint8)
    for prime, falling in zip(PRIMES, _FALLING, strict=True):
        total = 0
        for at in range(0, len(values), CHUNK):
            chunk = values[at : at + CHUNK].astype(np.int64) + 1
            total = joined(total, int(chunk @ falling[CHUNK - len(chunk) :]) % prime, len(chunk), prime)
        parts.append(total)
    return parts[0] << 31 | parts[1]


@F.arrow_udf(LongType())
def _fingerprints(text: pa.Array) -> pa.Array:
    return pa.array([fingerprint(x) for x in texts(text)], pa.int64())


def _pieces(text: Column, length: int) -> Column:
    last = F.floor(F.greatest(F.char_length(text) - 1, F.lit(0)) / length).cast("int")
    return F.transform(F.sequence(F.lit(0), last),
                       lambda i: F.substring(text, i * length + 1, F.lit(length)))


def _prints(keyed: DataFrame, piece: int) -> DataFrame:
    about = ["doc_id", *KEY, "n_bytes", "sha256"]
    short = keyed.where(F.char_length("text") <= piece).select(
        *about, _fingerprints("text").alias("fingerprint"))
    numbered = keyed.where(F.char_length("text") > piece).withColumn("row", F.monotonically_increasing_id())
    parts = numbered.select(
        *about, "row", F.posexplode(_pieces(F.col("text"), piece)).alias("place", "part"))
    spread = parts.repartition("row", "place").select(*about, "row", "place", "part", F.octet_length("part").alias("n"))
    hashed = spread.select(*about, "row", F.struct(
        "place", "n", _fingerprints("part").alias("value")).alias("piece"))
    long = hashed.groupBy(*about, "row").agg(F.sort_array(F.collect_list("piece")).alias("pieces")).select(
        *about, _joined("pieces").alias("fingerprint"))
    return short.union(long)


@F.arrow_udf(LongType())
def _joined(pieces: pa.Array) -> pa.Array:
    out = []
    for text in pieces.to_pylist():
        values = [0, 0]
        for piece in text:
            halves = piece["value"] >> 31, piece["value"] & 0x7FFFFFFF
            values = [joined(v, h, piece["n"], p) for v, h, p in zip(values, halves, PRIMES, strict=True)]
        out.append(values[0] << 31 | values[1])
    return pa.array(out, pa.int64())


def exact_duplicates(docs: DataFrame, piece: int = PIECE) -> DataFrame:
    """The group of equal texts of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, ``keep_id`` (the largest id of the group),
    ``group_size``, ``kept`` and ``sha256`` of the text, besides the row's key.
    Exactly one row of a group is kept, also if ids repeat. A null text is empty,
    and empty texts are equal; a null id counts as the smallest.
    """
    keyed = documents(docs).select("doc_id", "text", *row_key("doc_id", "text"))
    prints = stored(_prints(keyed.withColumns({
        "n_bytes": F.octet_length("text"), "sha256": F.sha2(F.col("text").cast("binary"), 256)}), piece).select(
            "*", F.monotonically_increasing_id().alias("row")))
    print_key = ["n_bytes", "fingerprint"]
    repeated = stored(prints.groupBy(*print_key).agg(F.count("*").alias("n")).where("n > 1").select(*print_key))
    suspects = stored(prints.join(few(repeated), print_key).select(*KEY, *print_key).distinct())
    clashes = stored(
        keyed.select(*KEY, "text").join(few(suspects), KEY)
        .select(*print_key, F.posexplode(_pieces(F.col("text"), piece)).alias("place", "part"))
        .groupBy(*print_key, "place").agg(F.min("part").alias("low"), F.max("part").alias("high"))
        .where("low <> high").select(*print_key).distinct())
    # Different texts with one fingerprint are told apart by their digest.
    prints = prints.join(few(clashes.withColumn("clash", F.lit(True))), print_key, "left").withColumn(
        "other", F.when(F.col("clash"), F.col("sha256")).otherwise(""))
    group = [*print_key, "other"]
    heads = stored(prints.groupBy(*group).agg(
        F.max(F.struct("doc_id", "row")).alias("head"), F.count("*").alias("group_size")).where("group_size > 1"))
    return prints.join(few(heads), group, "left").select(
        "doc_id", F.when(F.col("head").isNull(), F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("head.row") == F.col("row"), F.lit(True)).alias("kept"), "sha256", *KEY)


def drop_exact_duplicates(docs: DataFrame, piece: int = PIECE) -> DataFrame:
    """``docs`` with all its columns and one row of each group of equal texts,
    the one with the largest id."""
    found = exact_duplicates(docs, piece)
    # Rows that are dropped, or share their key with the row that stays.
    doubtful = stored(found.where("group_size > 1").groupBy(*KEY).agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")).where("not kept or rows > 1"))
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).select(
        "row", *row_key("doc_id", "text"))
    marked = keyed.join(few(doubtful), KEY, "left")
    once = marked.where("kept and rows > 1").dropDuplicates(KEY)
    return marked.where("kept is null or (kept and rows = 1)").select("row.*").union(once.select("row.*"))
