"""Near-duplicate documents: a Jaccard similarity join over word n-grams.

MinHash signatures are cut into bands; documents that agree on a band meet and
are compared on their full n-gram sets. Documents with the same n-gram set are
compared once, through one of them. Candidates are split into blocks of bounded
size, and a task compares two blocks, so that no group has to fit in one task
and no list of all pairs of a group is ever written.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm._graph import components
from tallyspark.llm._tables import KEY, documents, row_key, stored
from tallyspark.llm._text import hashed_texts, lists, mix, window_hashes

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
MOST_HASHES = 128

#: Larger groups of candidates are told apart by longer bands.
LARGE_GROUP = 100

#: A block of candidates holds about so many texts and n-grams.
BLOCK_TEXTS = 512
BLOCK_GRAMS = 2_000_000


def banding(threshold: float = THRESHOLD, recall: float = RECALL, most: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows a band: the most selective split of at most ``most``
    hashes that finds a pair of exactly ``threshold`` with chance ``recall``."""
    best = (most, 1)
    for rows in range(1, most + 1):
        bands = bands_of(rows, threshold, recall)
        if bands * rows > most:
            break
        best = (bands, rows)
    return best


def bands_of(rows: int, threshold: float = THRESHOLD, recall: float = RECALL) -> int:
    """Bands of ``rows`` hashes that find a pair of exactly ``threshold`` with chance ``recall``."""
    return max(1, math.ceil(math.log(1 - recall) / math.log1p(-(threshold**rows)))) if threshold < 1 else 1


def longer_rows(texts: int, threshold: float = THRESHOLD, recall: float = RECALL) -> int:
    """Rows a band at which a text meets less than half a text by chance among
    ``texts`` that share a third of what near-duplicates do."""
    rows = 1
    while bands_of(rows, threshold, recall) * (threshold / 3) ** rows * texts > 0.5:
        rows += 1
    return rows


def _grams(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct n-grams of a text; one of fewer words is a single n-gram."""
    return np.unique(window_hashes(words, min(size, len(words)) or 1))


def _signer(size: int, bands: int, rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    rng = np.random.default_rng(bands * 1000 + rows)
    factors, shifts = rng.integers(0, 2**32, (2, bands * rows, 1), dtype=np.uint32)
    factors |= np.uint32(1)
    weights = mix(np.arange(1, rows + 1, dtype=np.uint64))
    salts = mix(np.arange(1, bands + 1, dtype=np.uint64) << np.uint64(20))

    def sign(grams: np.ndarray) -> np.ndarray:
        if not len(grams):
            return np.empty(0, np.int64)
        short = (grams >> np.uint64(32)).astype(np.uint32)
        least = np.full(bands * rows, 2**32 - 1, np.uint32)
        for at in range(0, len(short), 2048):
            np.minimum(least, (factors * short[at : at + 2048] + shifts).min(axis=1), out=least)
        cells = least.reshape(bands, rows).astype(np.uint64) + np.uint64(1)
        return mix((cells * weights).sum(axis=1) + salts).view(np.int64)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, checks, counts, signatures = [], [], [], []
            for at, (words,) in hashed_texts(batch.column("text")):
                for a, b in zip(at[:-1], at[1:], strict=True):
                    grams = _grams(words[a:b], size)
                    sets.append(int(grams.sum().view(np.int64)))
                    checks.append(int(mix(grams).sum().view(np.int64)))
                    counts.append(len(grams))
                    signatures.append(sign(grams))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("key1"), batch.column("key2"), pa.array(sets, pa.int64()),
                 pa.array(checks, pa.int64()), pa.array(counts, pa.int32()), lists(signatures, pa.int64())],
                ["doc_id", "key1", "key2", "set_id", "set_check", "n_grams", "bands"])

    return signed


def _gram_sets(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [_grams(words[a:b], size).tobytes() for at, (words,) in hashed_texts(batch.column("text"))
                    for a, b in zip(at[:-1], at[1:], strict=True)]
            kept = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in kept), pa.array(sets, pa.binary())],
                                             [*kept, "grams"])

    return listed


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two sets share. Only n-grams of two sets or more
    are looked at, some columns at a time."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, gram, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = times > 1
    kept = often[gram]
    column, owner = (np.cumsum(often) - 1)[gram[kept]], owner[kept]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = np.zeros((len(sets), len(sets)), np.float64)
    width = max(1, 2_000_000 // len(sets))
    for low in range(0, int(often.sum()), width):
        a, b = np.searchsorted(column, (low, low + width))
        part = np.zeros((len(sets), min(width, int(often.sum()) - low)), np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        shared += part @ part.T
    return shared


def _linked(threshold: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Compares the texts of each pair of blocks; the rows of a pair follow one another."""

    def compare(rows: list[tuple]) -> pd.DataFrame:
        rows = list({row[3]: row for row in rows}.values())
        ids, block, copies = (np.array([row[k] for row in rows], np.int64) for k in (3, 4, 5))
        sets = [np.frombuffer(row[6], np.uint64) for row in rows]
        sizes = np.array([len(x) for x in sets], np.float64)
        shared = shared_counts(sets)
        near = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-9
        np.fill_diagonal(near, False)
        if rows[0][1] != rows[0][2]:
            near &= block[:, None] != block[None, :]
        root = ids.copy()
        while True:
            low = np.minimum(root, np.where(near, root[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (low == root).all():
                break
            root = low
        some = near.any(axis=1)
        return pd.DataFrame({"set_id": ids, "root": root, "links": near @ copies})[some]

    def linked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for frame in frames for row in frame.itertuples(index=False, name=None))
        for _, pair in groupby(rows, key=lambda row: row[:3]):
            found = compare(list(pair))
            if len(found):
                yield found

    return linked


def _each(recall: float) -> float:
    """Short and long bands may each miss a pair, so each may miss half as many."""
    return (1 + recall) / 2


def signed_sets(docs: DataFrame, words: int = WORDS, threshold: float = THRESHOLD,
                recall: float = RECALL) -> tuple[DataFrame, DataFrame]:
    """Every row with its bands, and the distinct n-gram sets with theirs."""
    bands, rows = banding(threshold, _each(recall))
    signed = stored(documents(docs).select("doc_id", "text", *row_key("doc_id", "text")).mapInArrow(
        _signer(words, bands, rows),
        "doc_id long, key1 long, key2 long, set_id long, set_check long, n_grams int, bands array<long>"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key1", "key2")
    return signed, stored(signed.groupBy("set_id", "set_check", "n_grams").agg(
        F.count("*").alias("copies"), F.min(order).alias("first"), F.first("bands").alias("bands")))


def near_duplicates(docs: DataFrame, words: int = WORDS, threshold: float = THRESHOLD,
                    recall: float = RECALL) -> DataFrame:
    """The class of near-duplicates of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are
    what white space separates, unchanged. Returns one row per input row:
    ``doc_id``, ``class_id`` (the smallest id of its class), ``n_links`` (other
    documents that share at least ``threshold`` of the n-grams; copies count
    each), ``class_size`` and ``kept`` (true for one document of each class).

    Texts of fewer than ``words`` words are one n-gram; texts without words are
    copies of one another; a null text is empty. Rows equal in both columns are
    all kept or all dropped here; ``drop_near_duplicates`` keeps one. Ids may be
    null or repeated; a null id sorts last.
    """
    signed, sets = signed_sets(docs, words, threshold, recall)
    groups = _told_apart(docs, sets, _meeting(sets), words, threshold, _each(recall))
    links = stored(_verified(docs, sets, groups, words, threshold))

    roots = components(links.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy(F.col("set_id").alias("node")).agg(F.sum("links").alias("links"))
    classed = sets.join(roots.join(counts, "node", "left"), F.col("set_id") == F.col("node"), "left").select(
        "set_id", "set_check", F.coalesce("root", "set_id").alias("root"),
        F.when(F.col("root").isNull(), F.col("set_check")).alias("lone"), "copies", "first",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    heads = classed.groupBy("root", "lone").agg(F.min("first").alias("head"), F.sum("copies").alias("class_size"))
    classes = stored(classed.join(heads, (classed.root == heads.root) & classed.lone.eqNullSafe(heads.lone)).select(
        "set_id", "set_check", "n_links", "head", "class_size"))
    return signed.join(classes, ["set_id", "set_check"]).select(
        "doc_id", F.col("head.doc_id").alias("class_id"), "n_links", "class_size",
        ((F.col("key1") == F.col("head.key1")) & (F.col("key2") == F.col("head.key2"))).alias("kept"), *KEY)


def _meeting(signed: DataFrame) -> DataFrame:
    """Groups of texts tied by common bands: ``node`` and ``root``."""
    places = signed.select("set_id", F.explode("bands").alias("band"))
    leaders = stored(places.groupBy("band").agg(F.min("set_id").alias("leader"), F.count("*").alias("n"))
                     .where("n > 1").select("band", "leader"))
    return stored(components(places.join(leaders, "band").select(F.col("set_id").alias("a"), F.col("leader").alias("b"))))


def _told_apart(docs: DataFrame, sets: DataFrame, groups: DataFrame, words: int, threshold: float,
                recall: float) -> DataFrame:
    """``groups`` with the large ones formed anew by longer bands. Texts that share
    a passage, but are no near copies, meet in short bands and then part here."""
    sizes = stored(groups.groupBy("root").agg(F.count("*").alias("texts")).where(F.col("texts") > LARGE_GROUP))
    largest = sizes.agg(F.max("texts")).first()[0]
    if largest is None:
        return groups
    rows = longer_rows(largest, threshold, recall)
    members = groups.join(sizes, "root").join(sets, F.col("node") == F.col("set_id")).select(
        F.col("set_id").alias("doc_id"), F.col("first.key1").alias("key1"), F.col("first.key2").alias("key2"))
    texts = documents(docs).select("text", *row_key("doc_id", "text")).join(members, KEY)
    signed = stored(texts.select("doc_id", "text", *KEY).mapInArrow(
        _signer(words, bands_of(rows, threshold, recall), rows),
        "doc_id long, key1 long, key2 long, set_id long, set_check long, n_grams int, bands array<long>")
        .select("set_id", "bands"))
    return groups.join(sizes, "root", "left_anti").select("node", "root").unionByName(_meeting(signed))


def _verified(docs: DataFrame, sets: DataFrame, groups: DataFrame, words: int, threshold: float) -> DataFrame:
    """Links found among candidates: per text and pair of blocks, its number of
    links and the smallest text it is tied to."""
    members = groups.join(sets, F.col("node") == F.col("set_id")).select(
        "root", "set_id", "copies", "n_grams", F.col("first.key1").alias("key1"), F.col("first.key2").alias("key2"))
    blocks = members.groupBy("root").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_TEXTS, F.sum("n_grams") / BLOCK_GRAMS)).cast("int").alias("blocks"))
    members = stored(members.join(blocks, "root").select(
        "root", "set_id", "copies", *KEY, "blocks", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int").alias("block")))
    grams = (documents(docs).select("text", *row_key("doc_id", "text")).join(members, KEY)
             .select("root", "set_id", "copies", "blocks", "block", "text")
             .mapInArrow(_gram_sets(words),
                         "root long, set_id long, copies long, blocks int, block int, grams binary"))
    pairs = grams.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "set_id", "block", "copies", "grams")
    return (pairs.repartition("root", "low", "high").sortWithinPartitions("root", "low", "high")
            .mapInPandas(_linked(threshold), "set_id long, root long, links long"))


def drop_near_duplicates(docs: DataFrame, words: int = WORDS, threshold: float = THRESHOLD,
                         recall: float = RECALL) -> DataFrame:
    """``docs`` with all its columns and one document of each class, the one
    with the smallest id."""
    kept = near_duplicates(docs, words, threshold, recall).where("kept").select(*KEY).distinct()
    return _with_key(docs).join(kept, KEY).dropDuplicates(KEY).select("row.*")


def _with_key(docs: DataFrame) -> DataFrame:
    """Whole rows beside the identity of their id and text."""
    return docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).select(
        "row", *row_key("doc_id", "text"))
