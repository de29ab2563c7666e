"""Spelling variants: words one letter apart, each tied to its usual form.

Letters are hashed to a few symbols, which turns the vocabulary into reduced words
with a small neighbourhood: every string one edit away can be written out. Words
whose reduced forms are neighbours meet in a join and are compared letter by letter
there. Only words travel, never texts, and each is counted before it is shuffled.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm._tables import documents, stored
from tallyspark.llm._text import mix, powers

LETTERS = "A-Za-zÀ-ÿ"

#: Letters are hashed to so many symbols: fewer give smaller neighbourhoods, more
#: give fewer words with the same reduced form.
SYMBOLS = 8

#: Characters of a text, and different words, that a task holds at a time.
PIECE = 1 << 20
HELD_WORDS = 200_000

#: Words, and edits of them, that a task works on at a time.
GROUP = 4096
NEIGHBOURS = 1 << 18

#: Bits of the table that tells which reduced forms exist (16 MB).
MOST_BITS = 1 << 27


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """A text in pieces of about ``size`` characters that end between words."""
    between = re.compile(f"[^{LETTERS}]")
    at = 0
    while at < len(text):
        gap = between.search(text, at + size)
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end


def _counter(shortest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    word = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def batch_of(counts: Counter[str]) -> pa.RecordBatch:
        # Bytes of these letters are lower-cased from A to Z only.
        lower = [x.encode("latin-1").lower().decode("latin-1") for x in counts]
        return pa.RecordBatch.from_arrays([pa.array(lower, pa.string()), pa.array(counts.values(), pa.int64())],
                                          ["word", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                for piece in pieces(text.as_py()):
                    counts.update(word.findall(piece))
                    if len(counts) > HELD_WORDS:
                        yield batch_of(counts)
                        counts = Counter()
        yield batch_of(counts)

    return counted


def vocabulary(docs: DataFrame, shortest: int = 7, fewest: int = 2) -> DataFrame:
    """``word`` and its number of occurrences ``n`` for all runs of at least
    ``shortest`` letters that occur ``fewest`` times or more."""
    return (documents(docs).select("text").mapInArrow(_counter(shortest), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest))


def _reduced(words: pa.Array, symbols: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words of each length: their places in ``words``, and a row of symbols,
    from 1, for each."""
    texts = words.to_pylist()
    codes = np.frombuffer("".join(texts).encode("latin-1"), np.uint8).astype(np.uint64) % np.uint64(symbols) + np.uint64(1)
    lengths = np.array([len(x) for x in texts], np.int64)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths).tolist():
        places = np.flatnonzero(lengths == length)
        yield places, codes[starts[places, None] + np.arange(length)]


def _form_hashes(symbols: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the hash of each word's reduced form."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = np.zeros(batch.num_rows, np.uint64)
            for places, rows in _reduced(batch.column("word"), symbols):
                forms[places] = mix((rows * powers(rows.shape[1])[0][: rows.shape[1]]).sum(axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(forms.view(np.int64))], ["word", "n", "form"])

    return hashed


def neighbourhood(rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the reduced words one edit away from each row of symbols, and of
    the row itself: row numbers and hashes, some places at a time.

    The whole neighbourhood is covered from one end of each pair: a longer word
    lists the shorter one, and of two of equal length the one with the higher
    symbol lists the other.
    """
    count, length = rows.shape
    up, down = powers(length)
    sums = np.zeros((count, length + 1), np.uint64)
    np.cumsum(rows * up[:length], axis=1, out=sums[:, 1:])
    whole = sums[:, -1:]
    yield np.arange(count), mix(whole[:, 0])
    step = max(1, NEIGHBOURS // count)
    for a in range(0, length, step):
        b = min(length, a + step)
        part = rows[:, a:b]
        # Either of two equal symbols in a row may go, with one result.
        first = np.ones(part.shape, bool)
        first[:, a == 0 :] = part[:, a == 0 :] != rows[:, max(a - 1, 0) : b - 1]
        shorter = sums[:, a:b] + (whole - sums[:, a + 1 : b + 1]) * down[1]
        yield np.nonzero(first)[0], mix(shorter[first])
        for symbol in range(1, int(part.max(initial=0))):
            higher = part > symbol
            other = whole - (part - np.uint64(symbol)) * up[a:b]
            yield np.nonzero(higher)[0], mix(other[higher])


def _asked(symbols: int, known: Broadcast[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every word beside the forms in its neighbourhood that may be in the
    vocabulary, by the table of bits ``known``."""
    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = known.value
        last = np.uint64(8 * len(bits) - 1)
        for batch in batches:
            for places, rows in _reduced(batch.column("word"), symbols):
                for a in range(0, len(rows), GROUP):
                    for row, forms in neighbourhood(rows[a : a + GROUP]):
                        at = forms & last
                        there = (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                        near = batch.take(pa.array(places[a + row[there]]))
                        yield pa.RecordBatch.from_arrays([*near.columns, pa.array(forms[there].view(np.int64))],
                                                         ["near", "near_n", "near_form", "form"])

    return asked


def _known(forms: DataFrame, count: int) -> Broadcast[np.ndarray]:
    """A table with one bit set for every reduced form. Its size stops at
    ``MOST_BITS``; a fuller table only lets more through to the join."""
    size = min(MOST_BITS, max(1 << 15, 1 << (16 * count).bit_length()))
    place = F.col("form").bitwiseAND(size - 1) + 1
    rows = forms.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = np.zeros(size // 8, np.uint8)
    for bucket, part in rows:
        bits[(bucket - 1) * len(part) : bucket * len(part)] = np.frombuffer(part, np.uint8)
    return forms.sparkSession.sparkContext.broadcast(bits)


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter,
    in both directions: ``word``, ``near`` and ``near_n``. ``words`` has ``word``
    and ``n``."""
    forms = stored(words.mapInArrow(_form_hashes(symbols), "word string, n long, form long"))
    asked = forms.mapInArrow(_asked(symbols, _known(forms, forms.count())),
                             "near string, near_n long, near_form long, form long")
    # Words with one reduced form meet twice, once from each.
    pairs = asked.join(forms, "form").where(
        ((F.col("near_form") != F.col("form")) | (F.col("near") > F.col("word")))
        & (F.levenshtein("near", "word", 1) == 1))
    return pairs.select(F.explode(F.array(
        F.struct("word", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))).alias("pair")
    ).select("pair.*")


def spelling_variants(docs: DataFrame, shortest: int = 7, fewest: int = 2, times: int = 10,
                      symbols: int = SYMBOLS) -> DataFrame:
    """The usual form of every word.

    ``docs`` has ``text``; other columns but ``doc_id`` are ignored. Words are runs
    of letters from A to Z and U+00C0 to U+00FF, of at least ``shortest`` letters and
    ``fewest`` occurrences, lower-cased from A to Z. Returns per word ``n``,
    ``n_near`` (words one letter apart), ``form`` and ``form_n``: the most frequent of
    those (the first in code point order among equals) if it occurs ``times`` times as
    often, else null; and ``root``, the last word that the forms lead to.

    A null text has no words, repeated rows count each, and a table without words
    gives an empty result.
    """
    words = stored(vocabulary(docs, shortest, fewest))
    best = near_words(words, symbols).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    tied = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")))
    links = tied.where("form is not null").select("word", F.col("form").alias("root"))
    # Every step multiplies the count by ``times``, which bounds a chain; each join doubles the steps taken.
    most = tied.agg(F.max("n")).first()[0] or 1
    steps = max(1, int(math.log(most, max(times, 2))) + 1)
    for _ in range(math.ceil(math.log2(steps))):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return tied.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
