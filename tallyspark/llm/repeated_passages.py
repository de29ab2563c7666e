"""Removal of passages that stand in more than one place, word for word.

Windows of words are judged at doubling lengths: a window can only repeat if the
half window inside it with the smallest hash repeats, so those few are counted
first, and only windows around a repeated one are counted at full length. Both
counts carry one owner with each hash; a count of one then names a place that is
unique, and everything else a window covers goes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm._tables import documents
from tallyspark.llm._text import hashed_texts, texts, window_hashes

WINDOW = 35
ROWS = 200_000

Batches = Iterator[pa.RecordBatch]


def marks(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's half windows, and for each window where the smallest
    half window inside it starts."""
    half = (window + 1) // 2
    halves = window_hashes(words, half)
    span = window - half + 1
    if len(halves) < span:
        return halves, np.empty(0, np.int64)
    return halves, sliding_window_view(halves, span).argmin(axis=1) + np.arange(len(halves) - span + 1)


def candidates(words: np.ndarray, unique: np.ndarray | None, window: int) -> np.ndarray:
    """Starts of the windows whose smallest half window is not unique."""
    halves, picks = marks(words, window)
    alone = np.zeros(len(halves), bool)
    if unique is not None:
        alone[unique] = True
    return np.flatnonzero(~alone[picks])


def _places(find: Callable[[np.ndarray, np.ndarray | None], tuple[np.ndarray, np.ndarray]]) -> Callable[[Batches], Batches]:
    """Rows of (owner, place, hash) for what ``find`` gives of each text."""

    def listed(batches: Batches) -> Batches:
        owners, places, hashes, held = [], [], [], 0

        def rows() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(owners)), pa.array(np.concatenate(places).astype(np.int32)),
                 pa.array(np.concatenate(hashes).view(np.int64))], ["owner", "place", "hash"])
            for x in (owners, places, hashes):
                x.clear()
            return out

        for batch in batches:
            keys = batch.column("owner").to_numpy()
            known = batch.column("unique") if "unique" in batch.schema.names else None
            row = 0
            for at, (words,) in hashed_texts(batch.column("text")):
                for a, b in zip(at[:-1], at[1:], strict=True):
                    place, value = find(words[a:b], known and _array(known, row))
                    if len(place):
                        owners.append(np.full(len(place), keys[row]))
                        places.append(place)
                        hashes.append(value)
                        held += len(place)
                    row += 1
                if held > ROWS:
                    yield rows()
                    held = 0
        if held:
            yield rows()

    return listed


def _array(column: pa.Array, row: int) -> np.ndarray | None:
    value = column[row]
    return value.values.to_numpy() if value.is_valid else None


def _unique(places: DataFrame, name: str) -> DataFrame:
    """Per text, the places whose hash stands nowhere else."""
    return (places.groupBy("hash").agg(F.count("*").alias("n"), F.min("owner").alias("owner"), F.min("place").alias("place"))
            .where("n = 1").groupBy("owner").agg(F.collect_list("place").alias(name)))


def _kept(window: int) -> Callable[[Batches], Batches]:
    def cleaned(batches: Batches) -> Batches:
        for batch in batches:
            unique, single = batch.column("unique"), batch.column("single")
            totals, removed, out, row = [], [], [], 0
            raw = texts(batch.column("text"))
            for at, (hashes,) in hashed_texts(batch.column("text")):
                for a, b in zip(at[:-1], at[1:], strict=True):
                    words = bytes(next(raw)).split()
                    starts = candidates(hashes[a:b], _array(unique, row), window)
                    edges = np.zeros(len(words) + 1, np.int64)
                    alone = _array(single, row)
                    starts = starts if alone is None else np.setdiff1d(starts, alone, assume_unique=True)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + window, -1)
                    keep = np.cumsum(edges[:-1]) == 0
                    totals.append(len(words))
                    removed.append(len(words) - int(keep.sum()))
                    out.append(b" ".join(compress(words, keep.tolist()) if removed[-1] else words))
                    row += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(out, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return cleaned


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document without the words of passages that repeat.

    A passage repeats if its ``window`` words also follow one another anywhere
    else, in the same document too; every copy goes. ``docs`` has ``doc_id`` and
    ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``n_words``, ``n_removed`` and the kept words as ``text``, joined
    by one space. A null or empty text has no words; of a repeated row of
    ``window`` words or more nothing stays. Hashes have 64 bits.
    """
    half = (window + 1) // 2

    def halves(words: np.ndarray, _: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        values, picks = marks(words, window)
        place = picks[np.diff(picks, prepend=-1) != 0]
        place = np.unique(place)
        return place, values[place]

    def whole(words: np.ndarray, unique: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        place = candidates(words, unique, window)
        return place, window_hashes(words, window)[place] if len(place) else np.empty(0, np.uint64)

    assert 0 < half <= window
    form = "owner long, place int, hash long"
    owned = documents(docs).select("doc_id", "text", F.xxhash64("doc_id", "text").alias("owner"))
    first = _unique(owned.select("owner", "text").mapInArrow(_places(halves), form), "unique")
    # Both joins read one exchange of the texts.
    near = owned.join(first, "owner", "left")
    second = _unique(near.select("doc_id", "owner", "text", "unique").mapInArrow(_places(whole), form), "single")
    return near.join(second, "owner", "left").select("doc_id", "text", "unique", "single").mapInArrow(
        _kept(window), "doc_id long, n_words long, n_removed long, text string")
