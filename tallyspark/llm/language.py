"""Language identification with hyperdimensional profiles.

Every letter has a random vector of signs. The vector of three letters in a row
binds (multiplies) theirs, shifted by position; a text or a language bundles
(adds) the vectors of all its letters in context. A text belongs to the language
whose profile has the largest cosine with it.

A text's products with the profiles are summed from those of its letter triples,
which are kept, so that its own vector need not be written out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm._tables import documents
from tallyspark.llm._text import BLOCK, mix

DIMENSIONS = 2048
UNKNOWN = "und"

#: Letter triples whose products a task keeps before it starts anew.
KEPT = 1 << 20

#: Letters that a task reads before it adds up equal triples.
GATHERED = 2_000_000


class Profiles(NamedTuple):
    """Languages and their unit vectors, one row each."""

    languages: list[str]
    vectors: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_vectors(codes: np.ndarray) -> np.ndarray:
    """Signs of each letter as bits, the same on every machine; a word's edge
    (code 0) has a vector too."""
    words = np.arange(DIMENSIONS // 64, dtype=np.uint64)
    bits = mix(mix(codes.astype(np.uint64) + np.uint64(1))[:, None] + words[None, :])
    return np.unpackbits(bits.view(np.uint8), axis=1).astype(bool)


def triple_vectors(triples: np.ndarray) -> np.ndarray:
    """Bound vectors of letter triples, as numbers 1 and -1."""
    out = np.zeros((len(triples), DIMENSIONS), bool)
    for place in range(3):
        letters, at = np.unique(triples >> np.uint64(21 * place) & np.uint64(0x1FFFFF), return_inverse=True)
        out ^= np.roll(letter_vectors(letters), place, axis=1)[at]
    return np.where(out, np.float32(1), np.float32(-1))


def triples(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For a few texts at a time: how many, the text of each letter, and the
    letter with its two neighbours, where whatever is no letter is an edge."""
    held: list[str] = []
    size = 0
    for value in column:
        text = (value.as_py() or "").lower()
        if held and size + len(text) > BLOCK:
            yield len(held), *_contexts(held)
            held, size = [], 0
        held.append(text)
        size += len(text) + 1
    if held:
        yield len(held), *_contexts(held)


def _contexts(held: list[str]) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer(("\n" + "\n".join(held) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_letters()[codes], codes, 0).astype(np.uint64)
    at = np.flatnonzero(codes)
    owner = np.searchsorted(np.cumsum([len(x) + 1 for x in held]), at - 1, "right")
    return owner, codes[at - 1] << np.uint64(42) | codes[at] << np.uint64(21) | codes[at + 1]


def _bundler(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's share of each language's profile; every text weighs the same."""
    sums: dict[str, np.ndarray] = {}
    weights: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
    letters = 0

    def gather() -> None:
        """Adds up what is held, triple by triple."""
        for language, parts in held.items():
            found, weight = (np.concatenate(x) for x in zip(*parts, *([weights[language]] if language in weights else []),
                                                            strict=True))
            distinct, at = np.unique(found, return_inverse=True)
            weights[language] = distinct, np.bincount(at, weight)
            if len(distinct) > KEPT:
                bundle(language)
        held.clear()

    def bundle(language: str) -> None:
        distinct, weight = weights.pop(language)
        for low in range(0, len(distinct), 4096):
            part = weight[low : low + 4096].astype(np.float32) @ triple_vectors(distinct[low : low + 4096])
            sums[language] = sums.get(language, 0) + part.astype(float)

    for batch in batches:
        languages = np.array(batch.column("lang").to_pylist(), object)
        row = 0
        for n, owner, found in triples(batch.column("text")):
            share = 1 / np.maximum(np.bincount(owner, minlength=n), 1)
            for language in set(languages[row : row + n]):
                mine = (languages[row : row + n] == language)[owner]
                if mine.any():
                    held.setdefault(language, []).append((found[mine], share[owner[mine]]))
            row += n
            letters += len(found)
            if letters > GATHERED:
                gather()
                letters = 0
    gather()
    for language in list(weights):
        bundle(language)
    for language, vector in sums.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * DIMENSIONS), pa.array(np.arange(DIMENSIONS, dtype=np.int32)), pa.array(vector)],
            ["lang", "place", "value"])


def learn(docs: DataFrame) -> Profiles:
    """Profiles of all languages in ``lang``, from every ``text``; rows where
    either is null are left out. One vector a language reaches the driver."""
    rows = (docs.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
            .where("text is not null and lang is not null")
            .mapInArrow(_bundler, "lang string, place int, value double")
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).value.alias("vector"))
            .orderBy("lang").collect())
    vectors = np.array([row.vector for row in rows], float).reshape(len(rows), DIMENSIONS)
    return Profiles([row.lang for row in rows], vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1e-12)[:, None])


def _judge(profiles: Profiles) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.uint64), np.empty((0, len(profiles.languages)), np.float32)
        known, products = none
        vectors = profiles.vectors.T.astype(np.float32)
        for batch in batches:
            languages, scores = [], []
            for n, owner, found in triples(batch.column("text")):
                distinct, at = np.unique(found, return_inverse=True)
                new = np.setdiff1d(distinct, known, assume_unique=True)
                if len(new):
                    if len(known) > KEPT:
                        (known, products), new = none, distinct
                    fresh = np.concatenate([triple_vectors(new[low : low + 4096]) @ vectors
                                            for low in range(0, len(new), 4096)])
                    known, products = np.concatenate([known, new]), np.concatenate([products, fresh])
                    order = np.argsort(known)
                    known, products = known[order], products[order]
                each = products[np.searchsorted(known, distinct)][at]
                sums = np.stack([np.bincount(owner, each[:, k], n) for k in range(each.shape[1])], axis=1)
                # Vectors of different triples are nearly orthogonal, which gives the length.
                pairs, times = np.unique(owner * len(distinct) + at, return_counts=True)
                which = pairs // max(len(distinct), 1)
                length = np.sqrt(DIMENSIONS * np.bincount(which, times.astype(float) ** 2, n))
                for has, row in zip(length > 0, sums / np.maximum(length, 1)[:, None], strict=True):
                    best = int(row.argmax()) if has and len(row) else -1
                    languages.append(profiles.languages[best] if best >= 0 else UNKNOWN)
                    scores.append(min(max(float(row[best]), 0.0), 1.0) if best >= 0 else 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(languages, pa.string()),
                                              pa.array(scores, pa.float64())], ["doc_id", "lang", "score"])

    return judged


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``doc_id``, ``lang`` and ``score`` (the cosine, from 0 to 1) of every row,
    from its whole ``text`` alone; ``und`` and 0 where that is null or has no
    letter, or nothing was learnt."""
    return documents(docs).mapInArrow(_judge(profiles), "doc_id long, lang string, score double")
