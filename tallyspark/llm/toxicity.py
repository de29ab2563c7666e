"""A toxicity classifier learnt from confirmed toxic texts and unlabelled ones.

Non-negative positive-unlabelled learning: unlabelled texts are a mixture that
holds toxic ones at a known rate, so the risk on clean texts is the risk on the
mixture less the toxic part, and never below zero. Features are words and their
first letters, which also catch compounds and inflected forms.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm._tables import KEY, documents, few, row_key, stored
from tallyspark.llm._text import BLOCK, hashes, mix, texts, word_bounds

THRESHOLD = 0.7

#: The model is fitted on at most so many toxic and so many other labelled rows.
MOST_TOXIC = 4_000
MOST_OTHERS = 20_000

#: The surest features enter the model.
MOST_FEATURES = 512

#: Lengths of word beginnings in bytes, besides the whole word.
BEGINNINGS = (4, 5, 6)
WHOLE = 64

#: Standard errors by which a feature's rate in toxic texts must exceed its rate in clean ones.
CERTAINTY = 4.0

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
LETTERS = np.zeros(256, bool)
LETTERS[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


class Model(NamedTuple):
    """Features with their weights, and the score's constant part."""

    features: np.ndarray
    weights: np.ndarray
    constant: float


def features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For a few texts at a time: how many, the text of each feature, and the features."""
    held: list[bytes] = []
    size = 0
    for text in texts(column):
        if held and size + len(text) > BLOCK:
            yield len(held), *_found(held)
            held, size = [], 0
        held.append(bytes(text))
        size += len(text) + 1
    if held:
        yield len(held), *_found(held)


def _found(held: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = b"\n".join(held).translate(LOWER)
    starts, ends = word_bounds(data, LETTERS)
    begins = np.cumsum([len(x) + 1 for x in held])
    owner = np.searchsorted(begins, starts, "right")
    kinds = [mix(hashes(data, starts, np.minimum(ends, starts + n)) + np.uint64(n)) for n in BEGINNINGS]
    kinds.append(mix(hashes(data, starts, ends) + np.uint64(WHOLE)))
    # Scripts without spaces (Chinese, Japanese, Thai) tell by pairs of letters, of three bytes each.
    codes = np.frombuffer(data, np.uint8)
    letters = np.flatnonzero((codes == 0xE0) | ((codes >= 0xE3) & (codes <= 0xED)))
    pairs = letters[:-1][np.diff(letters) == 3]
    kinds.append(mix(hashes(data, pairs, pairs + 6) + np.uint64(WHOLE + 1)))
    return np.concatenate([np.tile(owner, len(kinds) - 1), np.searchsorted(begins, pairs, "right")]), np.concatenate(kinds)


def _text_sets(batch: pa.RecordBatch, wanted: np.ndarray | None) -> Iterator[np.ndarray]:
    """The distinct features of each text, all or those ``wanted``."""
    for n, owner, found in features(batch.column("text")):
        if wanted is not None:
            kept = np.isin(found, wanted)
            owner, found = owner[kept], found[kept]
        yield from (np.unique(found[owner == k]) for k in range(n))


def _counts(texts_: DataFrame, least: int, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Features of at least ``least`` texts, in order, and their numbers of texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, times = np.unique(np.concatenate([*_text_sets(batch, wanted), np.empty(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["feature", "texts"])

    rows = (texts_.select("text").mapInArrow(counted, "feature long, texts long").groupBy("feature")
            .agg(F.sum("texts").alias("texts")).where(F.col("texts") >= least).toArrow())
    found = rows.column("feature").to_numpy().view(np.uint64)
    order = np.argsort(found)
    return found[order], rows.column("texts").to_numpy()[order]


def _matrix(texts_: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """A row for each text and a column for each feature, 1 where it has it."""

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.isin(wanted, found).astype(np.uint8).tobytes() for found in _text_sets(batch, wanted)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["row"])

    rows = texts_.select("text").mapInArrow(marked, "row binary").toArrow().column("row").to_pylist()
    return np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), len(wanted)).astype(np.float32)


def fit(toxic: np.ndarray, others: np.ndarray, prior: float, steps: int = 600, rate: float = 0.1,
        decay: float = 5e-5) -> tuple[np.ndarray, float]:
    """Weights and constant that minimise the non-negative risk by gradient
    descent with logistic loss. Rows are texts, columns are features (0 or 1)."""
    positive, mixture = (np.column_stack([x, np.ones(len(x), np.float32)]) for x in (toxic, others))
    w = np.zeros(positive.shape[1], np.float32)
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        p_odds, u_odds = positive @ w, mixture @ w
        p, u = (1 / (1 + np.exp(-np.clip(x, -30, 30))) for x in (p_odds, u_odds))
        # Mean losses of calling toxic texts toxic, and the mixture's clean part clean.
        clean_risk = np.logaddexp(0, u_odds).mean() - prior * np.logaddexp(0, p_odds).mean()
        clean = (mixture.T @ u) / len(u) - prior * (positive.T @ p) / len(p)
        slope = prior * (positive.T @ (p - 1)) / len(p) + clean if clean_risk >= 0 else -clean
        slope[:-1] += decay * w[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> Model:
    """Learns from the ``text`` of ``docs`` whose ``doc_id`` has a row in
    ``labels`` (``doc_id``, ``toxic``).

    Rows with ``toxic`` 1 are the confirmed examples; all labelled rows together
    are the unlabelled mixture. ``prior`` is its toxic rate, by default the share
    of confirmed rows; give it where many toxic rows are not confirmed. Without
    any toxic row the model gives every text the same low score.
    """
    known = stored(labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.max(F.col("toxic").cast("int")), F.lit(0)).alias("toxic")))
    total, confirmed = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    nothing = Model(np.empty(0, np.uint64), np.empty(0), -4.0)
    if not confirmed:
        return nothing
    draw = F.xxhash64("doc_id")
    texts_ = documents(docs)
    toxic = texts_.join(F.broadcast(known.where("toxic = 1").orderBy(draw).limit(MOST_TOXIC)), "doc_id")
    others = texts_.join(F.broadcast(known.orderBy(draw).limit(MOST_OTHERS)), "doc_id")
    n_toxic, n_others = toxic.count(), others.count()
    if not n_toxic:
        return nothing
    found, times = _counts(toxic, max(3, n_toxic // 200))
    inside = np.zeros(len(found))
    there, often = _counts(others, 1, found)
    inside[np.searchsorted(found, there)] = often / n_others
    # A given prior holds as it is; the share of confirmed rows is no more than a guess.
    prior = min(max(prior, 0.001), 0.999) if prior else min(max(confirmed / total, 0.001), 0.5)
    rate = times / n_toxic
    clean = np.clip((inside - prior * rate) / (1 - prior), 0, 1)
    both = np.clip(inside, 1e-6, 0.5)
    sure = (rate - clean) / np.sqrt(both * (1 - both) * (1 / n_toxic + 1 / n_others))
    # Features that clean texts have nearly as often say little about a text.
    good = np.flatnonzero((sure > CERTAINTY) & (rate > 4 * clean))
    found = found[np.sort(good[np.argsort(-sure[good], kind="stable")[:MOST_FEATURES]])]
    weights, constant = fit(_matrix(toxic, found), _matrix(others, found), prior)
    return Model(found, weights, constant)


def _scorer(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Most features are ruled out by 20 of their bits.
        maybe = np.zeros(1 << 20, bool)
        maybe[(model.features >> np.uint64(44)).astype(np.int64)] = True
        for batch in batches:
            out = []
            for n, owner, found in features(batch.column("text")):
                near = np.flatnonzero(maybe[(found >> np.uint64(44)).astype(np.int64)])
                near = near[np.isin(found[near], model.features)]
                column = np.searchsorted(model.features, found[near])
                pairs = np.unique(owner[near] * len(model.features) + column)
                row, column = np.divmod(pairs, max(len(model.features), 1))
                out.append(model.constant + np.bincount(row, model.weights[column], n))
            score = 1 / (1 + np.exp(-np.clip(np.concatenate(out), -30, 30))) if out else np.empty(0)
            kept = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in kept), pa.array(score)], [*kept, "score"])

    return scored


def toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` of every row: the chance, from 0 to 1, that its
    whole text is toxic. Only ``text`` counts; a null or empty text gets the
    score of a text without features."""
    return documents(docs).select("doc_id", "text").mapInArrow(_scorer(model), "doc_id long, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame, labelled: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with all its columns, without texts that score ``threshold`` or
    more; the model learns from ``labels`` and the texts in ``labelled``."""
    model = train(labelled, labels)
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).select(
        "row", "text", *row_key("doc_id", "text"))
    rejected = stored(keyed.select(*KEY, "text").mapInArrow(_scorer(model), "key1 long, key2 long, score double")
                      .where(F.col("score") >= threshold).select(*KEY).distinct())
    return keyed.join(few(rejected), KEY, "left_anti").select("row.*")
