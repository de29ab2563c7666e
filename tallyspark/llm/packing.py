"""Packing of tokenised documents into training sequences of one length.

Documents are cut into full sequences and a rest. In blocks of rests, every way
to fill a sequence with two or three of the lengths at hand is listed, and
non-negative least squares finds how often to use each so that the lengths are
used up. Rounded counts are filled first; a greedy pass packs what is left. Each
task packs its own documents, so nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallyspark.llm._tables import documents

LENGTH = 1024
END = 0

#: Rests that are packed together in a task.
BLOCK = 16_384

#: Characters tokenised at once; a longer text is cut before a space.
SLICE = 1 << 20

#: How the byte-pair vocabulary splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")


@cache
def encoding(ranks: str) -> tiktoken.Encoding:
    """The byte-pair encoding of a file of ranks (base64 token and id a line)."""
    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def token_ids(text: str, ranks: str) -> np.ndarray:
    """Ids of a whole text; names of special tokens in it are ordinary text."""
    encode, parts, at = encoding(ranks).encode_ordinary, [], 0
    while len(text) - at > SLICE:
        cut = _BEFORE_SPACE.search(text, at + SLICE)
        to = cut.start() if cut else len(text)
        parts.append(np.array(encode(text[at:to]), np.uint32))
        at = to
    parts.append(np.array(encode(text[at:]), np.uint32))
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def fillings(lengths: np.ndarray, size: int) -> np.ndarray:
    """Every two or three of ``lengths`` (repeats allowed) that sum to ``size``:
    one row each, ascending, with a leading 0 for two."""
    there = np.zeros(size + 1, bool)
    there[lengths] = there[0] = True
    low = np.flatnonzero(there)
    a, b = low[:, None], low[None, :]
    rest = size - a - b
    a, b = np.nonzero((b >= a) & (rest >= b) & (b > 0) & there[np.maximum(rest, 0)])
    return np.column_stack([low[a], low[b], size - low[a] - low[b]])


def repeats(ways: np.ndarray, counts: np.ndarray, steps: int = 60) -> np.ndarray:
    """How often to use each way so that the lengths used come near ``counts``:
    non-negative least squares by multiplicative steps, which keep every count
    at zero or above."""
    weight = (ways > 0).astype(float)
    wanted = (counts[ways] * weight).sum(axis=1)
    times = wanted / max(wanted.sum(), 1) * counts[1:].sum() / 3
    for _ in range(steps):
        used = np.bincount(ways.ravel(), (times[:, None] * weight).ravel(), len(counts))
        times *= wanted / np.maximum((used[ways] * weight).sum(axis=1), 1e-12)
    return times


def pack_lengths(lengths: np.ndarray, size: int) -> tuple[list[list[tuple[int, int, int]]], list[tuple[int, int, int]]]:
    """Full sequences of (item, start, length), and the pieces left over, which
    together don't fill one. An item is cut only where no whole one fits."""
    shelves: list[list[tuple[int, int]]] = [[] for _ in range(size)]
    for item in np.argsort(lengths, kind="stable").tolist()[::-1]:
        shelves[lengths[item]].append((item, 0))
    counts = np.bincount(lengths, minlength=size)
    out = []
    ways = fillings(np.unique(lengths), size)
    if len(ways):
        # Rounding the running sum keeps the total of many small counts.
        whole = np.diff(np.floor(np.cumsum(repeats(ways, counts)) + 0.5), prepend=0).astype(int)
        for k in np.flatnonzero(whole).tolist():
            way = [n for n in ways[k].tolist() if n]
            for _ in range(whole[k]):
                if any(counts[n] < way.count(n) for n in way):
                    break
                out.append([(*shelves[n].pop(), n) for n in way])
                for n in way:
                    counts[n] -= 1
    left = int(counts @ np.arange(size))
    while left >= size:
        gap, row = size, []
        while gap:
            fits = np.flatnonzero(counts[: gap + 1])
            n = int(fits[-1]) if len(fits) else int(np.flatnonzero(counts)[0])
            item, start = shelves[n].pop()
            counts[n] -= 1
            if n > gap:
                shelves[n - gap].append((item, start + gap))
                counts[n - gap] += 1
                n = gap
            row.append((item, start, n))
            gap -= n
        out.append(row)
        left -= size
    return out, [(item, start, n) for n in range(size - 1, 0, -1) for item, start in shelves[n]]


SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
          "`offset` long")


def _packer(ranks: str, size: int, end: int, block: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        # Rests wait as (doc_id, start, ids, tokens of the document).
        rests: list[tuple[int | None, int, np.ndarray, int]] = []

        def place(pieces: list[tuple[int, int, int]]) -> None:
            nonlocal sequence
            at = 0
            for item, start, n in pieces:
                doc, first, ids, total = rests[item]
                rows.append((doc, first + start, n, ids[start : start + n].tobytes(), total, sequence, at))
                at += n
            sequence += 1

        def settle(last: bool) -> None:
            nonlocal rests
            full, left = pack_lengths(np.array([len(r[2]) for r in rests], np.int64), size)
            for pieces in full:
                place(pieces)
            if last and left:
                place(left)
            rests = [] if last else [(rests[i][0], rests[i][1] + s, rests[i][2][s : s + n], rests[i][3]) for i, s, n in left]

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if k == 3 else pa.int64()) for k, c in enumerate(columns)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for doc, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                doc = doc.as_py()
                ids = np.append(token_ids(text.as_py(), ranks), np.uint32(end))
                whole = len(ids) // size * size
                for start in range(0, whole, size):
                    rows.append((doc, start, size, ids[start : start + size].tobytes(), len(ids), sequence, 0))
                    sequence += 1
                if whole < len(ids):
                    rests.append((doc, whole, ids[whole:].copy(), len(ids)))
                if len(rests) >= block:
                    settle(last=False)
                if len(rows) >= 4096:
                    yield flush()
        if rests:
            settle(last=True)
        if rows:
            yield flush()

    return packed


def pack(docs: DataFrame, ranks: str | None = None, size: int = LENGTH, end: int = END, block: int = BLOCK) -> DataFrame:
    """Every document's tokens, in pieces placed in sequences of ``size``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``ranks`` is
    a vocabulary file, by default the 50k byte-pair one in ``$TOKENIZER_DIR``;
    all executors need it. A document is its ids and the ``end`` id, so that an
    empty or null text has one token. Returns one row per piece: ``doc_id``,
    ``start`` in its document, ``length``, its ``ids`` (little-endian 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` there. Only the last sequence
    of a task is left unfilled. Repeated rows are packed each.
    """
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return documents(docs).mapInArrow(_packer(path, size, end, block), SCHEMA)
