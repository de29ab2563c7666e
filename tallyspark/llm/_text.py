"""Vectorised hashing of the words of a text, shared by the text operators.

A text is read as UTF-8 bytes. The hash of a word is a polynomial of its bytes
modulo 2^64, taken from one running sum over the text; the hash of a window of
words is the same polynomial over word hashes. All steps are numpy operations
over blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 16

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_SPACES = b" \t\n\x0b\x0c\r"

IN_WORD = np.ones(256, bool)
IN_WORD[list(_SPACES)] = False


def _powers(lane: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (_BASES[lane], pow(_BASES[lane], -1, 1 << 64)):
        steps = np.full(n + 1, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


_POWERS = (_powers(0, BLOCK), _powers(1, BLOCK))


def powers(n: int, lane: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the polynomial's base, and of its inverse."""
    return _POWERS[lane] if n <= BLOCK else _powers(lane, n)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit value over the whole result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_bounds(data: bytes | memoryview, inside: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; ``inside`` marks the bytes of words."""
    marks = np.zeros(len(data) + 2, np.int8)
    marks[1:-1] = inside[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(marks[1:] != marks[:-1])
    return edges[::2], edges[1::2]


def _blocks(starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of words whose bytes span at most BLOCK, or one longer word."""
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK, "right")))
        yield at, to
        at = to


def word_hashes(data: bytes | memoryview, lane: int = 0) -> np.ndarray:
    """A 64-bit hash of every word between white space; ``lane`` 0 and 1 are
    independent hashes."""
    return hashes(data, *word_bounds(data), lane)


def hashes(data: bytes | memoryview, starts: np.ndarray, ends: np.ndarray, lane: int = 0) -> np.ndarray:
    """Of the given stretches of bytes, which follow one another."""
    out = np.empty(len(starts), np.uint64)
    for a, b in _blocks(starts, ends):
        first, last = int(starts[a]), int(ends[b - 1])
        up, down = powers(last - first, lane)
        sums = np.zeros(last - first + 1, np.uint64)
        codes = np.frombuffer(data, np.uint8, last - first, first).astype(np.uint64)
        np.cumsum(codes * up[: last - first], out=sums[1:])
        s, e = starts[a:b] - first, ends[a:b] - first
        out[a:b] = (sums[e] - sums[s]) * down[s]
    return mix(out)


def window_hashes(words: np.ndarray, size: int, lane: int = 0) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words (none if fewer)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.empty(n, np.uint64)
    step = max(BLOCK - size, size)
    for a in range(0, n, step):
        part = words[a : a + step + size - 1]
        up, down = powers(len(part), lane)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[: len(part)], out=sums[1:])
        m = len(part) - size + 1
        out[a : a + m] = (sums[size:] - sums[:m]) * down[:m]
    return mix(out)


def texts(column: pa.Array) -> Iterator[memoryview]:
    """The UTF-8 bytes of each value of a string column, without copying them;
    null counts as empty."""
    large = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if large else np.int32)[column.offset : column.offset + len(column) + 1]
    whole = memoryview(data) if data is not None else memoryview(b"")
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    for ok, a, b in zip(valid, at[:-1].tolist(), at[1:].tolist(), strict=True):
        yield whole[a:b] if ok else whole[:0]


def hashed_texts(column: pa.Array, lanes: int = 1) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Word hashes of a string column, a few short texts or one long one at a
    time: where each text's words begin (and the last one's end), and the hashes
    of all their words in each lane."""
    held: list[memoryview] = []
    size = 0
    for text in texts(column):
        if held and size + len(text) > BLOCK:
            yield _hashed(held, lanes)
            held, size = [], 0
        held.append(text)
        size += len(text) + 1
    if held:
        yield _hashed(held, lanes)


def _hashed(held: list[memoryview], lanes: int) -> tuple[np.ndarray, list[np.ndarray]]:
    data = held[0] if len(held) == 1 else b"\n".join(held)
    starts, ends = word_bounds(data)
    begins = np.cumsum([0, *(len(x) + 1 for x in held)])
    return np.searchsorted(starts, begins), [hashes(data, starts, ends, k) for k in range(lanes)]


def lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list column from one array per row."""
    ends = np.cumsum([0, *map(len, values)], dtype=np.int64)
    flat = np.concatenate(values) if values else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, kind))
