"""Search of texts for short licence notices, with a bounded number of edits.

A notice with at most k edits keeps one of its k + 1 parts whole, so exact hits
of the parts locate all candidates; the ``regex`` library then looks for the
notice around each with at most k errors and tells where it stands.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tallyspark.llm._tables import documents
from tallyspark.llm._text import texts

#: Lower-cases A-Z and turns all other ASCII but digits and letters into spaces.
WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


class Notice(NamedTuple):
    """A phrase of lower-case words, the licence it names and the edits it may have.
    ``fixed`` is a word that alone tells the licence from others: of the edits, at most
    ``slips`` may touch it."""

    label: str
    phrase: str
    edits: int
    basic: bool = False
    fixed: str = ""
    slips: int = 0


#: Basic phrases count where they stand word for word.
NOTICES = (
    Notice("gpl", "gnu general public license", 3, True, "gnu"),
    Notice("apache", "apache license", 1, True, "apache", 1),
    Notice("cc-by", "cc by", 0, True),
    Notice("mit", "mit license", 0, True),
    Notice("mit", "released under the mit license", 3, fixed="mit"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 7),
    Notice("apache", "licensed under the apache license", 3, fixed="apache", slips=1),
    Notice("lgpl", "gnu lesser general public license", 3, fixed="lesser"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", 7),
    Notice("mpl", "mozilla public license", 2, fixed="mozilla"),
    Notice("cc-by", "creative commons attribution", 2, fixed="commons"),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("all-rights-reserved", "all rights reserved", 1, fixed="rights"),
)


def seeds(phrase: bytes, edits: int) -> list[tuple[int, bytes]]:
    """The phrase in ``edits`` + 1 parts, each with its place."""
    cuts = [len(phrase) * k // (edits + 1) for k in range(edits + 2)]
    return [(a, phrase[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _finder(notice: Notice) -> Callable[[bytes], list[tuple[int, int, int]]]:
    """Places of a notice in text of single-spaced words: start, end and edits."""
    phrase = f" {notice.phrase} ".encode()
    parts = seeds(phrase, notice.edits)
    fixed = f" {notice.fixed} ".encode()
    telling = b" (?:%s){e<=%d} " % (regex.escape(notice.fixed.encode()), notice.slips) if notice.slips else regex.escape(fixed)
    near = regex.compile(b"(?b)" + telling.join(
        b"(?:%s){e<=%d}" % (regex.escape(part), notice.edits) for part in (phrase.split(fixed) if notice.fixed else [phrase])))

    def find(text: bytes) -> list[tuple[int, int, int]]:
        starts = set()
        for place, part in parts:
            at = text.find(part)
            while at >= 0:
                starts.add(at - place)
                at = text.find(part, at + 1)
        found = [(s, s + len(phrase), 0) for s in sorted(starts) if s >= 0 and text.startswith(phrase, s)]
        exact = {s for s, _, _ in found}
        end = -1
        for start in sorted(starts - exact) if notice.edits else ():
            low = max(start - notice.edits, 0)
            # What an exact or an earlier place covers is not looked at again.
            if start < end or any(s in exact for s in range(low, start + notice.edits + 1)):
                continue
            hit = near.search(text, low, start + len(phrase) + notice.edits)
            if hit and sum(hit.fuzzy_counts) <= notice.edits:
                found.append((hit.start(), hit.end(), sum(hit.fuzzy_counts)))
                end = hit.end()
        return sorted(found)

    return find


def _scanner(notices: tuple[Notice, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [(notice, _finder(notice)) for notice in notices]
        for batch in batches:
            counts, found = [], []
            for raw in texts(batch.column("text")):
                words = bytes(raw).translate(WORDS).split()
                text = b" " + b" ".join(words) + b" "
                hits = sorted((start, end, edits, notice) for notice, find in finders for start, end, edits in find(text))
                rows, word, at = [], 0, 0
                for start, end, edits, notice in hits:
                    word += text.count(b" ", at, start)
                    at = start
                    rows.append({"label": notice.label, "word": word, "words": text.count(b" ", start + 1, end - 1) + 1,
                                 "edits": edits, "basic": notice.basic and not edits,
                                 "score": 1 - edits / len(notice.phrase)})
                counts.append(len(words))
                found.append(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(found, FOUND)],
                ["doc_id", "n_words", "notices"])

    return scanned


FOUND = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("words", pa.int64()), ("edits", pa.int64()),
                            ("basic", pa.bool_()), ("score", pa.float64())]))


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Licence notices in every whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are
    runs of ASCII letters, digits and all other characters beyond ASCII. Returns
    one row per input row: ``doc_id``, ``n_words`` and ``notices``, an array in
    text order of ``label``, first ``word`` (from 0), number of ``words``,
    ``edits``, ``basic`` (a basic phrase, word for word) and ``score`` (the
    unedited share). A null or empty text has no words and an empty array.
    """
    return documents(docs).mapInArrow(
        _scanner(notices), "doc_id long, n_words long, notices array<struct<label: string, word: long, words: long, "
                           "edits: long, basic: boolean, score: double>>")
