"""Surrogate keys computed from natural keys, without lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_key(col: Column | str) -> Column:
    """Lower-case hex MD5 of the value's UTF-8 bytes; null for null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.md5(c.cast("string"))


def line_key(entry_id: Column | str = "entry_id",
             line_number: Column | str = "line_number") -> Column:
    """MD5 of ``<entry_id>-<line_number>``; null when either part is null
    (``concat`` propagates nulls)."""
    e = F.col(entry_id) if isinstance(entry_id, str) else entry_id
    n = F.col(line_number) if isinstance(line_number, str) else line_number
    return F.md5(F.concat(e, F.lit("-"), n.cast("string")))
