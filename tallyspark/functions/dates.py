"""Date parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _guard(raw: Column, parsed: Column, what: str) -> Column:
    """Fail the job on a value that is present but does not parse, whatever
    the session's ANSI setting; nulls stay null."""
    return F.when(raw.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"unparseable {what}: "), raw))
                  ).otherwise(parsed)


def parse_date(col: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse a date string strictly; an unparseable value raises."""
    raw = F.col(col) if isinstance(col, str) else col
    parsed = F.try_to_timestamp(raw, F.lit(fmt)).cast("date")
    return _guard(raw, parsed, "date").cast("date")


def parse_timestamp_ntz(col: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse a zone-less timestamp string strictly; an unparseable value raises."""
    raw = F.col(col) if isinstance(col, str) else col
    parsed = F.to_timestamp_ntz(F.when(F.try_to_timestamp(raw, F.lit(fmt)).isNotNull(), raw),
                                F.lit(fmt))
    return _guard(raw, parsed, "timestamp").cast("timestamp_ntz")


def date_parts(date: Column | str) -> dict[str, Column]:
    """Year, month, quarter, full English day name and weekend flag."""
    d = F.col(date) if isinstance(date, str) else date
    return {
        "year": F.year(d),
        "month": F.month(d),
        "quarter": F.quarter(d),
        "day_name": F.date_format(d, "EEEE"),
        # dayofweek: 1 = Sunday ... 7 = Saturday
        "is_weekend": F.dayofweek(d).isin(1, 7),
    }
