"""An index from ledger lines to the months that hold them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.schemas import LEDGER_KEY
from tallyspark.sources.snapshots import Snapshots

#: Entries whose ids differ only in so many last digits share a part of the index.
DIGITS = 6


class LineIndex:
    """For every line ever merged, the months it was dated in.

    Entries are numbered in order of time, so the lines of a load lie in few parts,
    and only those are read and written again. A month that a line has left stays
    listed, which costs a needless look there and loses nothing.
    """

    def __init__(self, spark: SparkSession, path: str, digits: int = DIGITS) -> None:
        self.tables = Snapshots(spark, path)
        self.digits = digits

    def _part(self) -> Column:
        group = F.substring("entry_id", F.lit(1), F.greatest(F.char_length("entry_id") - self.digits, F.lit(0)))
        return F.hash(group).bitwiseAND(2**31 - 1)

    def add(self, lines: DataFrame, stored: DataFrame | None = None) -> list[tuple[int, int]]:
        """Lists ``lines``, a stored set of Silver rows, and returns all months that
        hold or held one of them. A new index first takes the rows of ``stored``."""
        places = self.tables.places()
        if not places and stored is not None:
            lines = lines.select(*LEDGER_KEY, "year", "month").union(stored.select(*LEDGER_KEY, "year", "month"))
        fresh = lines.select(*LEDGER_KEY, "year", "month", self._part().alias("part"))
        parts = [row.part for row in fresh.select("part").distinct().collect()]
        if not parts:
            return []
        held = self.tables.read("lines", places, parts)
        listed = fresh if held is None else fresh.unionByName(held)
        self.tables.commit(self.tables.stage(places, "lines", listed.distinct(), parts, order=LEDGER_KEY))
        months = fresh.select("year", "month")
        if held is not None:
            asked = fresh.select(*(F.col(k).alias(f"asked_{k}") for k in LEDGER_KEY)).distinct()
            same = [held[k].eqNullSafe(asked[f"asked_{k}"]) for k in LEDGER_KEY]
            months = months.union(held.join(asked, same, "left_semi").select("year", "month"))
        # one row per month, a few hundred at most
        return [tuple(row) for row in months.distinct().collect()]
