"""Shards of nearly equal size whose documents are alike.

A k-d tree over the documents' metadata: a cell with several shards is cut at the
weighted median of the dimension along which it is widest, weights being bytes, until
each cell is one shard. Medians are found for all cells of a level at once, by
summing weights in ever narrower ranges. Equal texts are one point of the tree and
stay together.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyspark.llm._tables import KEY, join_common, stored

#: Part of a shard from which a group of equal texts is placed before the rest.
LARGE = 0.01

#: Ranges of one pass of the search for medians.
RANGES = 1 << 16

#: Rows that are numbered in one task, and rows of one text that need care in a join.
NUMBERED = 200_000
COMMON = 1000


class Cell(NamedTuple):
    """A cell of the tree: its shards, and its cut once that is known."""

    first: int
    count: int
    axis: int = 0
    low: int = 0
    high: int = 0
    below: int = 0
    goal: float = 0.0


def text_position(value: Column) -> Column:
    """A number that orders strings by their first six bytes; null is lowest."""
    head = F.rpad(F.hex(F.substring(value.cast("binary"), 1, 6)), 12, "0")
    return F.coalesce(F.conv(head, 16, 10).cast("double"), F.lit(-1.0))


def _table(cells: dict[int, Cell], docs: DataFrame) -> DataFrame:
    """One row for each cell; there are never more than shards."""
    rows = [(k, c.axis, c.low, c.high) for k, c in cells.items()]
    return F.broadcast(docs.sparkSession.createDataFrame(rows, "cell long, axis int, low long, high long"))


def _cuts(points: DataFrame, cells: dict[int, Cell], axes: list[str], exact: float) -> dict[int, int]:
    """The last place left of each cell's cut, by weight as near to its goal as
    ``exact`` or as a single point allows."""
    cuts: dict[int, int] = {}
    while cells:
        width = F.ceil((F.col("high") - F.col("low") + 1) / RANGES)
        place = F.element_at(F.array(*axes), F.col("axis") + 1)
        inside = points.join(_table(cells, points), "cell").withColumn("place", place).where("place between low and high")
        ranges = inside.groupBy("cell", F.floor((F.col("place") - F.col("low")) / width).alias("range")).agg(
            F.sum("weight").alias("weight"), F.min("place").alias("low"), F.max("place").alias("high"))
        upto = F.sum("weight").over(Window.partitionBy("cell").orderBy("range"))
        goals = F.create_map(*(F.lit(x) for k, c in cells.items() for x in (k, c.goal - c.below)))
        found = (ranges.withColumn("upto", upto).where(F.col("upto") >= F.element_at(goals, F.col("cell")))
                 .groupBy("cell").agg(F.min_by(F.struct("upto", "weight", "low", "high"), "range").alias("at")).collect())
        asked, cells = cells, {}
        for key, (upto_, weight, low, high) in found:
            cell = asked[key]
            below = cell.below + upto_ - weight
            if weight <= exact or low == high:
                cuts[key] = high if cell.below + upto_ - cell.goal <= cell.goal - below else low - 1
            else:
                cells[key] = cell._replace(low=low, high=high, below=below)
    return cuts


def _tree(points: DataFrame, axes: list[str], room: Sequence[float], exact: float) -> DataFrame:
    """The shard of every point; shard k takes weight in proportion to ``room[k]``."""
    points = points.withColumn("cell", F.lit(1).cast("long"))
    cells = {1: Cell(0, len(room))}
    shards: dict[int, int] = {}
    while cells:
        shards |= {k: c.first for k, c in cells.items() if c.count == 1}
        split = {k: c for k, c in cells.items() if c.count > 1}
        if not split:
            break
        sides = [F.struct(F.min(a).alias("low"), F.max(a).alias("high")) for a in axes]
        spans = points.join(_table(split, points).select("cell"), "cell").groupBy("cell").agg(
            F.sum("weight").alias("weight"), F.array(*sides).alias("sides")).collect()
        asked = {}
        for key, weight, sides_ in spans:
            cell = split[key]
            # Places carry a tie-breaking hash in their lower half.
            axis = max(range(len(axes)), key=lambda k: ((sides_[k].high >> 32) - (sides_[k].low >> 32), -k))
            left = sum(room[cell.first : cell.first + cell.count // 2])
            all_ = sum(room[cell.first : cell.first + cell.count])
            asked[key] = cell._replace(axis=axis, low=sides_[axis].low, high=sides_[axis].high,
                                       goal=weight * (left / all_ if all_ else 0.5))
        cuts = _cuts(points, asked, axes, exact)
        cut = _table({k: c._replace(high=cuts[k]) for k, c in asked.items()}, points).select("cell", "axis", "high")
        right = F.element_at(F.array(*axes), F.col("axis") + 1) > F.col("high")
        points = points.join(cut, "cell", "left").withColumn("cell", F.when(
            F.col("high").isNull(), F.col("cell")).otherwise(2 * F.col("cell") + right.cast("long"))).drop("axis", "high")
        cells = {}
        for key in asked:
            cell, half = split[key], split[key].count // 2
            cells[2 * key] = Cell(cell.first, half)
            cells[2 * key + 1] = Cell(cell.first + half, cell.count - half)
    named = points.sparkSession.createDataFrame(list(shards.items()), "cell long, shard int")
    return points.join(F.broadcast(named), "cell").select(*KEY, "part", "n", "shard")


def _sized(docs: DataFrame, metadata: Sequence[Column]) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = (F.octet_length(text) + 1).cast("long")
    axes = [size.cast("double"), *(F.coalesce(m.cast("double"), F.lit(-1.0)) for m in metadata)]
    return stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key1"), F.xxhash64(F.lit(1), text).alias("key2"),
        *(F.when(F.isnan(a), -1.0).otherwise(a).alias(f"axis{k}") for k, a in enumerate(axes))))


def shard(docs: DataFrame, target_bytes: float | None = None, shards: int = 8,
          metadata: Sequence[Column] | None = None) -> DataFrame:
    """Deals documents to shards of about ``target_bytes`` of text, or to ``shards`` of
    equal size if no target is given.

    ``docs`` has ``doc_id`` and ``text``; ``metadata`` are numeric columns by which
    documents of a shard shall be alike, besides their size (by default ``source`` and
    ``lang``, if there). Returns per row ``doc_id``, ``size`` (UTF-8 bytes and one more),
    ``text_crc32``, ``shard`` and ``slot``, its place there from 0 without gaps.

    Equal texts share a shard unless they are more than one holds. Groups of at least a
    hundredth of a shard are placed first, largest first (at most 100 a shard, so the
    driver places them), and the tree fills what they leave. A null text is empty, null
    metadata lie below all others, ids may be null or repeated, and an empty table gives
    an empty result. Meant for up to some thousand shards.
    """
    if metadata is None:
        metadata = [text_position(F.col(c)) for c in ("source", "lang") if c in docs.columns]
    axes = [f"axis{k}" for k in range(len(metadata) + 1)]
    rows = _sized(docs, metadata)
    count, total, *ends = rows.agg(F.count("*"), F.sum("size"), *(f(a) for a in axes for f in (F.min, F.max))).first()
    if target_bytes:
        shards = max(1, math.ceil((total or 0) / target_bytes))
    target = (total or 0) / shards

    groups = stored(rows.groupBy(*KEY).agg(
        F.sum("size").alias("weight"), F.count("*").alias("n"), *(F.min(a).alias(a) for a in axes)))
    # Equal texts that outgrow a shard are cut into parts by id; fewer than ``shards`` texts do.
    huge = groups.where((F.col("weight") > target) & (F.col("n") > 1)).select(
        *KEY, F.ceil(F.col("weight") / (LARGE * target)).alias("parts"))
    spread = F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())), F.col("parts"))
    rows = stored(rows.join(F.broadcast(huge), KEY, "left").withColumn("part", F.coalesce(spread, F.lit(0))))
    parted = rows.where("parts is not null").groupBy(*KEY, "part").agg(
        F.sum("size").alias("weight"), F.count("*").alias("n"), *(F.min(a).alias(a) for a in axes))
    whole = groups.join(F.broadcast(huge), KEY, "left_anti").withColumn("part", F.lit(0).cast("long"))
    places = []
    for axis, low, high in zip(axes, ends[::2], ends[1::2], strict=True):
        step = F.floor((F.col(axis) - F.lit(low)) / F.lit(max((high or 0) - (low or 0), 1e-9)) * 65535)
        tie = F.xxhash64(*KEY, "part").bitwiseAND(2**32 - 1)
        places.append((F.shiftleft(step.cast("long"), 32) + tie).alias(axis))
    points = stored(whole.unionByName(parted).select(*KEY, "part", "weight", "n", *places))

    large = points.where(F.col("weight") >= LARGE * target).orderBy(F.desc("weight"), *KEY, "part").select(
        *KEY, "part", "n", "weight").collect()
    loads = [(0, k) for k in range(shards)]
    placed = []
    for *key, n, weight in large:
        load, k = heapq.heappop(loads)
        heapq.heappush(loads, (load + weight, k))
        placed.append((*key, n, k))
    room = [max(0.0, target - load) for load, _ in sorted(loads, key=lambda x: x[1])]
    tree = _tree(points.where(F.col("weight") < LARGE * target), axes, room, LARGE / 100 * target)
    first = docs.sparkSession.createDataFrame(placed, "key1 long, key2 long, part long, n long, shard int")
    dealt = join_common(rows, stored(tree.union(first)), [*KEY, "part"], F.col("n") > COMMON)
    return _numbered(dealt.select("doc_id", "size", "text_crc32", *KEY, "shard"), count)


def _numbered(rows: DataFrame, count: int) -> DataFrame:
    """Adds each row's ``slot`` in its shard. Tasks number parts of a shard, after the
    rows of the parts before them."""
    rows = stored(rows.withColumn("part", F.pmod(F.xxhash64("doc_id", *KEY), F.lit(-(-count // NUMBERED) or 1))))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    order = Window.partitionBy("shard", "part").orderBy("doc_id", *KEY)
    return rows.withColumn("at", F.row_number().over(order)).join(starts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("at") - 1).alias("slot"))
