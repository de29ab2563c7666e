"""Mixing of overlapping sources to target weights.

Documents are counted by the set of sources they belong to. A minimum-cost flow
on that small graph sends each set's words to the quotas of its sources, where
every further repetition of a text costs more. The documents that make up each
flow are then drawn by a seeded hash; a draw below a set's cut is taken once
more, so the decision needs no shuffle of the texts. Equal rows draw alike; where
a cut falls among them, they are counted off.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyspark.llm._tables import few, stored

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2


def targets(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, share: float = SHARE,
            most: float = MOST_COPIES) -> dict[str | None, float]:
    """Words wanted from each source: ``share`` of all words by weight, at most
    ``most`` times a source's size; what is above goes to the others by weight.
    Sources in code point order, null last, take the weights in turn."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    out: dict[str | None, float] = {}
    left, open_ = share * sum(sizes.values()), set(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit > most * sizes[s]}
        for s in full or open_:
            out[s] = float(most * sizes[s]) if full else weight[s] * unit
        left -= sum(out[s] for s in full)
        open_ -= full or open_
    return out


def mix_flow(capacity: dict[tuple, int], quotas: dict[str | None, float], most: int = MOST_COPIES) -> dict[tuple, int]:
    """Words to take of each set of sources, repetitions counted. A source whose
    documents are all its own needs no search; ``route`` settles the others."""
    shared = {source for members in capacity if len(members) > 1 for source in members}
    own = {members: min(round(quotas[members[0]]), words * most) for members, words in capacity.items()
           if len(members) == 1 and members[0] not in shared}
    others = {members: words for members, words in capacity.items() if members not in own}
    return own | (route(others, {source: quotas[source] for members in others for source in members}, most)
                  if others else {})


def route(capacity: dict[tuple, int], quotas: dict[str | None, float], most: int = MOST_COPIES) -> dict[tuple, int]:
    """Words to take of each set of sources, repetitions counted.

    Successive cheapest paths from the sets to the quotas. The k-th copy of a
    text costs 2k - 1 a word, so texts repeat only where a quota needs it.
    """
    graph: dict[object, list[list]] = defaultdict(list)

    def arc(a: object, b: object, room: int, cost: int) -> None:
        graph[a].append([b, room, cost, len(graph[b])])
        graph[b].append([a, 0, -cost, len(graph[a]) - 1])

    for members, words in capacity.items():
        for copy in range(1, most + 1):
            arc("start", ("set", members), words, 2 * copy - 1)
        for source in members:
            arc(("set", members), ("source", source), words * most, 0)
    for source, quota in quotas.items():
        arc(("source", source), "end", round(quota), 0)
    height: dict[object, int] = defaultdict(int)
    while True:
        far, back, queue, turn = {"start": 0}, {}, [(0, 0, "start")], 0
        while queue:
            d, _, at = heapq.heappop(queue)
            if d > far[at]:
                continue
            for k, (to, room, cost, _) in enumerate(graph[at]):
                new = d + cost + height[at] - height[to]
                if room > 0 and new < far.get(to, new + 1):
                    far[to], back[to], turn = new, (at, k), turn + 1
                    heapq.heappush(queue, (new, turn, to))
        if "end" not in far:
            break
        longest = max(far.values())
        for node in list(graph):
            height[node] += far.get(node, longest)
        path, at = [], "end"
        while at != "start":
            at, k = back[at]
            path.append(graph[at][k])
        amount = min(x[1] for x in path)
        for x in path:
            x[1] -= amount
            graph[x[0]][x[3]][1] += amount
    left: dict[tuple, int] = defaultdict(int)
    for (_, members), room, _, _ in graph["start"]:
        left[members] += room
    return {members: words * most - left[members] for members, words in capacity.items()}


class Mix(NamedTuple):
    """``sized``: doc_id, members, size and draw of every document. ``cuts``:
    members, whole copies of all their documents, the highest draw that brings one
    more, how many rows have that draw and how many of them get it. ``sizes`` and ``wanted``: words by source."""

    sized: DataFrame
    cuts: DataFrame
    sizes: dict[str | None, int]
    wanted: dict[str | None, float]


def plan_mix(docs: DataFrame, members: Column | None = None, weights: Sequence[float] = WEIGHTS,
             share: float = SHARE, most: int = MOST_COPIES, seed: int = 0) -> Mix:
    """Decides the mix from one pass over the texts.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``members`` is an array of
    all sources of a document, ``source`` alone by default. A word is what white
    space separates. A null source is a source of its own, a null text has size
    0, and an empty table gives empty tables. Only totals
    by source and by set of sources reach the driver.
    """
    sized = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), _members(members).alias("members"),
        F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"),
        _draw(seed).alias("draw")))
    capacity = {tuple(row.members): row.words for row in
                sized.groupBy("members").agg(F.sum("size").alias("words")).collect()}
    sizes: dict[str | None, int] = defaultdict(int)
    for each, words in capacity.items():
        for source in each:
            sizes[source] += words
    wanted = targets(sizes, weights, share, most)
    return Mix(sized, stored(_cuts(sized, capacity, mix_flow(capacity, wanted, most))), dict(sizes), wanted)


def _members(members: Column | None) -> Column:
    return F.array_sort(F.array_distinct(F.array(F.col("source").cast("string")) if members is None else members))


def _draw(seed: int) -> Column:
    """A number from 0 to 2^63 - 1 for each row."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), F.col("text").cast("string")), 1)


def _cuts(sized: DataFrame, capacity: dict[tuple, int], taken: dict[tuple, int]) -> DataFrame:
    """Where the draws of each set of sources stop: first among bins of draws,
    then among the documents of the one bin where the words run out."""
    rows = [(list(m), taken[m] // words if words else 0, taken[m] % words if words else 0)
            for m, words in capacity.items()]
    asked = few(sized.sparkSession.createDataFrame(rows, "members array<string>, whole int, rest long"))
    bin_ = F.shiftright("draw", 53)
    bins = sized.groupBy("members", bin_.alias("bin")).agg(F.sum("size").alias("words"))
    order = Window.partitionBy("members").orderBy("bin")
    last = stored(
        bins.withColumn("above", F.sum("words").over(order)).withColumn("before", F.col("above") - F.col("words"))
        .join(asked, "members").where("before <= rest and rest < above")
        .groupBy("members").agg(F.min(F.struct("bin", "before", "rest", "whole")).alias("at"))
        .select("members", "at.*"))
    equal = (sized.withColumn("bin", bin_).join(few(last), ["members", "bin"])
             .groupBy("members", "draw", "before", "rest").agg(F.count("*").alias("rows"), F.max("size").alias("size")))
    words = F.col("rows") * F.col("size")
    order = Window.partitionBy("members").orderBy("draw")
    room = F.col("rest") - F.col("before") - F.sum(words).over(order) + words
    # A document that crosses the line is in if that brings the sum nearer to it.
    reached = equal.withColumn("more", F.when(F.col("size") == 0, F.when(room >= 0, F.col("rows")).otherwise(0)).otherwise(
        F.least("rows", F.floor(room / F.col("size") + 0.5)))).where("more > 0")
    highest = reached.groupBy("members").agg(F.max(F.struct("draw", "rows", "more")).alias("at"))
    some = F.col("rest") > 0
    return last.join(highest, "members", "left").select(
        "members", "whole", F.when(some, F.coalesce("at.draw", F.shiftleft("bin", 53) - 1)).otherwise(-1).alias("cut"),
        F.when(some, F.coalesce("at.rows", F.lit(0))).otherwise(0).alias("rows"),
        F.when(some, F.coalesce("at.more", F.lit(0))).otherwise(0).alias("more"))


def _copies(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """``rows`` with their ``copies``; sets of sources without words have no cut and get 0."""
    split = stored(cuts.where("more < rows"))
    drawn = rows.join(few(cuts), "members", "left").withColumn(
        "copies", F.coalesce(F.col("whole") + (F.col("draw") <= F.col("cut")).cast("int"), F.lit(0)))
    if split.isEmpty():
        return drawn
    at_cut = F.coalesce((F.col("draw") == F.col("cut")) & (F.col("more") < F.col("rows")), F.lit(False))
    return drawn.where(~at_cut).unionByName(_counted_off(drawn.where(at_cut)))


def _counted_off(equal: DataFrame) -> DataFrame:
    """Of rows that draw alike, ``more`` get the further copy. They are numbered
    within parts, after the rows of the parts before, so that no task gets all."""
    parts = stored(equal.withColumn("part", F.spark_partition_id()))
    before = Window.partitionBy("members").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy("members", "part").agg(F.count("*").alias("n")).select(
        "members", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("members", "part").orderBy("draw")) + F.col("start")
    return parts.join(starts, ["members", "part"]).withColumn(
        "copies", F.col("whole") + (place <= F.col("more")).cast("int")).drop("part", "start")


def mix(plan: Mix) -> DataFrame:
    """Per document its ``doc_id``, ``members``, ``size`` and the ``copies``
    that the mix takes."""
    return _copies(plan.sized, plan.cuts).select("doc_id", "members", "size", "copies")


def take_mix(docs: DataFrame, members: Column | None = None, weights: Sequence[float] = WEIGHTS,
             share: float = SHARE, most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """``docs`` with all its columns, each row as often as the mix takes it."""
    plan = plan_mix(docs, members, weights, share, most, seed)
    rows = docs.select(F.struct("*").alias("row"), _members(members).alias("members"), _draw(seed).alias("draw"))
    return _copies(rows, plan.cuts).select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")
