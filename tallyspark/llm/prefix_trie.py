"""Prefix trie of conversations: what their first turns have in common.

A prefix is known by a digest, the exclusive or of its turns' hashes, so that
digests of long conversations are made block by block. Totals over subtrees are
taken in shards of whole blocks: a minimal perfect hash gives every distinct prefix
of a shard a slot in flat arrays, counts are scattered there and summed through the
slots of the parents, deepest first. Since every value belongs to one conversation,
the shards' results add up, and a first turn that many conversations share needs no
shard of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyspark.llm._tables import few, stored
from tallyspark.llm._text import mix

#: Turns of a conversation that are handled together.
BLOCK = 1024

#: Turns in a shard, at least; it ends with a whole block.
SHARD = 400_000

#: Conversation ids written out in one piece.
IDS = 4096

#: A prefix with more continuations is matched to them without a shuffle.
MANY_CHILDREN = 1000

NODE = ["key1", "key2"]


class SlotTable:
    """A minimal perfect hash: slots 0 to n - 1 for n distinct keys. A key that
    shares its place with another one moves on to the next, smaller level."""

    def __init__(self, keys: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        used = 0
        while len(keys):
            at = self._places(keys, len(self.levels), 2 * len(keys))
            alone = np.bincount(at, minlength=2 * len(keys)) == 1
            self.levels.append((alone, used + np.cumsum(alone) - 1))
            used += int(alone.sum())
            keys = keys[~alone[at]]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + mix(np.array([level + 1], np.uint64))) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; a key that is not in the table gets any slot or -1."""
        out = np.full(len(keys), -1)
        left = np.arange(len(keys))
        for level, (alone, slot) in enumerate(self.levels):
            at = self._places(keys[left], level, len(alone))
            found = alone[at]
            out[left[found]] = slot[at[found]]
            left = left[~found]
        return out


def _slots(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, SlotTable, np.uint64]:
    """A slot for each two-part digest, checked on both parts: should two
    digests fall on one key, the parts are joined to keys in another way."""
    salt = np.uint64(1)
    while True:
        keys = low + high * salt
        table = SlotTable(np.unique(keys))
        slots = table.slots(keys)
        owner = np.empty(slots.max() + 1, np.int64)
        owner[slots] = np.arange(len(slots))
        if (low[owner[slots]] == low).all() and (high[owner[slots]] == high).all():
            return slots, table, salt
        salt += np.uint64(2)


def subtree_sums(depth: np.ndarray, keys: np.ndarray, parents: np.ndarray, values: np.ndarray,
                 block: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """Sums of ``values`` (a column each) over all rows of a prefix and of its
    continuations. ``keys`` and ``parents`` have two columns; a first turn, and the
    first one of a block, has no parent here. Returns digests and sums."""
    slots, table, salt = _slots(keys[:, 0], keys[:, 1])
    n = int(slots.max()) + 1
    row = np.empty(n, np.int64)
    row[slots] = np.arange(len(slots))
    sums = np.stack([np.bincount(slots, column, n) for column in values.T], axis=1).astype(np.int64)
    level, inner = depth[row], (depth[row] - 1) % block != 0
    parent = np.full(n, -1)
    parent[inner] = table.slots(parents[row[inner], 0] + parents[row[inner], 1] * salt)
    order = np.argsort(-level, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(level[order])) + 1):
        same = same[parent[same] >= 0]
        np.add.at(sums, parent[same], sums[same])
    return keys[row], sums


def _shard_sums(block: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums of shards; rows come in order of their conversation and block."""
    def summed(rows: np.ndarray) -> pa.RecordBatch:
        digests = rows[:, 3:7].view(np.uint64)
        keys, sums = subtree_sums(rows[:, 2], digests[:, :2], digests[:, :2] ^ digests[:, 2:], rows[:, 7:], block)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (*keys.view(np.int64).T, *sums.T)],
                                          [*NODE, "n_leaves", "saved_tokens"])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(np.stack([column.to_numpy() for column in batch.columns], axis=1))
            if sum(map(len, held)) >= SHARD:
                rows = np.concatenate(held)
                last = np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1))
                if len(last):
                    yield summed(rows[: last[-1] + 1])
                    rows = rows[last[-1] + 1 :]
                held = [rows]
        if sum(map(len, held)):
            yield summed(np.concatenate(held))

    return shards


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the pieces of each prefix, which follow one another."""
    last, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for *key, ids in zip(*(batch.column(k).to_pylist() for k in (*NODE, "ids")), strict=True):
            if key == last:
                digest.update(b",")
            else:
                if last:
                    done.append((*last, digest.hexdigest()))
                last, digest = key, hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done, strict=True)], [*NODE, "ends_sha256"])
    if last:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*last, digest.hexdigest())], [*NODE, "ends_sha256"])


def _prefixes(turns: DataFrame, block: int) -> DataFrame:
    """A row per turn: ``conv_id``, ``depth``, the digest of the turns up to it,
    the turn's own hashes ``own1`` and ``own2``, its ``words`` and whether it is the ``last``.

    Places and digests are made in blocks of turns, and what the blocks before
    bring is added, so that one long conversation is spread over tasks."""
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    rows = stored(turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.xxhash64(*text).alias("hash1"), F.xxhash64(F.lit(1), *text).alias("hash2"),
        F.regexp_count(text[1], F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
        F.coalesce(F.floor(F.col("turn").cast("long") / block), F.lit(-(2**62))).alias("part")))
    unit = ["conv_id", "part"]
    parts = Window.partitionBy("conv_id").orderBy("part")
    before = parts.rowsBetween(Window.unboundedPreceding, -1)

    def long_ones(totals: DataFrame) -> DataFrame:
        return few(stored(totals.withColumn("parts", F.count("*").over(Window.partitionBy("conv_id"))).where("parts > 1")))

    sizes = long_ones(rows.groupBy(*unit).agg(F.count("*").alias("n"))).select(
        *unit, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"), F.lead("n").over(parts).isNotNull().alias("more"))
    order = Window.partitionBy(*unit).orderBy(F.asc_nulls_first("turn"), "hash1", "hash2")
    placed = (rows.withColumns({"at": F.row_number().over(order), "next": F.lead("words").over(order)})
              .join(few(stored(sizes)), unit, "left")
              .withColumn("depth", F.coalesce("earlier", F.lit(0)) + F.col("at"))
              .select(*unit, "depth", "words",
                      (F.col("next").isNull() & ~F.coalesce("more", F.lit(False))).alias("last"),
                      F.xxhash64("depth", "hash1", "hash2").alias("own1"),
                      F.xxhash64("hash2", "hash1", "depth").alias("own2")))
    inside = Window.partitionBy(*unit).orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    digests = stored(placed.withColumns({"key1": F.bit_xor("own1").over(inside), "key2": F.bit_xor("own2").over(inside)}))
    ends = long_ones(digests.groupBy(*unit).agg(F.bit_xor("own1").alias("all1"), F.bit_xor("own2").alias("all2")))
    brought = ends.select(*unit, F.bit_xor("all1").over(before).alias("old1"), F.bit_xor("all2").over(before).alias("old2"))
    return digests.join(few(stored(brought)), unit, "left").select(
        "conv_id", "depth", *(F.col(f"key{k}").bitwiseXOR(F.coalesce(f"old{k}", F.lit(0))).alias(f"key{k}") for k in (1, 2)),
        "own1", "own2", "words", "last")


def _subtrees(steps: DataFrame, nodes: DataFrame, block: int) -> DataFrame:
    """Childless prefixes and saved words below every prefix, itself included."""
    part = F.floor((F.col("depth") - 1) / block).alias("block")
    columns = ["conv_id", "block", "depth", *NODE, "own1", "own2", "leaf", "saved"]
    # The values of a prefix lie with its smallest member.
    values = nodes.select("conv_id", part, "depth", *NODE, "own1", "own2",
                          F.col("leaf").cast("long").alias("leaf"), "saved")
    paths = steps.select("conv_id", part, "depth", *NODE, "own1", "own2",
                         F.lit(0).cast("long").alias("leaf"), F.lit(0).cast("long").alias("saved"))
    # What the later blocks of a long conversation hold is handed to the last turn of each block.
    later = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = values.groupBy("conv_id", "block").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    long = steps.where(~F.col("last") & (F.col("depth") % block == 0)).select(
        "conv_id", part, "depth", *NODE, "own1", "own2")
    every = long.select("conv_id").distinct().join(blocks, "conv_id")
    ends = long.select("conv_id", "block").withColumns({"leaf": F.lit(0).cast("long"), "saved": F.lit(0).cast("long")})
    handed = (every.select(*ends.columns).union(ends).groupBy("conv_id", "block").agg(F.sum("leaf").alias("l"), F.sum("saved").alias("s"))
              .select("conv_id", "block", F.sum("l").over(later).alias("leaf"), F.sum("s").over(later).alias("saved")))
    carried = long.join(handed, ["conv_id", "block"]).where("leaf is not null").select(*columns)
    rows = paths.union(values.select(*columns)).union(carried)
    return (rows.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block")
            .mapInArrow(_shard_sums(block), "key1 long, key2 long, n_leaves long, saved_tokens long"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """A row for every distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns follow one
    another by ``turn``, null first, and equal numbers in an arbitrary fixed order.
    ``conversations`` may name further ``conv_id`` without turns. Returns ``conv_id``
    (the smallest that begins so), ``depth`` in turns, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (prefixes below that nothing continues, or itself),
    ``saved_tokens`` (words of the prefix and those below that need not be read again,
    ``n_convs`` - 1 times the last turn's each) and ``ends_sha256`` of the ids of the
    conversations that end there, in order and joined by commas.

    Null roles and texts are empty, repeated rows are turns of their own, rows
    without ``conv_id`` are left out, other columns are ignored, and without
    conversations the result is empty.
    """
    steps = stored(_prefixes(turns, block))
    ends = steps.where("last").select("conv_id", *NODE)
    if conversations is not None:
        idle = (conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null")
                .distinct().join(ends, "conv_id", "left_anti"))
        ends = stored(ends.union(idle.select("conv_id", F.lit(0).cast("long"), F.lit(0).cast("long"))))
    nodes = stored(steps.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("depth").alias("depth"),
        F.first("own1").alias("own1"), F.first("own2").alias("own2"), F.first("words").alias("words"),
        F.every("last").alias("leaf")).withColumn("saved", (F.col("n_convs") - 1) * F.col("words")))

    zero = F.lit(0).cast("long")
    up = [F.col(f"key{k}").bitwiseXOR(F.col(f"own{k}")).alias(f"up{k}") for k in (1, 2)]
    children = nodes.select(*up).groupBy("up1", "up2").agg(F.count("*").alias("n_children"))
    below = _subtrees(steps, nodes, block).groupBy(*NODE).agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    top = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        zero.alias("key1"), zero.alias("key2"), "conv_id", "n_convs", zero.alias("depth"),
        *(F.lit(None).cast("long").alias(x) for x in ("up1", "up2")))
    whole = nodes.agg(F.greatest(F.count_if("leaf"), F.lit(1)).alias("n_leaves"),
                      F.coalesce(F.sum("saved"), zero).alias("saved_tokens")).select(zero.alias("key1"), zero.alias("key2"), "*")
    full = stored(nodes.select(*NODE, "conv_id", "n_convs", "depth", *up).union(top)
                  .join(below.union(whole), NODE)
                  .join(children.withColumnsRenamed({"up1": "key1", "up2": "key2"}), NODE, "left")
                  .withColumn("n_children", F.coalesce("n_children", zero)))

    pieces = ends.groupBy(*NODE, F.floor(F.col("conv_id") / IDS).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    digests = (pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece")
               .mapInArrow(_digests, "key1 long, key2 long, ends_sha256 string"))
    return _with_parents(full).join(digests, NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the ``conv_id`` of their parents. Parents of very many nodes
    are broadcast, and their children keep out of the shuffle by parent."""
    def parents(which: Column, name: str) -> DataFrame:
        return nodes.where(which).select(F.col("key1").alias("up1"), F.col("key2").alias("up2"), F.col("conv_id").alias(name))

    many = F.col("n_children") > MANY_CHILDREN
    marked = nodes.join(few(stored(parents(many, "known"))), ["up1", "up2"], "left")
    key = [F.when(F.col("known").isNull(), F.col(f"up{k}")).otherwise(F.col(f"key{k}")).alias(f"up{k}") for k in (1, 2)]
    rest = marked.select(*NODE, *(c for c in nodes.columns if c[:2] != "up" and c not in NODE), "known", *key)
    return rest.join(parents(~many & (F.col("n_children") > 0), "found"), ["up1", "up2"], "left").withColumn(
        "parent_conv_id", F.coalesce("known", "found"))
