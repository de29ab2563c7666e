"""Exact search for the vectors with the largest inner products.

Fagin's threshold algorithm: in a block of vectors every dimension has its
values in order. A query reads all orders from their best ends, scores what it
meets in full and stops once the best product that the values next in line could
make is below its k-th result. Every vector goes to one block, whose orders are
sorted once; the queries stream past the blocks and their results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyspark.llm._tables import stored

#: Vectors in a block.
BLOCK = 8192

#: Places of every order that a query reads first; each further read doubles them.
FIRST_DEPTH = 32


def scaled(vector: Column) -> Column:
    """Whole numbers floor(256 x) of a vector, or null if it is null, empty or
    has a component that is null or not finite."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.when((F.size(vector) > 0) & sound, F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("double")))


def threshold_search(vectors: np.ndarray, ids: np.ndarray, orders: np.ndarray, query: np.ndarray, own: int,
                     k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and products of the ``k`` best rows but the one at place ``own``; equal
    products go to smaller ids. ``orders`` has each dimension's rows, ascending."""
    used = np.flatnonzero(query)
    up = query[used] < 0
    seen = np.zeros(len(ids), bool)
    rows, products = np.empty(0, np.int64), np.empty(0)
    depth, read = FIRST_DEPTH, 0
    while True:
        depth = min(depth, len(ids))
        part = np.concatenate([orders[read:depth, used[up]].ravel(),
                               orders[len(ids) - depth : len(ids) - read, used[~up]].ravel()])
        if not len(used):
            part, depth = np.arange(len(ids)), len(ids)
        fresh = np.zeros(len(ids), bool)
        fresh[part] = True
        fresh &= ~seen
        seen |= fresh
        new = np.flatnonzero(fresh)
        new = new[new != own]
        rows, products = np.concatenate([rows, new]), np.concatenate([products, vectors[new] @ query])
        best = np.lexsort((ids[rows], -products))[:k]
        rows, products = rows[best], products[best]
        if depth == len(ids):
            break
        last = np.where(up, orders[depth - 1, used], orders[len(ids) - depth, used])
        if len(rows) == k and vectors[last, used] @ query[used] < products[-1]:
            break
        read, depth = depth, 2 * depth
    return rows, products


def _searcher(k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Reads the vectors of a block, then the queries put to it, batch by batch."""

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = (part for frame in frames for part in frame.groupby(["length", "block", "asks"], sort=True))
        for _, block in groupby(parts, key=lambda part: part[0][:2]):
            held: list[pd.DataFrame] = []
            vectors = None
            for (_, _, asks), rows in block:
                if not asks:
                    held.append(rows)
                    continue
                if not held:
                    continue
                if vectors is None:
                    table = pd.concat(held)
                    vectors = np.stack(table["vector"].to_list())
                    ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
                    orders = np.argsort(vectors, axis=0, kind="stable")
                yield pd.concat([answer(vectors, ids, copies, orders, *row) for row in
                                 zip(rows["vec_id"], rows["row"], rows["copies"], rows["vector"], strict=True)])

    def answer(vectors: np.ndarray, ids: np.ndarray, copies: np.ndarray, orders: np.ndarray, query_id: int, row: int,
               asked: int, query: np.ndarray) -> pd.DataFrame:
        same = np.flatnonzero(ids == query_id)
        same = same[(vectors[same] == query).all(axis=1)]
        alone = int(same[0]) if len(same) and copies[same[0]] == 1 else -1
        found, products = threshold_search(vectors, ids, orders, query, alone, k)
        return pd.DataFrame({"query_id": query_id, "row": row, "asked": asked, "vec_id": ids[found],
                             "score": products.astype(np.int64), "copies": copies[found] - np.isin(found, same)})

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` best matches of every query among all other rows.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries
    among its rows. Products are of whole numbers floor(256 x), so they are exact
    (up to 2^53). Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``;
    ties go to the smaller id, and a query with fewer candidates has fewer rows.
    Rows without an id or a sound vector take no part, and vectors of another
    length are no candidates. Every row counts, also one that repeats another:
    it takes a rank of its own, is a match of its double, and is answered itself.
    """
    sound = stored(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), scaled(F.col("embedding")).alias("vector"),
                                  F.coalesce(is_query, F.lit(False)).alias("query"))
                   .where("vec_id is not null and vector is not null")
                   .groupBy("vec_id", "vector").agg(F.count("*").alias("copies"), F.max("query").alias("query")))
    blocks = max(1, math.ceil(sound.count() / BLOCK))
    row = F.xxhash64("vec_id", "vector")
    narrow = [F.size("vector").alias("length"), "vec_id", row.alias("row"), "copies", "vector"]
    held = sound.select(*narrow, F.lit(False).alias("asks"), F.pmod(row, F.lit(blocks)).cast("int").alias("block"))
    asking = sound.where("query").select(*narrow, F.lit(True).alias("asks"),
                                         F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    found = (held.unionByName(asking).repartition("length", "block").sortWithinPartitions("length", "block", "asks")
             .mapInPandas(_searcher(k), "query_id long, row long, asked long, vec_id long, score long, copies long"))
    order = Window.partitionBy("query_id", "row").orderBy(F.desc("score"), "vec_id")
    each = found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.least("copies", F.lit(k)))))
    return (each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "asked"))).select("query_id", "rank", "vec_id", "score"))
