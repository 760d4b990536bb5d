"""Approximate nearest neighbours by cross-polytope hashing.

Unit vectors are turned by fast pseudo-rotations (random signs and a Hadamard
transform, three times) and assigned to the nearest signed axis.  Several such
tables index every vector; a query looks into its nearest cells in each table,
and all vectors found there are ranked by exact distance.

The number of cells grows with the number of vectors: further rotations, of which
only as many coordinates count as are needed, split each cell.  A query then looks
into more cells, but only as many as the square root of their number demands, so
its work grows much slower than the table.

Neighbouring cells are searched together as one group.  A group with many vectors
or many queries is dealt out in blocks of bounded size, so that repeated or crowded
vectors burden no single task.  Only the best few of each block leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gwasflow.sources.tables import cut_lineage, load, store

TABLES = 12
PROBES = 8  # cells that a query looks into while one rotation makes the cells
VECTORS_PER_SPLIT = 500
GROUP_CELLS = 512
BLOCK_ROWS = 20_000
BLOCK_QUERIES = 2_000
_CHUNK = 64  # queries whose cells are worked out at once


def _rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-random rotation number ``table``; the width must be a power of two."""
    rows, width = vectors.shape
    for signs in np.random.default_rng(table).choice([-1.0, 1.0], (3, width)):
        vectors, half = vectors * signs, 1
        while half < width:
            pairs = vectors.reshape(rows, width // (2 * half), 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, width)
            half *= 2
    return vectors


class Cells:
    """Cells of every table for ``count`` vectors of ``length`` numbers.

    A cell's number is its place among the combinations of one signed axis from
    each rotation; axis i has number i, its opposite ``used + i``."""

    def __init__(self, count: int, length: int, tables: int, probes: int):
        self.tables, self.width = tables, max(2, 1 << (max(1, length) - 1).bit_length())
        splits = 1 << max(0, round(np.log2(max(1, count) / VECTORS_PER_SPLIT)))
        self.probes = probes if splits == 1 else int(np.ceil(2.5 * probes * np.sqrt(splits / 2)))
        self.cells, self.used = 2 * self.width * splits, [self.width]
        while splits > 1:
            self.used.append(min(splits // 2, self.width))
            splits //= 2 * self.used[-1]
        self.groups = -(-self.cells // GROUP_CELLS)  # in each table

    def nearest(self, vectors: np.ndarray, table: int, count: int) -> np.ndarray:
        """The ``count`` nearest cells of each vector, or all if there are fewer."""
        padded = np.zeros((len(vectors), self.width))
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of very large numbers would overflow
        padded[:, : vectors.shape[1]] = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        cells, costs = np.zeros((len(vectors), 1), dtype=np.int64), np.zeros((len(vectors), 1))
        for number, used in enumerate(self.used):
            turned = _rotate(padded, table + number * self.tables)[:, :used]
            axes = np.concatenate([turned, -turned], axis=1)
            best = np.argsort(-axes, axis=1, kind="stable")[:, :count]
            gaps = np.take_along_axis(axes, best[:, :1], axis=1) - np.take_along_axis(axes, best, axis=1)
            # The nearest combinations consist of the nearest shorter ones.
            costs = (costs[:, :, None] + (gaps * gaps)[:, None, :]).reshape(len(vectors), -1)
            cells = (cells[:, :, None] * 2 * used + best[:, None, :]).reshape(len(vectors), -1)
            order = np.argsort(costs, axis=1, kind="stable")[:, :count]
            cells, costs = np.take_along_axis(cells, order, axis=1), np.take_along_axis(costs, order, axis=1)
        return cells + table * self.groups * GROUP_CELLS

    def of_rows(self, vectors: DataFrame, tables: int) -> DataFrame:
        """``id, vector, cell, part``: each vector's own cell in each table, and the cell's group."""

        def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    block = np.stack(batch["vector"].to_numpy()).astype(float)
                    yield batch.assign(cells=list(np.concatenate([self.nearest(block, t, 1) for t in range(tables)], axis=1)))

        found = vectors.mapInPandas(assign, "id long, vector array<double>, cells array<long>").select("id", "vector", F.explode("cells").alias("cell"))
        return found.withColumn("part", F.floor(F.col("cell") / GROUP_CELLS))

    def of_queries(self, vectors: DataFrame) -> DataFrame:
        """``id, vector, cells, part``: the cells that each query looks into, by group."""

        def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for start in range(0, len(batch), _CHUNK):
                    chunk, out = batch.iloc[start : start + _CHUNK], []
                    block = np.stack(chunk["vector"].to_numpy()).astype(float)
                    probed = np.sort(np.concatenate([self.nearest(block, t, self.probes) for t in range(self.tables)], axis=1), axis=1)
                    for query, vector, cells in zip(chunk["id"], chunk["vector"], probed):
                        parts = np.split(cells, np.flatnonzero(np.diff(cells // GROUP_CELLS)) + 1)
                        out += [(query, vector, part, part[0] // GROUP_CELLS) for part in parts]
                    yield pd.DataFrame(out, columns=["id", "vector", "cells", "part"])

        return vectors.mapInPandas(assign, "id long, vector array<double>, cells array<long>, part long")


def _search(rows: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """``query_id, vec_id, score, rank`` of the ``k`` nearest vectors in each query's cells.

    Null ``cells`` stand for all cells of the group."""
    sizes = rows.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("row_blocks")).join(
        asked.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("query_blocks")), "part"
    )
    # Only crowded groups, so that Spark can see whether the table is small enough to send everywhere.
    crowded = store(sizes.where("row_blocks > 1 or query_blocks > 1"), "crowded-cells")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Put each row in one block of its own side, together with every block of the other."""
        placed = side.join(crowded, "part", "left").withColumn(own, F.pmod(F.xxhash64("id"), F.coalesce(own, F.lit(1))))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(other, F.lit(1)) - 1)))

    def rank(wanted: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if not len(wanted) or not len(found):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        found = found.sort_values("cell")
        all_ids, all_data, places = found["id"].to_numpy(), np.stack(found["vector"].to_numpy()), found["cell"].to_numpy()
        all_squares, out = (all_data * all_data).sum(axis=1), [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        for query, vector, cells in zip(wanted["id"], wanted["vector"], wanted["cells"]):
            if cells is None:
                ids, data, squares = all_ids, all_data, all_squares
            else:
                bounds = zip(np.searchsorted(places, cells), np.searchsorted(places, cells, "right"))
                seen = np.concatenate([np.arange(first, last) for first, last in bounds])
                ids, data, squares = all_ids[seen], all_data[seen], all_squares[seen]
            if not len(ids):
                continue
            rough = squares - 2 * (data @ vector)
            rough[ids == query] = np.inf
            last = np.partition(rough, min(k, len(rough)) - 1)[min(k, len(rough)) - 1]
            near = np.flatnonzero((rough <= last + 1e-9 * (1 + abs(last))) & (ids != query)) if np.isfinite(last) else np.flatnonzero(ids != query)
            scores = np.sqrt(((data[near] - vector) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], scores))[:k]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": scores[best]}))
        return pd.concat(out)

    key = ["part", "row_blocks", "query_blocks"]
    grouped = dealt(asked, "query_blocks", "row_blocks").groupBy(*key).cogroup(dealt(rows, "row_blocks", "query_blocks").groupBy(*key))
    pairs = grouped.applyInPandas(rank, "query_id long, vec_id long, score double").groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries
    among its rows.  ``score`` is the Euclidean distance in double precision,
    ties go to the smaller id, and no vector is its own neighbour.  Vectors that
    are null or zero, hold null or non-finite numbers, have no id or another
    length than most take no part.  A query whose cells hold fewer than ``k``
    vectors is compared with all vectors.
    """
    numbers = F.col("embedding").cast("array<double>")
    usable = F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    valid = vectors.where(usable & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("id"), numbers.alias("vector"), is_query.alias("asks"))
    length = valid.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    size, count = length or (0, 0)
    valid, cells = valid.where(F.size("vector") == size), Cells(count, size, tables, probes)
    rows, queries = valid.drop("asks"), valid.where("asks").drop("asks")
    found = cut_lineage(_search(cells.of_rows(rows, tables), cells.of_queries(queries), k))
    short = queries.join(found.where(F.col("rank") == k).select(F.col("query_id").alias("id")), "id", "left_anti")
    if not short.isEmpty():
        everywhere = short.select("id", "vector", F.lit(None).cast("array<long>").alias("cells"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(cells.groups - 1).cast("long"))).alias("part"))
        found = found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(_search(cells.of_rows(rows, 1), everywhere, k))
    return found.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one."""
    return nearest(load(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
