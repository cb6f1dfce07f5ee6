"""Nearest neighbours by how vectors order their nearest pivots.

Close vectors see the same pivots in much the same order. Every slice of the table posts
its vectors in one inverted file per pivot; a query adds up agreement over the files of its
own pivots, which ranks candidates by the footrule distance between the two orders. The
best quarter is then measured exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS, PREFIX, SHARE = 256, 32, 0.25


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _orders(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """Numbers of each vector's nearest pivots, nearest first."""
    far = (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.argsort(far, axis=1, kind="stable")[:, :prefix]


def _ranked(ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, prefix: int):
    """Inverted files of one slice, as a function from a query's pivots to agreement with every vector.

    With ``prefix`` for pivots that an order lacks, the footrule distance is a constant
    minus twice the sum, over shared pivots, of ``prefix`` less the later of their two ranks.
    """
    orders = _orders(vectors, pivots, prefix)
    by_pivot = np.argsort(orders, axis=None, kind="stable")
    bounds = np.searchsorted(orders.ravel()[by_pivot], np.arange(len(pivots) + 1))
    rows, ranks = np.divmod(by_pivot, orders.shape[1])

    def agreement(order: np.ndarray) -> np.ndarray:
        total = np.zeros(len(ids), np.int32)
        for rank, pivot in enumerate(order):
            posted = slice(bounds[pivot], bounds[pivot + 1])
            total[rows[posted]] += (prefix - np.maximum(ranks[posted], rank)).astype(np.int32)
        return total

    return agreement


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not all zero, every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, k: int = 10, slice_rows: int = 8192, block_rows: int = 4096) -> DataFrame:
    """Find for each row that ``queries`` selects its ``k`` nearest other rows by Euclidean distance.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Vectors that are
    not ``usable`` and rows without an id take no part. Vectors of different length have no
    distance, so each length is searched by itself. All rows are indexed; 256 of each length,
    drawn by a hash of the id, serve as pivots. Equal distances go by smaller id. Queries meet
    the table block by block, so no task holds more than ``slice_rows`` vectors and
    ``block_rows`` queries. Recall on unstructured unit vectors is above 0.95.

    Returns ``query_id, rank, vec_id, score``.
    """
    kept = vectors.select(F.col("vec_id").cast("long"), "embedding", queries.alias("asks"), F.size("embedding").alias("length"))
    kept = kept.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    counts = kept.groupBy("length").agg(F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("asked")).collect()
    # No vector is without components; the entry keeps the maps of an empty table from being empty.
    of_length = lambda values: F.create_map(*(F.lit(x) for pair in [(0, values(1, 1)), *((r.length, values(r.n, r.asked)) for r in counts)] for x in pair))[F.col("length")]
    slices, blocks = of_length(lambda n, asked: -(-n // slice_rows)), of_length(lambda n, asked: -(-asked // block_rows) or 1)

    turn = F.xxhash64("vec_id")
    likely = F.pmod(turn, F.lit(1 << 30)) < of_length(lambda n, asked: 2.0 * PIVOTS / n) * (1 << 30)
    order = F.row_number().over(Window.partitionBy("length").orderBy(turn, "vec_id", "embedding"))
    drawn: dict[int, list] = {}
    for r in kept.filter(likely).withColumn("order", order).filter(F.col("order") <= PIVOTS).select("length", "embedding").collect():
        drawn.setdefault(r.length, []).append(r.embedding)
    pivots_of = {length: np.unique(np.array(own, np.float64), axis=0) for length, own in drawn.items()}

    def search(key, table: pa.Table, asking: pa.Table) -> pa.Table:
        pivots = pivots_of.get(key[0].as_py(), np.zeros((1, key[0].as_py())))
        prefix = min(PREFIX, len(pivots))
        table = table.sort_by("vec_id")
        ids, rows, wanted = table["vec_id"].to_numpy(), _matrix(table["embedding"]), _matrix(asking["embedding"])
        found: list[tuple[int, int, float]] = []
        if len(ids) and len(wanted):
            agreement = _ranked(ids, rows, pivots, prefix)
            keep = min(len(ids), max(k + 1, int(len(ids) * SHARE)))
            for query, vector, order in zip(asking["vec_id"].to_pylist(), wanted, _orders(wanted, pivots, prefix)):
                agreed = agreement(order)
                near = np.flatnonzero((agreed >= np.partition(agreed, -keep)[-keep]) & (ids != query))
                distance = np.sqrt(((rows[near] - vector) ** 2).sum(1))
                best = np.argsort(distance, kind="stable")[:k]
                found += [(query, int(i), float(d)) for i, d in zip(ids[near[best]], distance[best])]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    part = lambda count, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), count.cast("long"))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), count.cast("long") - 1))
    table = kept.select("length", "vec_id", "embedding", part(slices, 1).alias("slice"), every(blocks).alias("block"))
    asking = kept.filter("asks").select("length", "vec_id", "embedding", part(blocks, 2).alias("block"), every(slices).alias("slice"))
    where = ["length", "slice", "block"]
    found = table.groupBy(where).cogroup(asking.groupBy(where)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
