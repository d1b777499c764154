"""Nearest neighbours with a permutation index.

A vector is represented by the order in which it sees a set of pivots, nearest
first. Each index shard posts its vectors under their nearest pivots. A query
opens the lists of its own nearest pivots, ranks what it finds by the footrule
distance between the two orders, and measures the best of them exactly.

Shards are cut by a hash of the id and hold a bounded number of rows, and so do
blocks of queries; each pair of them is one small group. Many equal vectors are
therefore spread over all shards. Every row is indexed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 64
POSTED = 8
OPENED = 16
PREFIX = 32
RERANKED = 0.5
SHARD_ROWS = 8192
BLOCK_QUERIES = 1024
PIVOT_SAMPLE = 1024


def _orders(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each vector's place for every pivot, 0 for its nearest."""
    away = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(np.argsort(away, axis=1, kind="stable"), axis=1, kind="stable").astype(np.int16)


def _nearest(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
             pivots: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``k`` rows of one shard for each query: query id, id, distance."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    places, asked = _orders(vectors, pivots), _orders(queries, pivots)
    lists = [np.flatnonzero(column < POSTED) for column in places.T]
    short, asked_short = np.minimum(places, PREFIX).astype(np.int8), np.minimum(asked, PREFIX).astype(np.int8)
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for row, query in enumerate(queries):
        found = np.zeros(len(ids), dtype=bool)
        for pivot in np.flatnonzero(asked[row] < OPENED):
            found[lists[pivot]] = True
        found = np.flatnonzero(found)
        if len(found) < 32 * k:
            found = np.arange(len(ids))
        footrule = np.abs(short[found] - asked_short[row]).sum(axis=1, dtype=np.int64)
        wanted = min(len(found), max(32 * k, int(RERANKED * len(found))) + 1)
        # equal orders are taken by id, as equal distances are in the end
        best = found[np.argpartition(footrule * len(ids) + found, wanted - 1)[:wanted]]
        best = best[ids[best] != query_ids[row]]
        away = np.sqrt(((vectors[best] - query) ** 2).sum(axis=1))
        top = np.lexsort((ids[best], away))[:k]
        out.append((np.full(len(top), query_ids[row]), ids[best[top]], away[top]))
    return tuple(np.concatenate(column) for column in zip(*out, strict=True))


def nearest_neighbours(table: DataFrame, is_query: str, k: int = 10, vec_id: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for every query row.

    ``is_query`` is a SQL condition on the id column that picks the queries. Nearness
    is Euclidean distance in double precision, ties go to the smaller id, and a row is
    no neighbour of itself. Null, zero and non-finite vectors take no part, nor do
    vectors of another length than most have. With fewer than ``k`` others, all are
    returned; an empty table gives no rows.
    """
    spark = table.sparkSession
    values = F.col(vector).cast("array<double>")
    usable = table.where(
        F.col(vector).isNotNull() & F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists(values, lambda x: x != 0)
    ).select(F.col(vec_id).cast("long").alias("id"), values.alias("v"), F.expr(f"({is_query})").alias("asks"))
    sizes = usable.groupBy(F.size("v").alias("size")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("asks").cast("long")).alias("q"))
    common = sizes.orderBy(F.desc("n"), "size").first()
    schema = "query_id long, vec_id long, score double"
    if common is None or not common["q"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("v") == common["size"])
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(PIVOT_SAMPLE).select("v").toArrow()["v"]
    pivots = np.unique(np.array(sample.to_pylist()), axis=0)
    pivots = pivots[np.random.default_rng(5).permutation(len(pivots))[:PIVOTS]]

    shards, parts = -(-common["n"] // SHARD_ROWS), -(-common["q"] // BLOCK_QUERIES)

    def spread(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    rows = usable.select("id", "v", spread(shards).alias("shard"), every(parts).alias("part"))
    queries = usable.where("asks").select("id", "v", every(shards).alias("shard"), spread(parts).alias("part"))

    def search(indexed: pa.Table, asking: pa.Table) -> pa.Table:
        sides = []
        for side in (asking, indexed):
            flat = side["v"].combine_chunks()
            flat = flat.flatten() if isinstance(flat, pa.ListArray) else pa.concat_arrays(
                [chunk.flatten() for chunk in flat.chunks])
            sides += [np.asarray(side["id"]), np.asarray(flat).reshape(side.num_rows, -1)]
        query_ids, asked, ids, vectors = sides
        if not len(ids) or not len(query_ids):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        found = _nearest(ids, vectors, query_ids, asked, pivots, k)
        return pa.table(dict(zip(["query_id", "vec_id", "score"], map(pa.array, found), strict=True)))

    found = rows.groupBy("shard", "part").cogroup(queries.groupBy("shard", "part")).applyInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
