"""Exact search for the vectors with the highest inner products, by MaxScore.

Each component of a vector is a term.  The most that a term can add to a query's
score is known from the extremes of the component, so the terms are split by
what the best scores found so far demand: the terms with small bounds, which
together cannot reach the threshold, are non-essential.  All candidates are
scored on the essential terms; the others are probed only for candidates that
can still reach the threshold, and fewer stay after every step.

Queries in blocks meet candidates in shards, and the best of each shard are
merged, so a task holds one block and one shard whatever the table's size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kitchenload.llm.storage import read_table

SHARD_ROWS = 8192
BLOCK_QUERIES = 1024
#: Queries scored together, candidates scored before the threshold is raised, and terms probed at a time.
TOGETHER, PORTION, PROBED = 64, 1024, 8
#: Sums of products below this are exact in double precision.
EXACT = 2.0**53
RESULT = "query_id long, vec_id long, score long"


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of integers; shorter vectors have zeros at the end."""
    lists = column.combine_chunks()
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), width), np.int64)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    out[rows, np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return out


def best_products(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """The ``k`` best (query row, vector row, score) of each query, without the query's own id.

    ``vectors`` must be in rising order of ``ids``; ties go to the smaller id.
    """
    spread = np.maximum(np.abs(vectors.max(axis=0, initial=0)), np.abs(vectors.min(axis=0, initial=0)))
    if float(np.abs(queries).max(initial=0)) * float(spread.max(initial=0)) * max(1, vectors.shape[1]) < EXACT:
        queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)
    order = np.argsort(-(np.abs(queries).mean(axis=0) * spread), kind="stable")
    queries, vectors = np.ascontiguousarray(queries[:, order]), np.ascontiguousarray(vectors[:, order])
    terms = vectors.shape[1]
    bounds = np.maximum(queries * vectors.max(axis=0), queries * vectors.min(axis=0))
    rest = np.zeros((len(queries), terms + 1), bounds.dtype)  # what the terms from here on can add
    rest[:, :terms] = np.cumsum(bounds[:, ::-1], axis=1)[:, ::-1]
    found = [(np.zeros(0, np.int64), np.zeros(0, bounds.dtype)) for _ in queries]
    floor = np.full(len(queries), -np.inf)
    for low in range(0, len(vectors), PORTION):
        part, names = vectors[low : low + PORTION], ids[low : low + PORTION]
        for first in range(0, len(queries), TOGETHER):
            group = slice(first, first + TOGETHER)
            # Non-essential terms alone stay below the threshold for every query of the group.
            essential = int((rest[group] >= floor[group, None]).sum(axis=1).max())
            essential = min(terms, essential)
            scores = queries[group, :essential] @ part[:, :essential].T
            for i, score in enumerate(scores, first):
                alive = np.flatnonzero((score + rest[i, essential] >= floor[i]) & (names != query_ids[i]))
                score, done = score[alive], essential
                while done < terms and len(alive):
                    step = min(terms, done + PROBED)
                    score = score + part[alive, done:step] @ queries[i, done:step]
                    keep = score + rest[i, step] >= floor[i]
                    alive, score, done = alive[keep], score[keep], step
                rows, values = np.concatenate([found[i][0], alive + low]), np.concatenate([found[i][1], score])
                top = np.lexsort((rows, -values))[:k]
                found[i] = rows[top], values[top]
                if len(top) == k:
                    floor[i] = values[top[-1]]
    sizes = [len(rows) for rows, _ in found]
    return np.repeat(np.arange(len(queries)), sizes), np.concatenate([r for r, _ in found]), np.concatenate([v for _, v in found])


def _search(k: int):
    def run(queries: pa.Table, shard: pa.Table) -> pa.Table:
        if not queries.num_rows or not shard.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        shard = shard.sort_by("vec_id")
        width = max(pc.max(pc.list_value_length(t.column("v"))).as_py() for t in (queries, shard))
        query_ids, ids = queries.column("vec_id").to_numpy(), shard.column("vec_id").to_numpy()
        query, row, score = best_products(_matrix(queries.column("v"), width), query_ids, _matrix(shard.column("v"), width), ids, k)
        return pa.table({"query_id": query_ids[query], "vec_id": ids[row], "score": score.astype(np.int64)})

    return run


def quantized(embedding: Column, scale: int = 256) -> Column:
    """Each component as floor(scale * x); null if the vector or a component is null or not finite."""
    value = F.transform(embedding, lambda x: x.cast("double"))
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~F.coalesce(bad, F.lit(False)), F.transform(value, lambda x: F.floor(x * scale)))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``vectors`` with the highest inner products.

    Both have vec_id and ``v``, an array of whole numbers; rows where either is
    null take no part, and a query is never its own answer.  Returns query_id,
    rank from 1, vec_id and score; ties go to the smaller vec_id.
    """
    vectors, queries = (t.where("vec_id is not null and v is not null").select("vec_id", "v") for t in (vectors, queries))
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    parts = max(1, -(-queries.count() // BLOCK_QUERIES))

    def dealt(rows: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        """Every row in its own part, once for each part of the other side."""
        placed = rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(count)))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    found = (
        dealt(queries, "part", parts, "shard", shards)
        .groupBy("part", "shard")
        .cogroup(dealt(vectors, "shard", shards, "part", parts).groupBy("part", "shard"))
        .applyInArrow(_search(k), RESULT)
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").cast("long"), quantized(F.col("embedding")).alias("v"))
    return top_products(vectors, vectors.where("vec_id % 50 = 0"))
