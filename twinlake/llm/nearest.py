"""Exact nearest neighbours of vectors by a block matrix join with int8 tiles.

Queries and candidates are dealt into blocks of bounded size, and every query block meets every
candidate block in one task. There the unit vectors, rounded to int8, give all cosines of the
tile in one matrix product. Rounding errors are known, so each product comes with a bound on how
far it lies from the true cosine. Pairs that can't reach the query's best are dropped; the rest
are computed anew in double precision. The best of each tile are merged per query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEIGHBOURS = 5
# Rows of a block: a tile of float32 products takes 64 MB.
QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 8192
# float32 holds sums of this many products of two int8 numbers exactly.
EXACT_DIMENSIONS = 1024


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as int8 numbers, the scale of each, and the length of each rounding error."""
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    whole = np.rint(unit / scale).astype(np.int8)
    return whole, scale[:, 0], np.linalg.norm(unit - whole * scale, axis=1)


def tile_neighbours(query_ids, queries, candidate_ids, candidates, k: int = NEIGHBOURS) -> pd.DataFrame:
    """The ``k`` candidates of largest cosine for each query of a tile, the query itself aside.

    Equal cosines go to the smaller id. Products of the rounded vectors only choose which pairs
    are computed in full: every pair that may belong to the result is.
    """
    a = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    b = candidates / np.linalg.norm(candidates, axis=1, keepdims=True)
    (qa, sa, ea), (qb, sb, eb) = quantised(a), quantised(b)
    kind = np.float32 if a.shape[1] <= EXACT_DIMENSIONS else np.float64
    near = (qa.astype(kind) @ qb.astype(kind).T) * (sa[:, None] * sb[None, :])
    # |a.b - a'.b'| <= |a - a'| |b| + |a'| |b - b'|; the last term covers the sums' own rounding.
    slack = ea[:, None] + (1 + ea[:, None]) * eb[None, :] + 1e-6
    near[query_ids[:, None] == candidate_ids[None, :]] = -np.inf
    least = near - slack
    kth = min(k, near.shape[1]) - 1
    floor = -np.partition(-least, kth, axis=1)[:, kth]
    rows, columns = np.nonzero((near + slack >= floor[:, None]) & (near > -np.inf))
    exact = np.empty(len(rows))
    for i in range(0, len(rows), 1 << 16):
        r, c = rows[i : i + (1 << 16)], columns[i : i + (1 << 16)]
        exact[i : i + (1 << 16)] = (a[r] * b[c]).sum(axis=1)
    order = np.lexsort((candidate_ids[columns], -exact, rows))
    rows, columns, exact = rows[order], columns[order], exact[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    best = place < k
    return pd.DataFrame({"query_id": query_ids[rows[best]], "vec_id": candidate_ids[columns[best]], "score": exact[best]})


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows (id, vector) that have a direction: no null, non-finite or all-zero vectors."""
    v = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return v.filter(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def nearest(queries: DataFrame, candidates: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest ``candidates`` of every query by cosine: query_id, rank, vec_id, score.

    Both sides have columns id and vector, as ``usable`` makes them. Only vectors of equal length
    are compared. A query is not its own neighbour; with fewer candidates all are returned, and
    with none the query has no row.
    """
    # One small job for each side: how many blocks of bounded size its rows need.
    n_queries = -(-queries.count() // QUERY_BLOCK) or 1
    n_candidates = -(-candidates.count() // CANDIDATE_BLOCK) or 1
    block = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    size = F.size("vector").alias("size")
    q = queries.select("id", "vector", size, block(n_queries, 1).alias("q")).select("*", every(n_candidates).alias("c"))
    c = candidates.select("id", "vector", size, block(n_candidates, 2).alias("c")).select("*", every(n_queries).alias("q"))

    def meet(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        a, b = np.stack(left["vector"].to_numpy()), np.stack(right["vector"].to_numpy())
        return tile_neighbours(left["id"].to_numpy(), a, right["id"].to_numpy(), b, k)

    tiles = ["size", "q", "c"]
    found = q.groupBy(tiles).cogroup(c.groupBy(tiles)).applyInPandas(meet, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all."""
    vectors = usable(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding")
    return nearest(vectors.filter(F.col("id") % 50 == 0), vectors)
