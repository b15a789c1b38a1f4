"""Whitening of embeddings: uncorrelated components of unit variance.

Entries are put on a grid of 1/256, which makes counts and sums exact whatever the order in which
tasks finish. Every task adds up the products of its vectors around a common centre. The sums are
one square matrix of the vectors' length, small enough for the driver. There a Cholesky
factorisation with pivoting turns the scatter into a triangular factor, and one-sided Jacobi
rotations make the factor's columns orthogonal: their squared lengths are the eigenvalues and
their directions the components. Squares of the factor are never formed again, so small
eigenvalues keep their digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlake.session import cut_lineage

GRID = 256
COMPONENTS = 4
MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` learns: of ``n`` distinct vectors the sum, and components by falling eigenvalue."""

    n: int
    sums: list[int]
    components: np.ndarray  # one unit vector a row
    eigenvalues: np.ndarray
    explained: np.ndarray  # share of the total variance
    identity_error: float = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of grid vectors, one row each."""
        return centred(x, self.n, self.sums) @ self.components.T / np.sqrt(self.eigenvalues)


def centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``x - sums / n``: the whole part of the mean goes first, without rounding."""
    whole = np.array([round(Fraction(s, n)) for s in sums], dtype=np.int64)
    rest = np.array([float(Fraction(s, n) - int(w)) for s, w in zip(sums, whole)])
    return (x.astype(np.float64) - whole) - rest


def on_grid(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Columns id and x: every vector in whole steps of the grid.

    Vectors that are null or empty, or hold a null or non-finite entry, are left out.
    """
    v = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return v.filter((F.size("v") > 0) & finite).select("id", F.transform("v", lambda c: F.floor(c * GRID)).alias("x"))


def _added(x: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Sum of ``part`` over all vectors, entry by entry: one array a task, added up by place."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for b in batches:
            if len(b):
                now = part(np.stack(b["x"].to_numpy()))
                total = now if total is None else total + now
        if total is not None:
            yield pd.DataFrame({"part": [[Decimal(int(v)) for v in total] if kind != "double" else total.ravel()]})

    rows = x.mapInPandas(add, f"part array<{kind}>").select(F.posexplode("part").alias("at", "v"))
    return [r[1] for r in sorted(rows.groupBy("at").agg(F.sum("v")).collect())]


def whole_sums(x: np.ndarray) -> np.ndarray:
    """Exact sums by column, as Python integers."""
    small = np.abs(x.astype(np.float64)).max() * len(x) < 2**62
    return (x if small else x.astype(object)).sum(axis=0).astype(object)


def triangular_factor(a: np.ndarray) -> np.ndarray:
    """``f`` with ``f @ f.T = a`` by Cholesky with pivoting; directions without variance get no column."""
    d = len(a)
    order, rest, f = np.arange(d), a.diagonal().copy(), np.zeros((d, d))
    least = d * np.finfo(float).eps * rest.max(initial=0.0)
    for k in range(d):
        p = k + int(np.argmax(rest[k:]))
        if rest[p] <= least:
            f = f[:, :k]
            break
        for rows in (order, rest, f):
            rows[[k, p]] = rows[[p, k]]
        f[k, k] = np.sqrt(rest[k])
        f[k + 1 :, k] = (a[order[k + 1 :], order[k]] - f[k + 1 :, :k] @ f[k, :k]) / f[k, k]
        rest[k + 1 :] -= f[k + 1 :, k] ** 2
    return f[np.argsort(order)]


def orthogonal_columns(f: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; the longest comes first.

    Columns are paired as in a round-robin tournament, so each round turns half of them at once.
    """
    g = f.T.copy()
    if len(g) % 2:
        g = np.vstack([g, np.zeros(g.shape[1])])
    seats = np.arange(len(g))
    turned = len(g) > 0
    while turned:
        turned = False
        for _ in range(len(g) - 1):
            p, q = seats[: len(g) // 2], seats[: len(g) // 2 - 1 : -1]
            a, b, c = (g[p] ** 2).sum(axis=1), (g[q] ** 2).sum(axis=1), (g[p] * g[q]).sum(axis=1)
            at = np.abs(c) > len(g) * np.finfo(float).eps * np.sqrt(a * b)
            if at.any():
                turned = True
                p, q = p[at], q[at]
                z = (b[at] - a[at]) / (2 * c[at])
                t = np.where(z < 0, -1, 1) / (np.abs(z) + np.hypot(1, z))
                cos = (1 / np.hypot(1, t))[:, None]
                sin = cos * t[:, None]
                g[p], g[q] = cos * g[p] - sin * g[q], sin * g[p] + cos * g[q]
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
    lengths = (g**2).sum(axis=1)
    return g[np.argsort(-lengths, kind="stable")][: f.shape[1]].T


def fit(grid: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the leading components from vectors that ``on_grid`` made; repeated vectors count once.

    Only vectors of the commonest length can be compared; others take no part. There are fewer
    components if the vectors vary in fewer directions, and None is returned if there is no vector.
    """
    x = cut_lineage(grid.select("x").distinct())
    sizes = x.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    if not sizes:
        return None
    d, n = sizes[0]
    x = x.filter(F.size("x") == d)
    sums = [int(s) for s in _added(x, whole_sums, "decimal(38,0)")]

    def products(batch: np.ndarray) -> np.ndarray:
        c = centred(batch, n, sums)
        return (c.T @ c).ravel()

    variance = np.array(_added(x, products, "double")).reshape(d, d) / n
    columns = orthogonal_columns(triangular_factor(variance))[:, :components]
    e = (columns**2).sum(axis=0)
    found = Whitening(n, sums, (columns / np.sqrt(e)).T, e, e / variance.trace() if len(e) else e)
    if not len(e):
        return found

    def whitened_products(batch: np.ndarray) -> np.ndarray:
        w = found.apply(batch)
        return (w.T @ w).ravel()

    after = np.array(_added(x, whitened_products, "double")).reshape(len(e), len(e)) / n
    return Whitening(n, sums, found.components, e, found.explained, float(np.abs(after - np.eye(len(e))).max()))


def distances(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Exact sum over the dimensions of ``(n * x - sums) ** 2``; None where it exceeds a long."""
    about = (centred(x, n, sums) ** 2).sum(axis=1) * float(n) ** 2
    # Overflow in between does no harm: whole numbers wrap around, and the result fits.
    exact = ((x * np.int64(n) - np.array([(s + 2**63) % 2**64 - 2**63 for s in sums], dtype=np.int64)) ** 2).sum(axis=1)
    out: list[int | None] = exact.tolist()
    for i in np.nonzero(about > 2**62)[0]:
        true = sum((n * int(v) - s) ** 2 for v, s in zip(x[i], sums))
        out[i] = true if true <= MAX_LONG else None
    return out


def whiten(grid: DataFrame, w: Whitening | None) -> DataFrame:
    """Columns id, deviation (see ``distances``) and whitened, the coordinates of each vector.

    ``grid`` comes from ``on_grid``. Repeated rows stay; vectors of another length than the
    fitted ones have no row.
    """

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                x = np.stack(b["x"].to_numpy())
                yield pd.DataFrame({"id": b["id"], "deviation": pd.array(distances(x, w.n, w.sums), dtype="Int64"), "whitened": list(w.apply(x))})

    kept = grid.filter(F.size("x") == len(w.sums)) if w else grid.filter(F.lit(False))
    return kept.mapInPandas(apply, f"id {grid.schema['id'].dataType.simpleString()}, deviation long, whitened array<double>")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading whitened coordinates of every embedding, one row each, with how good the fit is."""
    grid = on_grid(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding")
    w = fit(grid)
    rows = whiten(grid, w).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    shares = F.array(*[F.lit(float(s)) for s in w.explained]) if w and len(w.explained) else F.array().cast("array<double>")
    return rows.select(
        F.col("id").alias("vec_id"), (F.col("at") + 1).cast("int").alias("component"), F.lit(w.n if w else 0).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(w.identity_error if w else 0.0).alias("identity_error"),
    )
