"""Iterative graph algorithms on edge DataFrames.

Each round is a join of the current frontier with the edges plus an aggregation, and the
state is cut into the shared checkpoint folder after every round, so plans stay short and a
lost executor costs one round. Rounds stop at a fixed point, checked with one small action.
Aggregations combine partially before shuffling, so a vertex with many neighbours (a site
above thousands of rooms) is reduced in every map task rather than in one reducer.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinlake.session import cut_lineage


def reachability(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Every (twin_id, ancestor_id) pair joined by a forward path, with the fewest edges as ``depth``.

    Paths double in length each round. Once all pairs up to ``reach`` edges apart are known, a pair
    up to twice as far apart has a shortest path whose first ``reach`` edges form a known pair, so
    only the pairs exactly that far apart are extended, by all known ones. A chain of n edges takes
    about log n rounds. A vertex on a cycle reaches itself, so (v, v) pairs carry the cycle length.
    """
    pair = ["twin_id", "ancestor_id"]
    known = cut_lineage(
        edges.select(F.col(src).alias("twin_id"), F.col(dst).alias("ancestor_id")).distinct().withColumn("depth", F.lit(1))
    )
    reach = 1
    while True:
        farthest = known.filter(F.col("depth") == reach).select("twin_id", F.col("ancestor_id").alias("via"))
        onward = known.select(F.col("twin_id").alias("via"), "ancestor_id", "depth")
        longer = farthest.join(onward, "via").groupBy(*pair).agg((F.min("depth") + reach).alias("depth"))
        new = cut_lineage(longer.join(known.select(*pair), pair, "left_anti"))
        if new.isEmpty():
            return known
        known = known.unionByName(new)
        reach *= 2


def shortest_cycles(edges: DataFrame) -> DataFrame:
    """Every vertex that can reach itself, with the fewest edges on such a path: (twin_id, length).

    Vertices that nothing enters or leaves lie on no cycle. They are trimmed with their edges until
    none is left, which removes a hierarchy level by level from both ends. Paths are then searched
    only among what remains: the cycles and whatever connects them.
    """
    left = cut_lineage(edges.select("src", "dst").distinct())
    before, now = None, left.count()
    while now != before:
        entered = left.select(F.col("dst").alias("src")).distinct()
        left_from = left.select(F.col("src").alias("dst")).distinct()
        left = cut_lineage(left.join(entered, "src", "left_semi").join(left_from, "dst", "left_semi").select("src", "dst"))
        before, now = now, left.count()
    pairs = reachability(left)
    return pairs.filter(F.col("twin_id") == F.col("ancestor_id")).select("twin_id", F.col("depth").alias("length"))


def components(vertices: DataFrame, edges: DataFrame, id_col: str = "twin_id") -> DataFrame:
    """Connected components of an undirected graph, labelled by their smallest vertex id.

    Alternating star contraction: a large-star step links every larger neighbour of a vertex
    to the smallest vertex it knows, a small-star step does so for its smaller neighbours.
    Paths halve with every pair of steps, so a chain of n vertices takes about log n rounds.
    It ends when a round leaves the edges as they were: then each component is a star around
    its smallest vertex.
    """
    links = edges.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")
    ).distinct()
    links = cut_lineage(links)
    before, now = None, _fingerprint(links)
    while now != before:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        root = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(root, "u").filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = cut_lineage(small.unionByName(root.select("u", F.col("m").alias("v"))).distinct())
        before, now = now, _fingerprint(links)
    return vertices.select(F.col(id_col)).join(links, F.col(id_col) == F.col("u"), "left").select(
        id_col, F.coalesce("v", id_col).alias("label")
    )


def _fingerprint(links: DataFrame) -> tuple:
    """A row count and an order-free hash, to see whether a set of links changed."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def hops(vertices: DataFrame, edges: DataFrame, start: str, id_col: str = "twin_id") -> DataFrame:
    """Shortest undirected hop count from ``start`` to every reachable vertex (start has 0).

    A neighbour of a vertex ``d`` hops away is d - 1, d or d + 1 hops away, so each round compares what
    it finds with the last two rounds only, not with everything seen before.
    """
    ids = cut_lineage(vertices.select(F.col(id_col).alias("id")).distinct())
    und = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).unionByName(
        edges.select(F.col("dst").alias("a"), F.col("src").alias("b"))
    ).distinct()
    und = cut_lineage(und.join(ids.withColumnRenamed("id", "b"), "b", "left_semi"))
    before = frontier = cut_lineage(ids.filter(F.col("id") == F.lit(start)))
    rounds = []
    while not frontier.isEmpty():
        rounds.append(frontier.withColumn("hops", F.lit(len(rounds))))
        nxt = und.join(frontier.withColumnRenamed("id", "a"), "a", "left_semi").select(F.col("b").alias("id")).distinct()
        nxt = nxt.join(frontier, "id", "left_anti").join(before, "id", "left_anti")
        before, frontier = frontier, cut_lineage(nxt)
    found = reduce(DataFrame.unionByName, rounds) if rounds else frontier.withColumn("hops", F.lit(0))
    return found.withColumnRenamed("id", id_col)


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 2e-5,
             id_col: str = "twin_id", checkpoint_every: int = 5) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread evenly; ranks sum to 1.

    Each round reads the ranks once: every vertex sends ``rank / outdeg`` along its out-edges
    (from an adjacency list built once) and a self row carrying its old rank, and one
    aggregation per target sums them, combining map-side for vertices with many in-edges.
    A small aggregate per round returns the largest relative change and the next dangling
    mass. Rounds are cached, and the lineage is cut into the checkpoint folder every
    ``checkpoint_every`` rounds. Stopping when no rank moves by more than ``tol`` (relative)
    leaves an error of about ``tol * d / (1 - d)``.
    """
    v = vertices.select(F.col(id_col).alias("id")).distinct()
    e = edges.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct()
    adj = e.groupBy(F.col("src").alias("id")).agg(F.collect_list("dst").alias("dsts"))
    info = v.join(adj, "id", "left").select("id", F.coalesce("dsts", F.array().cast("array<string>")).alias("dsts"))
    info = cut_lineage(info)
    stats = info.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.size("dsts") == 0, 1)).alias("d")).first()
    n = stats["n"]
    if n == 0:
        return vertices.select(F.col(id_col), F.lit(None).cast("double").alias("rank")).filter(F.lit(False))
    ranks = info.select("id", F.lit(1.0 / n).alias("rank"))
    dangling = stats["d"] / n
    cached = None
    for it in itertools.count(1):
        j = ranks.join(info, "id")
        deg = F.size("dsts")
        me = F.struct(F.col("id").alias("t"), F.lit(0.0).alias("c"), F.col("rank").alias("old"), (deg == 0).alias("dang"))
        sends = F.transform(
            "dsts",
            lambda d: F.struct(d.alias("t"), (F.col("rank") / deg).alias("c"), F.lit(None).cast("double").alias("old"),
                               F.lit(None).cast("boolean").alias("dang")),
        )
        rows = j.select(F.explode(F.concat(F.array(me), sends)).alias("m")).select("m.*")
        base = (1.0 - damping) / n + damping * dangling / n
        new = rows.groupBy(F.col("t").alias("id")).agg(
            F.sum("c").alias("c"), F.max("old").alias("old"), F.max("dang").alias("dang")
        ).filter(F.col("old").isNotNull()).select(
            "id", (F.lit(base) + F.lit(damping) * F.col("c")).alias("rank"), "old", "dang"
        )
        new = cut_lineage(new) if it % checkpoint_every == 0 else new.persist()
        row = new.agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("old")).alias("delta"),
            F.sum(F.when(F.col("dang"), F.col("rank")).otherwise(F.lit(0.0))).alias("dm"),
        ).first()
        if cached is not None:
            cached.unpersist()
        cached = new
        ranks = new.select("id", "rank")
        dangling = row["dm"] or 0.0
        if (row["delta"] or 0.0) < tol:
            break
    return ranks.select(F.col("id").alias(id_col), "rank")
