"""Jobs over the current twin graph: containment, components, centrality and integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinlake.functions import json as J
from twinlake.operators import graph as G
from twinlake.session import cut_lineage
from twinlake.sources import exports as X

FACILITY = "dtmi:northwind:facility:"
CONTAINMENT = ("isPartOf", "locatedIn")


class Graph:
    """Current twins (twin_id, model_id) and relationships of one data folder.

    Graph jobs read both many times, so they are kept as tables, and every exported line is parsed once.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        lines = cut_lineage(X.twin_lines(spark, data_dir).drop("doc", "v"))
        self.twins = cut_lineage(X.current_twins(spark, data_dir, lines).select("twin_id", "model_id"))
        self.rels = cut_lineage(X.current_relationships(spark, data_dir, lines))

    def ids(self) -> DataFrame:
        return self.twins.select("twin_id", "model_id")

    def edges_between_current(self, names=None, self_loops: bool = True) -> DataFrame:
        r = self.rels
        if names is not None:
            r = r.filter(F.col("name").isin(*names))
        if not self_loops:
            r = r.filter(F.col("src") != F.col("dst"))
        ids = self.twins.select("twin_id")
        return r.join(ids.withColumnRenamed("twin_id", "src"), "src", "left_semi").join(
            ids.withColumnRenamed("twin_id", "dst"), "dst", "left_semi"
        )


def closure_pairs(g: Graph) -> DataFrame:
    e = g.edges_between_current(CONTAINMENT, self_loops=False)
    pairs = G.reachability(e)
    return pairs.filter(F.col("twin_id") != F.col("ancestor_id"))


def containment_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ancestor of every current twin along isPartOf and locatedIn, with the shortest depth."""
    return closure_pairs(Graph(spark, data_dir)).select("twin_id", "ancestor_id", F.col("depth").cast("int"))


def containment_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current twins that reach themselves along containment edges, with the shortest cycle."""
    cycles = G.shortest_cycles(Graph(spark, data_dir).edges_between_current(CONTAINMENT))
    return cycles.select("twin_id", F.col("length").cast("int").alias("cycle_length"))


def _buildings_of(g: Graph) -> DataFrame:
    """(twin_id, building_id) for every building above a twin."""
    pairs = closure_pairs(g)
    buildings = g.twins.filter(F.col("model_id").startswith(FACILITY + "Building;")).select(
        F.col("twin_id").alias("ancestor_id")
    )
    return pairs.join(buildings, "ancestor_id", "left_semi").select("twin_id", F.col("ancestor_id").alias("building_id"))


def twin_root_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site at the top of each current twin's containment chain."""
    g = Graph(spark, data_dir)
    pairs = closure_pairs(g)
    sites = g.twins.filter(F.col("model_id") == FACILITY + "Site;1").select("twin_id")
    site_anc = pairs.join(sites.withColumnRenamed("twin_id", "ancestor_id"), "ancestor_id", "left_semi")
    best = site_anc.groupBy("twin_id").agg(
        F.min(F.struct("depth", "ancestor_id")).alias("b"), F.count_distinct("ancestor_id").alias("n")
    )
    cur = g.twins.select("twin_id", "model_id")
    j = cur.join(best, "twin_id", "left")
    is_site = F.col("model_id") == FACILITY + "Site;1"
    return j.select(
        "twin_id",
        F.when(is_site, F.col("twin_id")).otherwise(F.col("b.ancestor_id")).alias("site_id"),
        F.when(is_site, F.lit(0)).otherwise(F.col("b.depth")).cast("int").alias("depth"),
        F.coalesce("n", F.lit(0)).cast("long").alias("sites_reached"),
    )


def subtree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each twin, how many twins it contains at any depth, by model of the contained twin."""
    g = Graph(spark, data_dir)
    pairs = closure_pairs(g)
    j = pairs.join(g.twins.select("twin_id", "model_id"), "twin_id")
    return j.groupBy("ancestor_id", "model_id").agg(F.count_distinct("twin_id").alias("count"))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current twin labelled with its component's smallest twin id, and the component size."""
    g = Graph(spark, data_dir)
    labels = G.components(g.twins.select("twin_id"), g.edges_between_current())
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("twin_id", F.col("label").alias("component"), "size")


def hops_from_twin(spark: SparkSession, data_dir: str, start: str = "chiller-00-0000001") -> DataFrame:
    """Undirected hop distance from ``start`` to every reachable current twin."""
    g = Graph(spark, data_dir)
    return G.hops(g.twins.select("twin_id"), g.edges_between_current(), start).select(
        "twin_id", F.col("hops").cast("int")
    )


def twin_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of current twins in the directed relationship graph."""
    g = Graph(spark, data_dir)
    return G.pagerank(g.twins.select("twin_id"), g.edges_between_current())


def orphan_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current twins no current relationship touches."""
    g = Graph(spark, data_dir)
    ends = g.rels.select(F.col("src").alias("twin_id")).unionByName(g.rels.select(F.col("dst").alias("twin_id")))
    return g.ids().join(ends, "twin_id", "left_anti")


def relationship_metagraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relationship counts per (source model, name, target model)."""
    g = Graph(spark, data_dir)
    m = g.ids()
    j = g.rels.join(m.select(F.col("twin_id").alias("src"), F.col("model_id").alias("src_model")), "src", "left").join(
        m.select(F.col("twin_id").alias("dst"), F.col("model_id").alias("dst_model")), "dst", "left"
    )
    return j.groupBy("src_model", "name", "dst_model").agg(
        F.count(F.lit(1)).alias("edges"), F.count_distinct("src").alias("sources"), F.count_distinct("dst").alias("targets")
    )


def twin_degree_top_k(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` current twins with the most relationships in or out."""
    g = Graph(spark, data_dir)
    out_d = g.rels.groupBy(F.col("src").alias("twin_id")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_d = g.rels.groupBy(F.col("dst").alias("twin_id")).agg(F.count(F.lit(1)).alias("in_degree"))
    j = g.twins.select("twin_id").join(out_d, "twin_id", "left").join(in_d, "twin_id", "left").select(
        "twin_id",
        F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"),
    ).withColumn("degree", F.col("out_degree") + F.col("in_degree"))
    # A global top-k: each partition keeps its best k rows before the single final merge.
    top = j.orderBy(F.col("degree").desc(), F.col("twin_id").asc()).limit(k)
    w = Window.orderBy(F.col("degree").desc(), F.col("twin_id").asc())
    return top.withColumn("rank", F.row_number().over(w)).select("rank", "twin_id", "out_degree", "in_degree", "degree")


def relationship_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current relationships that dangle, loop, duplicate another edge, or use an unknown name."""
    lines = X.twin_lines(spark, data_dir)
    twins = X.current_twins(spark, data_dir, lines).select("twin_id")
    rels = X.current_relationships(spark, data_dir, lines)
    ids = twins.withColumn("present", F.lit(True))
    j = rels.join(ids.select(F.col("twin_id").alias("dst"), F.col("present").alias("dst_ok")), "dst", "left").join(
        ids.select(F.col("twin_id").alias("src"), F.col("present").alias("src_ok")), "src", "left"
    )
    smallest = rels.groupBy("src", "dst", "name").agg(F.min("relationship_id").alias("first_id"))
    j = j.join(smallest, ["src", "dst", "name"], "left")
    problems = F.array(
        F.when(F.col("dst_ok").isNull(), F.lit("dangling_target")),
        F.when(F.col("src_ok").isNull(), F.lit("dangling_source")),
        F.when(F.col("src") == F.col("dst"), F.lit("self_loop")),
        F.when(F.col("relationship_id") > F.col("first_id"), F.lit("parallel")),
        F.when(~F.col("name").isin(*X.RELATIONSHIP_NAMES), F.lit("unknown_name")),
    )
    flagged = j.select("relationship_id", "src", "dst", "name", F.explode(problems).alias("problem")).filter(
        F.col("problem").isNotNull()
    )
    run_ids = X.current_run_ids(spark, data_dir, lines).select("export_id")
    rl = X.relationship_lines(spark, data_dir).join(run_ids, "export_id", "left_semi")
    missing = rl.filter(F.col("relationship_id").isNotNull() & ~J.is_string(J.get_key("v", "$targetId"))).select(
        "relationship_id", "src", F.lit(None).cast("string").alias("dst"), "name", F.lit("missing_target").alias("problem")
    ).distinct()
    return flagged.unionByName(missing)


def devices_per_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per building, distinct rooms under it and distinct devices located in those rooms."""
    from twinlake.plans.twins import two_hop_join

    g = Graph(spark, data_dir)
    paths = two_hop_join(spark, data_dir).select("room_id", "building_id").distinct()
    located = g.edges_between_current(["locatedIn"]).select(F.col("src").alias("device_id"), F.col("dst").alias("room_id"))
    models = g.ids()
    dev = located.join(models.select(F.col("twin_id").alias("device_id"), F.col("model_id").alias("device_model")), "device_id")
    j = paths.join(dev, "room_id", "left")
    agg = j.groupBy("building_id").agg(
        F.count_distinct("room_id").alias("rooms"),
        F.count_distinct("device_id").alias("devices"),
        F.count_distinct(F.when(F.col("device_model").endswith("Sensor;1"), F.col("device_id"))).alias("sensors"),
    )
    buildings = models.filter(F.col("model_id").startswith(FACILITY + "Building;")).select(F.col("twin_id").alias("building_id"))
    out = buildings.join(agg, "building_id", "left")
    return out.select(
        "building_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rooms", "devices", "sensors")],
    )


def equipment_service_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chiller, the air handlers it feeds and the distinct rooms they serve, with total area."""
    g = Graph(spark, data_dir)
    ids = g.twins.select("twin_id")
    feeds = g.rels.filter((F.col("name") == "feeds") & (F.col("src") != F.col("dst"))).join(
        ids.withColumnRenamed("twin_id", "dst"), "dst", "left_semi"
    ).select(F.col("src").alias("chiller_id"), F.col("dst").alias("ahu_id")).distinct()
    serves = g.rels.filter(F.col("name") == "serves").join(ids.withColumnRenamed("twin_id", "dst"), "dst", "left_semi").select(
        F.col("src").alias("ahu_id"), F.col("dst").alias("room_id")
    )
    rooms = feeds.join(serves, "ahu_id").select("chiller_id", "room_id").distinct()
    area = X.current_twins(spark, data_dir).select(F.col("twin_id").alias("room_id"), F.coalesce(J.to_double(J.get_key("v", "area")), F.lit(0.0)).alias("area"))
    room_agg = rooms.join(area, "room_id", "left").groupBy("chiller_id").agg(
        F.count(F.lit(1)).alias("rooms"), F.sum(F.coalesce("area", F.lit(0.0))).alias("total_area")
    )
    ahu_agg = feeds.groupBy("chiller_id").agg(F.count(F.lit(1)).alias("air_handlers"))
    chillers = g.twins.filter(F.col("model_id") == FACILITY + "Chiller;1").select(F.col("twin_id").alias("chiller_id"))
    out = chillers.join(ahu_agg, "chiller_id", "left").join(room_agg, "chiller_id", "left")
    return out.select(
        "chiller_id",
        F.coalesce("air_handlers", F.lit(0)).cast("long").alias("air_handlers"),
        F.coalesce("rooms", F.lit(0)).cast("long").alias("rooms"),
        F.coalesce("total_area", F.lit(0.0)).cast("double").alias("total_area"),
    )
