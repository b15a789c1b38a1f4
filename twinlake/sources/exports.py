"""Periodic JSON-lines exports of twins and relationships, and the current graph they imply.

An export run (``export_id``) covers all live twins of one plant. The current state of the
graph is the latest run of each plant: twins absent from it have been removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlake.functions import json as J
from twinlake.sources.tables import read_table

RELATIONSHIP_NAMES = ("isPartOf", "locatedIn", "serves", "feeds", "measures")


def plant_of(twin_id) -> F.Column:
    """Plant of a twin id: the two characters after its first hyphen (``room-07-...`` is 07)."""
    c = J.col_(twin_id)
    pos = F.instr(c, "-")
    return F.when(pos > 0, F.substring(c, pos + 1, 2))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Identical saved lines once, keeping how many copies there were.

    Rows equal in (export_id, line_no) are exact copies, so the aggregation only needs
    ``first`` of the other columns; it combines map-side before the shuffle.
    """
    return lines.groupBy("export_id", "line_no").agg(
        F.first("exported_at").alias("exported_at"),
        F.first("doc").alias("doc"),
        F.count(F.lit(1)).alias("repeats"),
    )


def twin_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted twin lines of all runs: a JSON object without repeated keys and a string ``$dtId``.

    Columns: export_id, line_no, exported_at, doc, v (variant), twin_id, model_id, etag, plant.
    """
    raw = distinct_lines(read_table(spark, data_dir, "twin_exports"))
    parts = {"twin_id": ["$dtId"], "model_id": ["$metadata", "$model"], "etag": ["$etag"]}
    return _with_parts(raw, parts).filter("twin_id is not null").withColumn("plant", plant_of("twin_id"))


def _with_parts(lines: DataFrame, parts: dict[str, list[str]]) -> DataFrame:
    """Lines whose ``doc`` is JSON, with the parsed ``v`` and the strings at the given paths.

    They come out of an explode of one row, so that no filter on them makes Spark parse a line again.
    """
    def found(v):
        strings = [J.once(J.get_path(v, path), J.to_string).alias(name) for name, path in parts.items()]
        return F.struct(v.alias("v"), *strings)

    row = F.transform(F.array(J.parse("doc")), found)
    out = lines.select("export_id", "line_no", "exported_at", "doc", F.explode(row).alias("r"))
    # Spark takes rows without their variants for far smaller than they are, and would broadcast them.
    return out.select("export_id", "line_no", "exported_at", "doc", "r.*").hint("merge")


def runs(lines: DataFrame) -> DataFrame:
    """One row per export run: its plant (that of most of its counted lines) and time.

    The result has one row per run, a few per plant, so it stays small as the data grows.
    """
    per = lines.groupBy("export_id", "plant").agg(
        F.count(F.lit(1)).alias("n"), F.first("exported_at").alias("exported_at")
    )
    return per.groupBy("export_id").agg(
        F.max_by("plant", F.struct("n", F.col("plant"))).alias("plant"),
        F.first("exported_at").alias("exported_at"),
    )


def ordered_runs(run_table: DataFrame) -> DataFrame:
    """Runs numbered per plant in (exported_at, export_id) order, with the previous and next run."""
    from pyspark.sql import Window

    w = Window.partitionBy("plant").orderBy("exported_at", "export_id")
    return (
        run_table.withColumn("seq", F.row_number().over(w))
        .withColumn("previous_export_id", F.lag("export_id").over(w))
        .withColumn("next_export_id", F.lead("export_id").over(w))
        .withColumn("next_exported_at", F.lead("exported_at").over(w))
    )


def latest_runs(run_table: DataFrame) -> DataFrame:
    """The latest run of each plant: greatest exported_at, ties by greater export_id."""
    best = run_table.groupBy("plant").agg(F.max(F.struct("exported_at", "export_id")).alias("r"))
    return best.select("plant", F.col("r.exported_at").alias("exported_at"), F.col("r.export_id").alias("export_id"))


def current_twins(spark: SparkSession, data_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """Twins in the latest run of their plant, one row per twin id.

    Columns: twin_id, model_id, etag, export_id, exported_at, line_no, and if the lines have a
    ``doc``: doc, v, name.
    """
    lines = lines if lines is not None else twin_lines(spark, data_dir)
    latest = latest_runs(runs(lines)).select("export_id")
    cur = lines.join(latest, "export_id", "left_semi")
    # A twin id appears once per run, apart from exact duplicate lines; keep the first line.
    # One aggregation (combined map-side) instead of a window or a self-join.
    with_doc = ["doc"] if "doc" in lines.columns else []
    best = cur.groupBy("twin_id").agg(F.min(F.struct("export_id", "line_no", "exported_at", *with_doc, "model_id", "etag")).alias("k"))
    out = best.select("twin_id", *[f"k.{c}" for c in ("model_id", "etag", "export_id", "exported_at", "line_no", *with_doc)])
    return out.withColumn("v", J.parse("doc")).withColumn("name", J.to_string(J.get_key("v", "name"))) if with_doc else out


def relationship_lines(spark: SparkSession, data_dir: str, run_ids: DataFrame | None = None) -> DataFrame:
    """Relationship lines that are JSON objects without repeated keys, identical lines once.

    With ``run_ids`` (export_id), lines of other runs are left out before they are parsed.

    Columns: export_id, line_no, exported_at, doc, v, relationship_id, src, dst, name, etag, complete;
    ``complete`` is true when the id, source, target and name are all strings.
    """
    raw = read_table(spark, data_dir, "relationship_exports")
    raw = distinct_lines(raw if run_ids is None else raw.join(run_ids, "export_id", "left_semi"))
    parts = {"relationship_id": "$relationshipId", "src": "$sourceId", "dst": "$targetId", "name": "$relationshipName", "etag": "$etag"}
    out = _with_parts(raw, {name: [key] for name, key in parts.items()}).filter(J.is_object("v"))
    complete = F.col("relationship_id").isNotNull() & F.col("src").isNotNull() & F.col("dst").isNotNull() & F.col("name").isNotNull()
    return out.withColumn("complete", complete)


def current_run_ids(spark: SparkSession, data_dir: str, lines: DataFrame | None = None) -> DataFrame:
    lines = lines if lines is not None else twin_lines(spark, data_dir)
    return latest_runs(runs(lines)).select("export_id", "exported_at")


def current_relationships(spark: SparkSession, data_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """Counted relationship lines of the current runs, one row per (export_id, relationship_id).

    Columns: relationship_id, src, dst, name, etag, export_id, exported_at.
    """
    # One run per plant, and a plant has two characters: a broadcast spares shuffling the lines by their few runs.
    run_ids = F.broadcast(current_run_ids(spark, data_dir, lines).select("export_id"))
    rel = relationship_lines(spark, data_dir, run_ids).filter("complete")
    best = rel.groupBy("export_id", "relationship_id").agg(
        F.min(F.struct("line_no", "src", "dst", "name", "etag", "exported_at")).alias("k")
    )
    return best.select(
        "relationship_id",
        F.col("k.src").alias("src"),
        F.col("k.dst").alias("dst"),
        F.col("k.name").alias("name"),
        F.col("k.etag").alias("etag"),
        "export_id",
        F.col("k.exported_at").alias("exported_at"),
    )


def quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twin and relationship lines that cannot be used, with the first reason that applies.

    Columns: source, export_id, line_no, reason, repeats, doc.
    """
    def check(table: str, source: str) -> DataFrame:
        raw = distinct_lines(read_table(spark, data_dir, table))
        v = J.parse("doc")
        problem = J.json_problem("doc")
        if source == "twin":
            missing_id = ~J.is_string(J.get_key(v, "$dtId"))
            missing_field = ~J.is_string(J.get_path(v, ["$metadata", "$model"]))
        else:
            missing_id = ~J.is_string(J.get_key(v, "$relationshipId"))
            missing_field = ~(
                J.is_string(J.get_key(v, "$sourceId"))
                & J.is_string(J.get_key(v, "$targetId"))
                & J.is_string(J.get_key(v, "$relationshipName"))
            )
        reason = (
            F.when(problem == "unparseable", problem)
            .when(~F.col("doc").rlike(r"^\s*\{"), F.lit("not_object"))
            .when(problem.isNotNull(), problem)
            .when(missing_id, F.lit("missing_id"))
            .when(missing_field, F.lit("missing_field"))
        )
        return raw.select(
            F.lit(source).alias("source"), "export_id", "line_no", reason.alias("reason"), "repeats", "doc"
        ).filter(F.col("reason").isNotNull())

    return check("twin_exports", "twin").unionByName(check("relationship_exports", "relationship"))
