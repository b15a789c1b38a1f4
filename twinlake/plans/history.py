"""Jobs that turn the sequence of export runs into current tables and version history.

Runs of a plant are ordered by (exported_at, export_id). Per-twin windows hold at most one
row per run of the twin's plant, so no window grows with the number of twins or messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from twinlake.functions import json as J
from twinlake.session import scratch_path
from twinlake.sources import exports as X
from twinlake.sources.tables import read_table


def _presence(lines: DataFrame) -> DataFrame:
    """One row per (run, twin) with the run's order number within its plant."""
    runs = X.ordered_runs(X.runs(lines))
    per = lines.groupBy("export_id", "twin_id").agg(F.min(F.struct("line_no", "etag", "model_id", "doc")).alias("l"))
    return per.join(runs.select("export_id", F.col("plant").alias("run_plant"), "seq", "exported_at"), "export_id").select(
        "export_id", "twin_id", "run_plant", "seq", "exported_at",
        F.col("l.etag").alias("etag"), F.col("l.model_id").alias("model_id"), F.col("l.doc").alias("doc"),
    ), runs


def versions(lines: DataFrame) -> DataFrame:
    """Twin versions: (twin_id, valid_from, valid_to, etag, model_id, is_current, start_seq, end_seq)."""
    pres, runs = _presence(lines)
    w = Window.partitionBy("twin_id", "run_plant").orderBy("seq")
    prev_seq = F.lag("seq").over(w)
    prev_etag = F.lag("etag").over(w)
    starts = pres.withColumn(
        "is_start", prev_seq.isNull() | (prev_seq != F.col("seq") - 1) | ~F.col("etag").eqNullSafe(prev_etag)
    ).withColumn("vid", F.sum(F.col("is_start").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    v = starts.groupBy("twin_id", "run_plant", "vid").agg(
        F.min(F.struct("seq", "exported_at", "etag", "model_id")).alias("first"), F.max("seq").alias("end_seq")
    )
    nxt = runs.select(F.col("plant").alias("run_plant"), (F.col("seq") - 1).alias("end_seq"), F.col("exported_at").alias("valid_to"))
    v = v.join(nxt, ["run_plant", "end_seq"], "left")
    return v.select(
        "twin_id",
        F.col("first.exported_at").alias("valid_from"),
        "valid_to",
        F.col("first.etag").alias("etag"),
        F.col("first.model_id").alias("model_id"),
        F.col("valid_to").isNull().alias("is_current"),
        F.col("first.seq").alias("start_seq"),
        "end_seq",
        "run_plant",
    )


def twin_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per twin version with the time range it was valid."""
    return versions(X.twin_lines(spark, data_dir)).select("twin_id", "valid_from", "valid_to", "etag", "model_id", "is_current")


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twins added, removed or changed between consecutive runs of each plant."""
    pres, runs = _presence(X.twin_lines(spark, data_dir))
    r = runs.filter(F.col("previous_export_id").isNotNull()).select(
        "export_id", "previous_export_id"
    )
    cur = pres.select("export_id", "twin_id", "etag")
    prev = pres.select(F.col("export_id").alias("previous_export_id"), "twin_id", F.col("etag").alias("prev_etag"))
    a = r.join(cur, "export_id").select("export_id", "previous_export_id", "twin_id", "etag")
    b = r.join(prev, "previous_export_id").select("export_id", "previous_export_id", "twin_id", "prev_etag")
    present_now = F.col("in_now")
    present_before = F.col("in_before")
    j = a.withColumn("in_now", F.lit(True)).join(
        b.withColumn("in_before", F.lit(True)), ["export_id", "previous_export_id", "twin_id"], "full"
    )
    ch = (
        F.when(present_now.isNotNull() & present_before.isNull(), F.lit("added"))
        .when(present_now.isNull() & present_before.isNotNull(), F.lit("removed"))
        .when(~F.col("etag").eqNullSafe(F.col("prev_etag")), F.lit("changed"))
    )
    return j.select("export_id", "previous_export_id", "twin_id", ch.alias("change")).filter(F.col("change").isNotNull())


def current_table(lines: DataFrame) -> DataFrame:
    """The current-state twin table implied by a set of runs (see upsert_current_twins)."""
    cur = X.current_twins(None, None, lines)
    v = versions(lines).filter("is_current").select("twin_id", F.col("valid_from").alias("last_changed"))
    stats = lines.groupBy("twin_id").agg(
        F.min("exported_at").alias("first_seen"), F.count_distinct("etag").alias("versions")
    )
    return cur.join(stats, "twin_id").join(v, "twin_id", "left").select(
        "twin_id", "model_id", "etag", "doc", "first_seen", "last_changed", "versions"
    )


def upsert_current_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export runs merged in time order into the current twin table keyed by twin id."""
    return current_table(X.twin_lines(spark, data_dir))


class ExportLoader:
    """Incremental loader of export runs into a current twin table under ``state_dir``.

    State: ``lines/export_id=<id>`` holds the counted lines of each loaded run (written whole,
    so a repeated write of a run replaces it), ``ledger/`` records loaded export ids, and
    ``current/`` holds the table derived from all loaded runs. Runs are recorded last, after their
    lines and the new current table are written, so a load that stops before is done again.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def loaded_ids(self) -> set[int]:
        try:
            df = self.spark.read.json(self._path("ledger"))
        except Exception:
            return set()
        if "export_id" not in df.columns:
            return set()
        return {r[0] for r in df.select("export_id").distinct().collect()}

    def load(self, data_dir: str, only_ids=None) -> list[int]:
        """Load export runs not yet recorded (optionally only those in ``only_ids``); returns them."""
        lines = X.twin_lines(self.spark, data_dir)
        # Runs without a usable line are recorded too, or each load would take them for new.
        run_times = read_table(self.spark, data_dir, "twin_exports").groupBy("export_id").agg(F.min("exported_at").alias("exported_at"))
        done = self.loaded_ids()
        todo = [
            r["export_id"]
            for r in run_times.orderBy("exported_at", "export_id").collect()
            if r["export_id"] not in done and (only_ids is None or r["export_id"] in only_ids)
        ]
        if not todo:
            return []
        new = lines.filter(F.col("export_id").isin(todo)).drop("v")
        (new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("export_id").parquet(self._path("lines")))
        self.refresh(new.schema)
        self.spark.createDataFrame([(i,) for i in todo], "export_id bigint").write.mode("append").json(self._path("ledger"))
        return todo

    def lines(self, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path("lines")).withColumn("v", J.parse("doc"))

    def refresh(self, schema: StructType) -> None:
        """Derive the current table from all loaded runs into a new folder, then point to it.

        The pointer is appended last, so readers see either the previous table or the new one.
        """
        import uuid

        target = self._path(f"current/{uuid.uuid4().hex}")
        current_table(self.lines(schema)).write.parquet(target)
        self.spark.createDataFrame([(target,)], "path string").withColumn("at", F.current_timestamp()).write.mode(
            "append"
        ).json(self._path("pointer"))

    def current(self) -> DataFrame:
        latest = self.spark.read.json(self._path("pointer")).orderBy(F.col("at").desc()).first()["path"]
        return self.spark.read.parquet(latest)


def incremental_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load export runs incrementally, as a stopped and resumed job would, and return the final table.

    The first pass loads the earlier half of the runs, the second resumes with the rest, and
    a third finds nothing new and changes nothing.
    """
    loader = ExportLoader(spark, scratch_path(spark, "incremental_export_load"))
    ids = sorted(r[0] for r in read_table(spark, data_dir, "twin_exports").select("export_id").distinct().collect())
    loader.load(data_dir, only_ids=set(ids[: len(ids) // 2]))
    loader.load(data_dir)
    loader.load(data_dir)
    return loader.current()


def current_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current relationships with when each id was first seen and whether both ends are current."""
    lines = X.twin_lines(spark, data_dir)
    cur_ids = X.current_twins(spark, data_dir, lines).select("twin_id").withColumn("c", F.lit(True))
    rels = X.current_relationships(spark, data_dir, lines)
    seen = X.relationship_lines(spark, data_dir).filter("complete").groupBy("relationship_id").agg(
        F.min("exported_at").alias("first_seen")
    )
    j = rels.join(seen, "relationship_id", "left").join(
        cur_ids.select(F.col("twin_id").alias("src"), F.col("c").alias("src_current")), "src", "left"
    ).join(cur_ids.select(F.col("twin_id").alias("dst"), F.col("c").alias("dst_current")), "dst", "left")
    return j.select(
        "relationship_id", "src", "dst", "name", "first_seen",
        F.coalesce("src_current", F.lit(False)).alias("src_current"),
        F.coalesce("dst_current", F.lit(False)).alias("dst_current"),
    )

