"""Jobs over the update feed: deduplication, patch operations, latest values and reports.

The feed is the largest table and one chiller receives about a tenth of it, so every keyed
step here aggregates per key first (partial aggregation runs in each map task) and joins
the reduced rows afterwards, instead of shuffling raw messages of a hot twin to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinlake.functions import json as J
from twinlake.session import cut_lineage
from twinlake.sources import exports as X
from twinlake.sources import updates as U
from twinlake.sources.tables import read_table

FACILITY = "dtmi:northwind:facility:"
DEVICE_PREFIXES = ("tsens-", "co2s-", "psens-", "occs-", "meter-")
DAY_US = 86_400_000_000


# The same deduplication stated in SQL over the raw table, used by the tests as a check.
DEDUPE_UPDATES_SQL = """
SELECT message_id, twin_id, model_id, event_time, enqueued_at, patch, deliveries
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY message_id ORDER BY enqueued_at, patch, model_id IS NULL, model_id, event_time, twin_id) AS rn,
         COUNT(*) OVER (PARTITION BY message_id) AS deliveries
  FROM twin_updates
) WHERE rn = 1
"""


def dedupe_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message id: its first delivery, with the number of deliveries."""
    return U.messages(spark, data_dir)


def explode_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per valid operation of every deduplicated message."""
    return U.operations(spark, data_dir).select(
        "message_id", "op_index", "twin_id", "event_time", "op", "path", "value_json", "kind"
    )


def unreadable_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of explode_patches: messages whose patch cannot be read, with the reason."""
    return U.unreadable_patches(U.messages(spark, data_dir))


def latest_property_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest value of every (twin, property path) in the feed."""
    return U.latest_by_key(U.operations(spark, data_dir)).select(
        "twin_id", "path", "value_json", "kind", "removed", "updated_at", "message_id"
    )


def apply_updates_to_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current twin and path, the newest change made after the twin's export, with the old value.

    The latest operation per (twin, path) is found first, so the join with the current twins
    sees one row per key; if even that operation is not later than the export, no later one is.
    """
    latest = U.latest_by_key(U.operations(spark, data_dir))
    cur = X.current_twins(spark, data_dir).select("twin_id", "exported_at", "v")
    j = latest.join(cur, "twin_id").filter(F.col("updated_at") > F.col("exported_at"))
    old = J.follow_pointer("v", J.pointer_segments("path"))
    return j.select(
        "twin_id",
        "path",
        J.to_json(old).alias("old_json"),
        "value_json",
        "removed",
        "updated_at",
    )


def _buildings_of(spark, data_dir) -> DataFrame:
    from twinlake.plans.graph import Graph, _buildings_of as buildings_of

    return buildings_of(Graph(spark, data_dir))


def fault_rate_by_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per building, the share of device readings reported as FAULT."""
    ops = U.operations_at(spark, data_dir, "/reading").filter(F.col("op").isin("add", "replace"))
    # Only the JSON string FAULT reads so as text.
    fault = F.col("value").try_cast("string") == "FAULT"
    per_twin = ops.groupBy("twin_id").agg(
        F.count(F.lit(1)).alias("readings"), F.count(F.when(fault, 1)).alias("faults")
    )
    j = per_twin.join(_buildings_of(spark, data_dir), "twin_id")
    out = j.groupBy("building_id").agg(
        F.count(F.lit(1)).alias("devices"), F.sum("readings").alias("readings"), F.sum("faults").alias("faults")
    )
    return out.select(
        "building_id",
        "devices",
        F.col("readings").cast("long").alias("readings"),
        F.col("faults").cast("long").alias("faults"),
        (F.col("faults") / F.col("readings")).cast("double").alias("fault_rate"),
    )


def energy_by_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy per building: the sum over its meters of each meter's daily max minus min."""
    ops = U.operations_at(spark, data_dir, "/reading").filter(F.col("twin_id").startswith("meter-") & (F.col("kind") == "double"))
    v = J.to_double("value")
    per_day = ops.groupBy("twin_id", J.utc_date("event_time").alias("day")).agg((F.max(v) - F.min(v)).alias("use"))
    j = per_day.join(_buildings_of(spark, data_dir), "twin_id")
    return j.groupBy("building_id", "day").agg(
        F.count(F.lit(1)).alias("meters"), F.sum("use").cast("double").alias("kwh")
    )


def reading_anomalies(spark: SparkSession, data_dir: str, z_limit: float = 4.0, min_n: int = 30) -> DataFrame:
    """Numeric updates more than ``z_limit`` population standard deviations from their series mean.

    The numbers are read for the means and again to be compared with them, so they are kept as a table.
    """
    ops = U.operations(spark, data_dir).filter(F.col("kind") == "double")
    ops = cut_lineage(ops.select("message_id", "op_index", "twin_id", "path", "event_time", J.to_double("value").alias("x")))
    stats = ops.groupBy("twin_id", "path").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd")
    ).filter((F.col("n") >= min_n) & (F.col("sd") > 0))
    j = ops.join(stats, ["twin_id", "path"])
    z = (F.col("x") - F.col("mean")) / F.col("sd")
    return j.filter(F.abs(F.col("x") - F.col("mean")) > F.lit(z_limit) * F.col("sd")).select(
        "message_id", "op_index", "twin_id", "path", "event_time", F.col("x").alias("value"), z.alias("z")
    )


def approx_distinct_twins_per_model(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per model: exact distinct messages and a HyperLogLog++ estimate of distinct twins.

    The two are counted apart: beside an exact distinct count, Spark would keep a sketch of the
    twins for every message instead of one per model.
    """
    u = read_table(spark, data_dir, "twin_updates").filter(F.col("model_id").isNotNull())
    messages = u.groupBy("model_id").agg(F.count_distinct("message_id").alias("exact_messages"))
    twins = u.groupBy("model_id").agg(F.approx_count_distinct("twin_id", rsd).cast("double").alias("twins_estimate"))
    return messages.join(twins, "model_id")


def approx_reading_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per model: count, and approximate p50, p95 and p99 of numeric readings (rank error 1/accuracy)."""
    ops = U.operations_at(spark, data_dir, "/reading").filter((F.col("kind") == "double") & F.col("model_id").isNotNull())
    q = F.percentile_approx(J.to_double("value"), [0.5, 0.95, 0.99], accuracy)
    g = ops.groupBy("model_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("model_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


# Lateness per UTC day stated in SQL over the raw table, used by the tests as a check.
LATE_UPDATE_REPORT_SQL = """
WITH m AS (
  SELECT *, COUNT(*) OVER (PARTITION BY message_id) AS deliveries,
         ROW_NUMBER() OVER (PARTITION BY message_id ORDER BY enqueued_at, patch, model_id IS NULL, model_id, event_time, twin_id) AS rn
  FROM twin_updates
), d AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS day,
         (epoch_us(enqueued_at) - epoch_us(event_time)) / 1e6 AS lateness, deliveries
  FROM m WHERE rn = 1
)
SELECT day, COUNT(*) AS messages, COUNT(*) FILTER (WHERE lateness > 60) AS late_1m,
       COUNT(*) FILTER (WHERE lateness > 3600) AS late_1h, MAX(lateness) AS max_lateness_s,
       COUNT(*) FILTER (WHERE deliveries > 1) AS redelivered
FROM d GROUP BY day
"""


def late_update_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of the change: messages, how many arrived late, the worst delay and redeliveries."""
    m = U.messages(spark, data_dir)
    lateness = (F.unix_micros("enqueued_at") - F.unix_micros("event_time")) / F.lit(1e6)
    return m.groupBy(J.utc_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(lateness > 60, 1)).alias("late_1m"),
        F.count(F.when(lateness > 3600, 1)).alias("late_1h"),
        F.max(lateness).cast("double").alias("max_lateness_s"),
        F.count(F.when(F.col("deliveries") > 1, 1)).alias("redelivered"),
    )


def true_spells(values: DataFrame) -> DataFrame:
    """Intervals during which a series of booleans is true, with the number of true values in each.

    ``values`` has twin_id, path, event_time, message_id, op_index and the value ``b``; an interval
    without a later false has no end_time. Each series is cut into UTC days: a day's last value is found
    by aggregation, and the value before each day comes from a window over days (one row per series
    and day), so no window ever holds a busy series' whole history. Within a day, a window over that
    day's updates marks where intervals start; they are then stitched across days. The values are
    read for each of these steps, so they are kept as a table.
    """
    occ = cut_lineage(values).withColumn("day", J.utc_date("event_time"))
    order = F.struct("event_time", "message_id", "op_index")
    last_of_day = occ.groupBy("twin_id", "path", "day").agg(F.max_by("b", order).alias("last_b"))
    wd = Window.partitionBy("twin_id", "path").orderBy("day")
    prev_day = last_of_day.withColumn("before", F.lag("last_b").over(wd)).select("twin_id", "path", "day", "before")
    w = Window.partitionBy("twin_id", "path", "day").orderBy("event_time", "message_id", "op_index")
    marked = occ.join(prev_day, ["twin_id", "path", "day"]).withColumn(
        "prev", F.coalesce(F.lag("b").over(w), F.when(F.row_number().over(w) == 1, F.col("before")))
    )
    marked = marked.withColumn("start", F.col("b") & ~F.coalesce(F.col("prev"), F.lit(False)))
    # Each row belongs to the latest start at or before it: a running max within the day,
    # or else the latest start of an earlier day.
    key = F.struct("event_time", "message_id", "op_index")
    marked = marked.withColumn("k", key)
    day_start = marked.withColumn(
        "last_start", F.max(F.when(F.col("start"), F.col("k"))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    # Carry the latest start of earlier days into each day.
    day_summary = marked.groupBy("twin_id", "path", "day").agg(F.max(F.when(F.col("start"), F.col("k"))).alias("ds"))
    carry = day_summary.withColumn(
        "carry", F.max("ds").over(wd.rowsBetween(Window.unboundedPreceding, -1))
    ).select("twin_id", "path", "day", "carry")
    rows = day_start.join(carry, ["twin_id", "path", "day"]).withColumn(
        "sess", F.coalesce(F.col("last_start"), F.col("carry"))
    ).filter(F.col("sess").isNotNull())
    per = rows.groupBy("twin_id", "path", "sess").agg(
        F.count(F.when(F.col("b"), 1)).alias("updates"),
        F.min(F.when(~F.col("b"), F.col("k"))).alias("first_false"),
    )
    return per.select(
        "twin_id",
        "path",
        F.col("sess.event_time").alias("start_time"),
        F.col("first_false.event_time").alias("end_time"),
        "updates",
    )


def occupancy_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intervals during which a room or occupancy sensor reported occupied."""
    ops = U.operations(spark, data_dir)
    occ = ops.filter(
        (F.col("kind") == "boolean")
        & ((F.col("path") == "/occupied") | (F.col("twin_id").startswith("occs-") & (F.col("path") == "/reading")))
    )
    return true_spells(occ.select("twin_id", "path", "event_time", "message_id", "op_index", J.to_boolean("value").alias("b")))


def updates_for_unknown_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages addressed to twin ids that no export has ever contained, per twin id."""
    return _unknown_messages(spark, data_dir).groupBy("twin_id").agg(
        F.count(F.lit(1)).alias("messages"), F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event")
    )


def _unknown_messages(spark, data_dir) -> DataFrame:
    known = X.twin_lines(spark, data_dir).select("twin_id").distinct()
    return U.messages(spark, data_dir).join(known, "twin_id", "left_anti")


def daily_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each numeric series resampled to one value per UTC day, carrying the last value forward.

    The last operation of each (series, day) is found by aggregation; a window over those
    daily rows (at most one per day of the series) finds the first day with a number and the next
    day with an operation, and each daily value is repeated over the days until then. No grid is
    joined. The last day is that of the whole feed, messages without an operation included.
    """
    end_day = read_table(spark, data_dir, "twin_updates").agg(J.utc_date(F.max("event_time"))).first()[0]
    number = F.col("kind") == "double"
    order = F.struct("event_time", "message_id", "op_index")
    daily = U.operations(spark, data_dir).groupBy("twin_id", "path", J.utc_date("event_time").alias("day")).agg(
        F.max_by(F.when(number, J.to_double("value")), order).alias("x"), F.max(F.coalesce(number, F.lit(False))).alias("has_number")
    )
    series = Window.partitionBy("twin_id", "path")
    until = F.date_sub(F.coalesce(F.lead("day").over(series.orderBy("day")), F.date_add(F.lit(end_day).cast("date"), 1)), 1)
    first_day = F.min(F.when(F.col("has_number"), F.col("day"))).over(series)
    spans = daily.select("twin_id", "path", "day", until.alias("until"), "x", first_day.alias("first_day"))
    spans = spans.filter(F.col("day") >= F.col("first_day"))
    return spans.select("twin_id", "path", F.explode(F.sequence("day", "until")).alias("day"), F.col("x").alias("value"))


def top_k_busiest_twins(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per UTC day, the ``k`` twins that received the most messages, with their share of the day."""
    m = U.messages(spark, data_dir).withColumn("day", J.utc_date("event_time"))
    per = m.groupBy("day", "twin_id").agg(F.count(F.lit(1)).alias("messages"))
    totals = per.groupBy("day").agg(F.sum("messages").alias("total"))
    w = Window.partitionBy("day").orderBy(F.col("messages").desc(), F.col("twin_id").asc())
    # A row_number filter with a literal bound keeps k rows per day in each task before the shuffle.
    top = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.join(totals, "day").select(
        "day", F.col("rank").cast("int"), "twin_id", "messages", (F.col("messages") / F.col("total")).cast("double").alias("share")
    )


def forecast_property_values(spark: SparkSession, data_dir: str, path: str = "/reading") -> DataFrame:
    """Next-day forecast of each sensor's numeric readings from its daily means.

    Per series: daily means, then a least-squares line over day number (``regr_slope`` and
    ``regr_intercept`` aggregate without collecting the history anywhere), blended with the
    mean of the last seven days. The daily means are kept as a table, since both steps read them.
    Columns: twin_id, path, day (the forecast day), days used, last_mean, trend_forecast, forecast.
    """
    ops = U.operations(spark, data_dir).filter(
        (F.col("kind") == "double") & (F.col("path") == path) & F.col("twin_id").rlike("^(tsens|co2s|psens|meter)-")
    )
    daily = ops.groupBy("twin_id", "path", J.utc_date("event_time").alias("day")).agg(F.avg(J.to_double("value")).alias("mean"))
    daily = cut_lineage(daily).withColumn("d", F.unix_date("day").cast("double"))
    g = daily.groupBy("twin_id", "path").agg(
        F.count(F.lit(1)).alias("days"),
        F.max("day").alias("last_day"),
        F.regr_slope("mean", "d").alias("slope"),
        F.regr_intercept("mean", "d").alias("intercept"),
        F.max_by("mean", "day").alias("last_mean"),
    )
    recent = daily.join(g.select("twin_id", "path", "last_day"), ["twin_id", "path"]).filter(
        F.datediff("last_day", "day") < 7
    ).groupBy("twin_id", "path").agg(F.avg("mean").alias("week_mean"))
    j = g.join(recent, ["twin_id", "path"])
    nxt = F.date_add("last_day", 1)
    trend = F.when(F.col("slope").isNotNull(), F.col("intercept") + F.col("slope") * F.unix_date(nxt).cast("double"))
    forecast = F.when(trend.isNotNull() & (F.col("days") >= 7), (trend + F.col("week_mean")) / 2).otherwise(F.col("week_mean"))
    return j.select(
        "twin_id", "path", nxt.alias("day"), "days", "last_mean", trend.alias("trend_forecast"), forecast.alias("forecast")
    )


def updates_with_location_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device update with the room its device was located in, as of the latest earlier export.

    An as-of join without pairing every message with every run: each plant's runs become
    validity intervals [exported_at, next run), the intervals are cut into UTC days, and a
    message joins on (plant, day) with at most a few interval rows before the time filter.
    """
    m = U.messages(spark, data_dir).filter(F.col("twin_id").rlike("^(tsens|co2s|psens|occs|meter)-"))
    m = m.withColumn("plant", F.substring(F.col("twin_id"), F.instr(F.col("twin_id"), "-") + 1, 2))
    rl = X.relationship_lines(spark, data_dir)
    counted = rl.filter("complete")
    per_run_plant = counted.groupBy("export_id", X.plant_of("src").alias("plant")).agg(
        F.count(F.lit(1)).alias("n"), F.first("exported_at").alias("exported_at")
    )
    runs = per_run_plant.groupBy("export_id").agg(
        F.max_by("plant", F.struct("n", "plant")).alias("plant"), F.first("exported_at").alias("exported_at")
    )
    w = Window.partitionBy("plant").orderBy("exported_at", "export_id")
    iv = runs.withColumn("valid_to", F.lead("exported_at").over(w))
    iv_days = _interval_days(iv, read_table(spark, data_dir, "twin_updates"))
    mm = m.withColumn("day", J.utc_date("event_time"))
    ivd = iv_days.select(
        F.col("plant").alias("iv_plant"), F.col("day").alias("iv_day"), "export_id", "exported_at", "valid_to"
    )
    cond = (
        (mm["plant"] == ivd["iv_plant"])
        & (mm["day"] == ivd["iv_day"])
        & (ivd["exported_at"] <= mm["event_time"])
        & (ivd["valid_to"].isNull() | (mm["event_time"] < ivd["valid_to"]))
    )
    mj = mm.join(ivd, cond, "left")
    best = mj.groupBy("message_id").agg(
        F.first("twin_id").alias("twin_id"),
        F.first("event_time").alias("event_time"),
        F.max(F.struct("exported_at", "export_id")).alias("run"),
    )
    best = best.select("message_id", "twin_id", "event_time", F.col("run.export_id").alias("export_id"))
    located = counted.filter(F.col("name") == "locatedIn").groupBy("export_id", F.col("src").alias("twin_id")).agg(
        F.min("dst").alias("room_id")
    )
    return best.join(located, ["export_id", "twin_id"], "left").select("message_id", "twin_id", "event_time", "export_id", "room_id")


def _interval_days(iv: DataFrame, updates: DataFrame) -> DataFrame:
    """Validity intervals of runs cut into the UTC days they cover.

    The last run of a plant is open-ended; it is cut up to the last day of the feed, a single
    value read once. It comes from the feed as saved: days without a first delivery match no message.
    """
    last = updates.agg(F.max("event_time").alias("t")).first()["t"]
    end = F.coalesce(J.utc_date("valid_to"), J.utc_date(F.lit(last).cast("timestamp")) if last is not None else J.utc_date("exported_at"))
    end = F.greatest(end, J.utc_date("exported_at"))
    return iv.withColumn("day", F.explode(F.sequence(J.utc_date("exported_at"), end)))
