"""Jobs that bring several sources together: saved results, exports and the update feed.

Each function takes (spark, data_dir) and returns a DataFrame.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from twinlake.functions import json as J
from twinlake.plans.feed import FACILITY, true_spells, updates_with_location_as_of
from twinlake.session import cut_lineage, scratch_path
from twinlake.sources import exports as X
from twinlake.sources import pages as P
from twinlake.sources import updates as U
from twinlake.sources.tables import read_table

SENSORS = {"temperature": "tsens-", "co2": "co2s-", "pressure": "psens-"}


def merge_saved_results(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The newest known properties of every twin found in any saved query result, written to ``path``.

    A document is a twin, or holds twins under its top-level keys. A whole twin (with a metadata
    object) replaces all that was known of it, a partial one only the properties it has. Order is that
    of fetching; both steps are maxima, so a twin in many results is reduced before any shuffle.
    """
    good = P.good_pages(read_table(spark, data_dir, "result_pages"))
    docs = P.unpack(good, keep=("fetched_at",)).select("fetched_at", "query_id", "page_no", "pos", J.as_map("v").alias("m"))
    none = F.lit(None).cast("map<string,variant>")
    inner = F.transform(F.map_entries("m"), lambda e: F.struct(F.lit(1).alias("level"), e["key"].alias("key"), J.as_map(e["value"]).alias("m")))
    itself = F.array(F.struct(F.lit(0).alias("level"), F.lit("").alias("key"), F.coalesce("m", none).alias("m")))
    found = docs.filter("m is not null").select("fetched_at", "query_id", "page_no", "pos", F.explode(F.concat(itself, inner)).alias("o"))
    is_twin = lambda m: m.isNotNull() & J.is_string(F.try_element_at(m, F.lit("$dtId")))
    found = found.filter(is_twin(F.col("o.m"))).select(
        J.to_string(F.col("o.m")["$dtId"]).alias("twin_id"),
        F.struct("fetched_at", "query_id", "page_no", "pos", "o.level", "o.key").alias("at"),
        J.is_object(F.try_element_at("o.m", F.lit("$metadata"))).alias("whole"),
        F.col("o.m").alias("m"),
    )
    replaced = found.filter("whole").groupBy("twin_id").agg(F.max("at").alias("since"))
    values = found.select("twin_id", "at", F.explode("m").alias("property", "value"))
    values = values.filter((F.col("property") != "$dtId") & ~F.coalesce(is_twin(J.as_map("value")), F.lit(False)))
    newest = values.groupBy("twin_id", "property").agg(F.max(F.struct("at", J.to_json("value").alias("value_json"))).alias("v"))
    left = newest.join(replaced, "twin_id", "left").filter("since is null or v.at >= since")
    path = path or scratch_path(spark, "merged_results")
    left.select("twin_id", "property", "v.value_json", "v.at.fetched_at", "v.at.query_id").write.parquet(path)
    return spark.read.parquet(path)


def _plain(value):
    """A parsed JSON value in which numbers are doubles and booleans are unlike them."""
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_plain(v) for v in value]
    return str(value) if isinstance(value, bool) else ("text", value) if isinstance(value, str) else value if value is None else float(value)


@F.pandas_udf(BooleanType())
def same_nested(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether two JSON texts are the same value; null where one is missing."""
    return pd.Series([None if x is None or y is None else x == y or _plain(json.loads(x)) == _plain(json.loads(y)) for x, y in zip(a, b)], dtype="boolean")


def reconcile_feed_with_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exported property that the feed had set before, beside the feed's last value.

    Every operation is first assigned to the next export of its twin's plant and reduced to one per twin,
    path and export, in each task before the shuffle. Only the times of a plant's exports are
    broadcast; what remains of the feed is joined with the exported lines by twin.
    """
    lines = cut_lineage(X.twin_lines(spark, data_dir).select("export_id", "line_no", "exported_at", "twin_id", "doc"))
    plant = F.coalesce(X.plant_of("twin_id"), F.lit("")).alias("plant")
    times = lines.groupBy(plant).agg(F.array_sort(F.collect_set("exported_at")).alias("times"))
    ops = U.operations(spark, data_dir).select("twin_id", "path", "event_time", "message_id", "op_index", "value_json", plant)
    ops = ops.join(F.broadcast(times), "plant").withColumn("due", F.get(F.filter("times", lambda t: t >= F.col("event_time")), F.lit(0)))
    last = ops.filter("due is not null").groupBy("twin_id", "path", "due").agg(
        F.max(F.struct("event_time", "message_id", "op_index", "value_json")).alias("fed")
    )
    fed = last.groupBy("twin_id", "path").agg(F.array_sort(F.collect_list(F.struct("due", "fed"))).alias("all"))
    known = F.filter("all", lambda x: x["due"] <= F.col("exported_at"))
    rows = lines.join(fed.hint("merge"), "twin_id").withColumn("known", F.try_element_at(known, F.lit(-1))["fed"]).filter("known is not null")
    rows = rows.select(
        "export_id", "line_no", "twin_id", "path", F.col("known.value_json").alias("fed_json"), F.col("known.event_time").alias("fed_at"),
        J.follow_pointer(J.parse("doc"), J.pointer_segments("path")).alias("value"),
    ).withColumn("exported_json", J.to_json("value"))
    a, b = F.col("fed_json"), F.col("exported_json")
    number = lambda c: F.when(c.rlike("^[-0-9]"), c.try_cast("double"))
    nested = a.rlike(r"^[\[{]") & b.rlike(r"^[\[{]")
    agrees = F.when(nested, same_nested(F.when(nested, a), F.when(nested, b))).otherwise(a.eqNullSafe(b) | F.coalesce(number(a) == number(b), F.lit(False)))
    return rows.select("export_id", "line_no", "twin_id", "path", "fed_json", "fed_at", "exported_json", agrees.alias("agrees"))


def _by_day(spells: DataFrame) -> DataFrame:
    """Intervals (start and end in microseconds) cut at midnight UTC, with the ``day`` of each part."""
    day_us = F.lit(86_400_000_000)
    days = F.sequence(F.floor(F.col("start") / day_us), F.floor((F.col("end") - 1) / day_us))
    cut = spells.filter("end > start").withColumn("d", F.explode(days))
    cut = cut.withColumn("start", F.greatest("start", F.col("d") * day_us)).withColumn("end", F.least("end", (F.col("d") + 1) * day_us))
    return cut.withColumn("day", F.date_from_unix_date(F.col("d").cast("int"))).drop("d")


def air_handling_of_empty_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per air handler and day: how long it ran, and how long of that none of its rooms was occupied.

    Starts and ends of all intervals of a day are swept in order of time, with a running count of
    what is on: rooms occupied at once count once. No window holds more than one air handler's day.
    """
    # Exported lines are read for the runs, the twins and the relationships, but parsed once.
    lines = cut_lineage(X.twin_lines(spark, data_dir).drop("doc", "v"))
    twins = cut_lineage(X.current_twins(spark, data_dir, lines).select("twin_id", "model_id"))
    handlers = twins.filter(F.col("model_id") == f"{FACILITY}AirHandler;1").select(F.col("twin_id").alias("ahu_id"))
    serves = X.current_relationships(spark, data_dir, lines).filter("name = 'serves'").select(F.col("src").alias("ahu_id"), F.col("dst").alias("twin_id"))
    serves = cut_lineage(serves.distinct().join(handlers, "ahu_id", "left_semi").join(twins.select("twin_id"), "twin_id", "left_semi"))

    feed_end = read_table(spark, data_dir, "twin_updates").agg(F.max("event_time")).first()[0]
    values = U.operations(spark, data_dir).filter((F.col("kind") == "boolean") & F.col("path").isin("/running", "/occupied"))
    spells = true_spells(values.select("twin_id", "path", "event_time", "message_id", "op_index", J.to_boolean("value").alias("b")))
    end = F.unix_micros(F.coalesce("end_time", F.lit(feed_end).cast("timestamp"))).alias("end")
    spells = _by_day(cut_lineage(spells.select("twin_id", "path", F.unix_micros("start_time").alias("start"), end)))
    running = spells.filter("path = '/running'").withColumnRenamed("twin_id", "ahu_id").join(handlers, "ahu_id", "left_semi")
    occupied = spells.filter("path = '/occupied'").join(serves, "twin_id").select(*running.columns)

    is_run = F.when(F.col("path") == "/running", 1).otherwise(0)
    edges = F.array(F.struct(F.col("start").alias("t"), F.lit(1).alias("d")), F.struct(F.col("end").alias("t"), F.lit(-1).alias("d")))
    steps = running.unionByName(occupied).select("ahu_id", "day", is_run.alias("run"), F.explode(edges).alias("e"))
    steps = steps.groupBy("ahu_id", "day", "e.t").agg(F.sum(F.col("e.d") * F.col("run")).alias("run"), F.sum(F.col("e.d") * (1 - F.col("run"))).alias("occ"))
    w = Window.partitionBy("ahu_id", "day").orderBy("t")
    swept = steps.select(
        "ahu_id", "day", F.sum("run").over(w).alias("on"), F.sum("occ").over(w).alias("occupied"), (F.lead("t").over(w) - F.col("t")).alias("us")
    ).filter("on > 0")
    per_day = swept.groupBy("ahu_id", "day").agg(F.sum("us").alias("running_us"), F.coalesce(F.sum(F.expr("if(occupied = 0, us, 0)")), F.lit(0)).alias("empty_us"))
    rooms = serves.groupBy("ahu_id").agg(F.count(F.lit(1)).alias("rooms"))
    return per_day.join(rooms, "ahu_id", "left").select("ahu_id", "day", F.coalesce("rooms", F.lit(0)).cast("long").alias("rooms"), "running_us", "empty_us")


def room_conditions_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room and UTC hour: mean temperature, CO2 and pressure, share of time points occupied, and sensors heard."""
    ops = U.operations(spark, data_dir).filter((F.col("path") == "/reading") & F.col("op").isin("add", "replace"))
    x, is_true = J.to_double("value"), J.to_boolean("value").cast("double")
    by_kind = [F.when(F.col("twin_id").startswith(prefix), x).alias(name) for name, prefix in SENSORS.items()]
    ops = ops.select("message_id", *by_kind, F.when(F.col("twin_id").startswith("occs-"), is_true).alias("occupied_share"))
    measures = [*SENSORS, "occupied_share"]
    places = updates_with_location_as_of(spark, data_dir).filter("room_id is not null").select("message_id", "twin_id", "event_time", "room_id")
    hour = F.timestamp_micros(F.floor(F.unix_micros("event_time") / 3_600_000_000) * 3_600_000_000)
    usable = ops.filter(F.coalesce(*measures).isNotNull()).join(places, "message_id")
    # Sums per sensor come first, so the count of distinct sensors needs no second pass over the readings.
    per_sensor = usable.groupBy("room_id", hour.alias("hour"), "twin_id").agg(*[F.sum(m).alias(m) for m in measures], *[F.count(m).alias(f"n_{m}") for m in measures])
    means = [F.try_divide(F.sum(m), F.sum(f"n_{m}")).alias(m) for m in measures]
    return per_sensor.groupBy("room_id", "hour").agg(*means, F.count(F.lit(1)).alias("sensors"))
