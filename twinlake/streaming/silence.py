"""Twins that fall silent, kept up to date from the update feed read as a stream.

Every micro-batch appends its messages to ``messages/batch=<id>``, a folder that a replayed batch
overwrites as a whole, so a restart neither loses nor doubles any. Silences are derived from that
table whenever they are asked for: one that still lasts is reported without an end, and a late
message splits, shortens or cancels it at the next report. No executor keeps state between
batches, however long the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinlake.session import scratch_path
from twinlake.sources import updates as U
from twinlake.sources.tables import read_stream

SILENT_HOURS = 168


def start_message_log(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str, available_now: bool = True):
    """Start the stream that appends the feed's messages to the table under ``out_dir``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("message_id").agg(U.first_delivery().alias("m"), F.max("event_time").alias("newest"))
        first.write.mode("overwrite").parquet(f"{out_dir}/messages/batch={batch_id}")

    w = read_stream(spark, data_dir, "twin_updates").writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def silences(messages: DataFrame, newest: DataFrame, hours: int = SILENT_HOURS) -> DataFrame:
    """Gaps of more than ``hours`` between a twin's messages, and after its last one.

    ``messages`` has twin_id and event_time; the latest time in ``newest``'s only column
    is how far the feed is known. Messages are first reduced to the first and last of each twin and day, in every map task,
    so the window holds a row per active day even for a twin with much of the feed. ``hours`` must be
    at least 24, or silences within a day would be missed.
    """
    day = F.floor(F.unix_micros("event_time") / F.lit(86_400_000_000)).alias("day")
    days = messages.filter(F.col("event_time").isNotNull()).groupBy("twin_id", day).agg(
        F.min("event_time").alias("since"), F.max("event_time").alias("silent_from")
    )
    resumed = days.withColumn("resumed_at", F.lead("since").over(Window.partitionBy("twin_id").orderBy("day")))
    until = F.coalesce("resumed_at", newest.select(F.max(newest.columns[0])).scalar())
    gap = F.unix_micros(until) - F.unix_micros("silent_from")
    return resumed.filter(gap > F.lit(hours * 3_600_000_000)).select("twin_id", "silent_from", "resumed_at")


def current_silences(spark: SparkSession, out_dir: str) -> DataFrame:
    """All silences known so far, from the messages the stream has appended."""
    log = spark.read.parquet(f"{out_dir}/messages")
    return silences(U.dedupe_updates(log.select("message_id", "m.*")), log.select("newest"))


def silent_twins_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over the whole feed and return every silence of more than seven days."""
    base = scratch_path(spark, "silent_twins_stream")
    start_message_log(spark, data_dir, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return current_silences(spark, f"{base}/out")
