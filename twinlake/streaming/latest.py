"""Latest twin property values maintained from the update feed read as a stream.

The stream keeps the first delivery of every message in its checkpointed state. That is a
minimum, so it depends neither on the order of deliveries nor on how batches are cut. Every
micro-batch appends the messages it changed to ``changes/batch=<id>`` (overwritten as a whole on
replay). A message's earliest entry there counts, and the newest operation per key is the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinlake.session import scratch_path, state_on_disk
from twinlake.sources import updates as U
from twinlake.sources.tables import read_stream

def start_latest(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str, available_now: bool = True):
    stream = read_stream(spark, data_dir, "twin_updates")
    agg = stream.groupBy("message_id").agg(U.first_delivery().alias("m")).select("message_id", "m.*")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/changes/batch={batch_id}")

    w = agg.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    with state_on_disk(spark):
        return w.start()


def current_values(spark: SparkSession, out_dir: str) -> DataFrame:
    messages = U.dedupe_updates(spark.read.parquet(f"{out_dir}/changes"))
    return U.latest_by_key(U.explode_operations(messages)).drop("op_index", "op")


def latest_property_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over the whole feed and return the latest values table."""
    base = scratch_path(spark, "latest_property_stream")
    q = start_latest(spark, data_dir, f"{base}/out", f"{base}/checkpoint")
    q.awaitTermination()
    return current_values(spark, f"{base}/out")
