"""Streaming ingestion of saved result pages into an append-only document table.

Each micro-batch writes three things under the job's folder, each into a folder named by the
batch id and overwritten as a whole, so a batch replayed after a restart replaces its own
output instead of adding to it:

* ``attempts/``: every status-200 response (query_id, page_no, attempt, good);
* ``documents/``: the documents of good responses, tagged with their attempt;
* ``quarantine/``: bad responses with their reason and body.

Progress is kept in a Structured Streaming checkpoint. The current document table is a view
over the append-only folders: for each page, the documents of its highest status-200 attempt,
and none when that attempt was damaged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlake.session import scratch_path
from twinlake.sources import pages as P
from twinlake.sources.tables import read_stream


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        d = P.distinct_responses(batch)
        checked = d.withColumn("reason", P.page_problem("http_status", "body"))
        checked.filter(F.col("reason").isNotNull()).select(
            "query_id", "page_no", "attempt", "http_status", "reason", "body"
        ).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        ok200 = checked.filter(F.col("http_status") == 200)
        ok200.select("query_id", "page_no", "attempt", F.col("reason").isNull().alias("good")).write.mode("overwrite").parquet(
            f"{out_dir}/attempts/batch={batch_id}"
        )
        good = ok200.filter(F.col("reason").isNull()).select("query_id", "page_no", "attempt", "body")
        docs = P.unpack(good, keep=("attempt",))
        docs.select("query_id", "page_no", "attempt", "pos", "doc").write.mode("overwrite").parquet(
            f"{out_dir}/documents/batch={batch_id}"
        )

    return write


def start_ingest(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str, available_now: bool = True):
    """Start (or resume) the stream from ``source_dir`` (the table folder)."""
    stream = read_stream(spark, data_dir, "result_pages")
    w = stream.writeStream.foreachBatch(_write_batch(out_dir)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def current_documents(spark: SparkSession, out_dir: str) -> DataFrame:
    """The document table as of now: the highest status-200 attempt of each page, if it was good."""
    attempts = spark.read.parquet(f"{out_dir}/attempts")
    best = attempts.groupBy("query_id", "page_no").agg(F.max(F.struct("attempt", "good")).alias("b")).filter(
        F.col("b.good")
    ).select("query_id", "page_no", F.col("b.attempt").alias("attempt"))
    docs = spark.read.parquet(f"{out_dir}/documents").drop("batch").distinct()
    return docs.join(best, ["query_id", "page_no", "attempt"]).select("query_id", "page_no", "pos", "doc")


def ingest_pages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read result_pages as a stream into the document table and return the table at the end."""
    base = scratch_path(spark, "ingest_pages_stream")
    q = start_ingest(spark, data_dir, f"{base}/out", f"{base}/checkpoint")
    q.awaitTermination()
    return current_documents(spark, f"{base}/out")
