"""Query schemas that grow with the saved pages, without reading any page twice.

The pages are read as a stream, whose checkpoint remembers which files are done. Each batch is
reduced to a profile: per page, path and kind of value, how many documents hold one and where the
first is. The schemas are derived from the saved profiles alone, which are far smaller than
the pages. Profiles stay apart by page and attempt, so a page saved again replaces what its earlier
response added, and neither the order of arrival nor the cut into runs changes a schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlake.operators import schema as S
from twinlake.operators.walk import walk
from twinlake.session import scratch_path
from twinlake.sources import pages as P
from twinlake.sources.tables import read_stream

RESPONSE = ["query_id", "page_no", "attempt"]


def profile_new_pages(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str) -> None:
    """Add the profile of all pages that no earlier run has read to the one under ``out_dir``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = P.dedupe_attempts(batch)
        # Responses are listed apart from their documents: one without documents also replaces earlier ones.
        kept.select(*RESPONSE, "fetched_at").write.mode("overwrite").parquet(f"{out_dir}/responses/batch={batch_id}")
        docs = P.unpack(P.good_pages(batch), keep=["attempt"]).persist()
        found = S.profile(walk(docs, keep=[*RESPONSE, "pos"]), RESPONSE, ["page_no", "pos"])
        found.write.mode("overwrite").parquet(f"{out_dir}/profile/batch={batch_id}")
        docs.unpersist()

    pages = read_stream(spark, data_dir, "result_pages").writeStream.foreachBatch(write)
    pages.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def profiled_schemas(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each query's leaf columns by the saved profile, with their documents and when they first came.

    Columns: query_id, column_path, spark_type, documents, added_at.
    """
    responses = spark.read.parquet(f"{out_dir}/responses").groupBy("query_id", "page_no").agg(
        F.max(F.struct("attempt", "fetched_at")).alias("r")
    ).select("query_id", "page_no", "r.*")
    # A response saved twice may have been profiled in two batches, with equal results.
    pages = spark.read.parquet(f"{out_dir}/profile").drop("batch").distinct().join(responses, RESPONSE)
    merged = pages.groupBy("query_id", "path", "kind").agg(
        F.sum("n").alias("documents"), F.min("first").alias("first"), F.min("fetched_at").alias("added_at")
    )
    columns = S.split_conflicts(S.tolerant_profile(merged, ["query_id"]), ["query_id"])
    return columns.filter(F.col("kind") != "struct").select(
        "query_id", "column_path", F.col("kind").alias("spark_type"), "documents", "added_at"
    )


def growing_query_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all saved pages and return each query's schema; see ``profile_new_pages`` for later runs."""
    base = scratch_path(spark, "growing_query_schemas")
    profile_new_pages(spark, data_dir, f"{base}/out", f"{base}/checkpoint")
    return profiled_schemas(spark, f"{base}/out")
