"""Saved HTTP responses of paged twin queries, and the documents they hold.

A page body is ``{"value": [document, ...], "continuationToken": token-or-null}``. Failed
attempts, repeated saves and damaged bodies are set aside rather than failing a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlake.functions import json as J
from twinlake.sources.tables import read_table


def page_problem(http_status, body) -> F.Column:
    """First reason a saved response cannot be unpacked, or NULL for a good page."""
    b = J.col_(body)

    def unusable(v):
        # Only an object has a value under a key.
        value = J.get_key(v, "value")
        return F.when(v.isNull(), J.json_problem(b, v)).when(value.isNull(), F.lit("no_value")).when(~J.is_array(value), F.lit("value_not_array"))

    return F.when(J.col_(http_status) != 200, F.lit("http_error")).otherwise(J.once(J.parse(b), unusable))


def distinct_responses(pages: DataFrame) -> DataFrame:
    """Repeated identical saves once; rows equal in (query_id, page_no, attempt) are copies."""
    return pages.groupBy("query_id", "page_no", "attempt").agg(
        *[F.first(c).alias(c) for c in ("http_status", "fetched_at", "request_token", "continuation_token", "body")],
        F.count(F.lit(1)).alias("copies"),
    )


def quarantine_pages(pages: DataFrame) -> DataFrame:
    """Bad responses, one row per (query_id, page_no, attempt), with the reason and body."""
    d = distinct_responses(pages)
    return d.withColumn("reason", page_problem("http_status", "body")).filter(F.col("reason").isNotNull())


def dedupe_attempts(pages: DataFrame) -> DataFrame:
    """One usable response per (query_id, page_no): the status-200 row with the highest attempt."""
    best = pages.filter(F.col("http_status") == 200).groupBy("query_id", "page_no").agg(
        F.max(F.struct("attempt", "fetched_at", "request_token", "continuation_token", "body")).alias("r")
    )
    return best.select(
        "query_id",
        "page_no",
        F.col("r.attempt").alias("attempt"),
        F.col("r.fetched_at").alias("fetched_at"),
        F.col("r.request_token").alias("request_token"),
        F.col("r.continuation_token").alias("continuation_token"),
        F.col("r.body").alias("body"),
    )


def good_pages(pages: DataFrame) -> DataFrame:
    """Kept responses whose body unpacks."""
    kept = dedupe_attempts(pages)
    return kept.filter(page_problem(F.lit(200), "body").isNull())


def unpack(good: DataFrame, keep=()) -> DataFrame:
    """One row per element of each page's ``value`` array, in order; an empty array adds none.

    Columns: query_id, page_no, ``keep`` columns, pos, doc (JSON text), v (variant).
    """
    arr = J.as_array(J.get_key(J.parse("body"), "value"))
    rows = good.select("query_id", "page_no", *keep, F.posexplode(arr).alias("pos", "v"))
    return rows.select(
        "query_id", "page_no", *keep, F.col("pos").cast("int").alias("pos"), J.to_json("v").alias("doc"), "v"
    )


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of all good saved pages."""
    return unpack(good_pages(read_table(spark, data_dir, "result_pages")))
