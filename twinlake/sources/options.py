"""Checks of saved reader options, made before any request is sent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SAMPLE_LIMIT = 30
MIN_SAMPLE_LIMIT = 1
MAX_SAMPLE_LIMIT = 100


def _blank(c) -> F.Column:
    return F.col(c).isNull() | F.col(c).rlike(r"^\s*$")


def validate_options(queries: DataFrame) -> DataFrame:
    """Every reason each saved query would be rejected, in a fixed order.

    Columns: query_id, ok, reasons (array<string>, empty when valid), effective_limit.
    """
    endpoint = F.col("endpoint")
    scheme = F.try_parse_url(endpoint, F.lit("PROTOCOL"))
    host = F.try_parse_url(endpoint, F.lit("HOST"))
    bad_endpoint = ~_blank("endpoint") & ~(
        F.coalesce(F.lower(scheme) == "https", F.lit(False)) & F.coalesce(F.length(host) > 0, F.lit(False))
    )
    limit = F.col("sample_limit")
    checks = [
        ("missing_tenant_id", _blank("tenant_id")),
        ("missing_client_id", _blank("client_id")),
        ("missing_secret", _blank("secret_name")),
        ("missing_endpoint", _blank("endpoint")),
        ("bad_endpoint", bad_endpoint),
        ("missing_query", F.col("query_text").isNull()),
        ("blank_query", F.col("query_text").isNotNull() & _blank("query_text")),
        ("bad_limit", limit.isNotNull() & ((limit < MIN_SAMPLE_LIMIT) | (limit > MAX_SAMPLE_LIMIT))),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    return queries.select(
        "query_id",
        reasons.alias("reasons"),
        F.coalesce(limit, F.lit(DEFAULT_SAMPLE_LIMIT)).cast("int").alias("effective_limit"),
    ).select("query_id", (F.size("reasons") == 0).alias("ok"), "reasons", "effective_limit")
