"""Readers for the raw twin tables, one Parquet folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "twin_models",
    "twin_queries",
    "result_pages",
    "twin_exports",
    "relationship_exports",
    "twin_updates",
)

SCHEMAS = {
    "twin_models": "model_id string, display_name string, version int, extends_model string, contents string, uploaded_at timestamp",
    "twin_queries": "query_id bigint, submitted_at timestamp, endpoint string, tenant_id string, client_id string, "
    "secret_name string, query_text string, sample_limit int, user_schema string",
    "result_pages": "query_id bigint, page_no bigint, attempt int, http_status int, fetched_at timestamp, "
    "request_token string, continuation_token string, body string",
    "twin_exports": "export_id bigint, line_no bigint, exported_at timestamp, doc string",
    "relationship_exports": "export_id bigint, line_no bigint, exported_at timestamp, doc string",
    "twin_updates": "message_id bigint, twin_id string, model_id string, event_time timestamp, enqueued_at timestamp, patch string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema, so scans prune columns and push filters."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str, bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Read one table as a stream of its Parquet files, with its declared schema.

    A batch takes files of ``bytes_per_trigger`` in all, or a single larger one. A backlog of many small
    files is thus read in few batches, each of which has a fixed cost.

    A table is normally a folder of files; a table saved as one file is read from its parent
    folder with a file-name filter, since a file stream watches folders.
    """
    import os

    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", bytes_per_trigger)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
