"""A sink that writes many typed Parquet tables in one job, one per saved query, and reads them back.

Every query has a schema of its own, so no single Spark writer fits them all, and a job per query
would not scale to many queries. Here a task gets saved pages sorted by query and writes each
query's documents to Parquet files with that query's nested columns. Files appear in the tables
only when the whole job has succeeded::

    spark.dataSource.register(TypedTablesSink)
    pages.write.format("typedtables").mode("append").save("/data/typed")
    spark.read.parquet("/data/typed/query_id=7")
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from twinlake.operators import plain

PAGES = "query_id long, page_no long, columns string, body string"
ARROW = {"double": pa.float64(), "boolean": pa.bool_(), "timestamp": pa.timestamp("us", "UTC"), "string": pa.string()}
# Documents in memory at once, and in one file.
CHUNK, FILE = 10_000, 500_000


def column_tree(leaves: list[dict]) -> list[tuple]:
    """Columns as ``plain.decode`` takes them, from leaves with a column_path, source_path and spark_type."""
    tree: dict = {}
    for leaf in leaves:
        at = tree
        for name, key in zip(leaf["column_path"][:-1], leaf["source_path"]):
            at = at.setdefault((name, key), {})
        at[leaf["column_path"][-1], leaf["source_path"][-1]] = leaf["spark_type"]
    as_list = lambda t: [(name, key, as_list(v) if isinstance(v, dict) else v) for (name, key), v in t.items()]
    return as_list(tree)


def arrow_type(column_type) -> pa.DataType:
    return pa.struct([(name, arrow_type(t)) for name, _, t in column_type]) if isinstance(column_type, list) else ARROW[column_type]


def spark_type(column_type) -> T.DataType:
    """The same columns as a schema whose fields remember the keys they are read from."""
    if not isinstance(column_type, list):
        return plain.TYPES[column_type]
    return T.StructType([T.StructField(name, spark_type(t), True, {"source_key": key}) for name, key, t in column_type])


def free_name(names: list[str]) -> str:
    """A name for a document's place that no column has."""
    return "_row" + "_" * sum(n.startswith("_row") for n in names)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that all executors see, and the folder's path there."""
    return fs.FileSystem.from_uri(path[5:] if path.startswith("file:/") and not path.startswith("file://") else path)


@dataclass
class Written(WriterCommitMessage):
    files: list[tuple[str, str]]


class TypedTablesWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path
        self.staging = f"{path}/_staging-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, out, table, rows = [], None, None, 0
        system, staging = file_system(self.staging)
        system.create_dir(staging)
        for batch in iterator:
            for page in batch.to_pylist():
                if out is None or page["query_id"] != table or rows >= FILE:
                    if out is not None:
                        out.close()
                    table, rows = page["query_id"], 0
                    cols = column_tree(json.loads(page["columns"]))
                    place = free_name([c[0] for c in cols])
                    schema = pa.schema([(place, pa.struct([("page_no", pa.int64()), ("pos", pa.int32())])), *arrow_type(cols)])
                    name = f"{uuid.uuid4().hex}.parquet"
                    files.append((name, f"query_id={table}"))
                    out = pq.ParquetWriter(f"{staging}/{name}", schema, filesystem=system)
                docs = json.loads(page["body"])["value"]
                for at in range(0, len(docs), CHUNK):
                    decoded = [{place: {"page_no": page["page_no"], "pos": at + i}, **plain.decode(cols, d)} for i, d in enumerate(docs[at : at + CHUNK])]
                    out.write_table(pa.Table.from_pylist(decoded, schema))
                rows += len(docs)
        if out is not None:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        system, path = file_system(self.path)
        _, staging = file_system(self.staging)
        system.create_dir(path)
        for name, table in [f for m in messages if m for f in m.files]:
            system.create_dir(f"{path}/{table}")
            system.move(f"{staging}/{name}", f"{path}/{table}/{name}")

    def abort(self, messages: list[Written | None]) -> None:
        """Nothing to undo: files outside the tables' folders are never read."""


class TypedTablesSink(DataSource):
    """Short name ``typedtables``; rows as in ``PAGES``, sorted by query within each partition."""

    @classmethod
    def name(cls):
        return "typedtables"

    def writer(self, schema, overwrite):
        return TypedTablesWriter(self.options["path"])

    def __repr__(self):
        return "TypedTablesSink()"


def write_tables(pages: DataFrame, leaves: DataFrame, path: str) -> None:
    """Write all documents of ``pages`` (query_id, page_no, body), one typed table per query with ``leaves``.

    ``leaves`` has query_id, column_path, source_path and spark_type per column. Pages are dealt by
    range, so a query with a large share of them is written by many tasks. Decoding takes far longer than
    the size of the pages suggests, so Spark may not merge these tasks into a few.
    """
    pages.sparkSession.dataSource.register(TypedTablesSink)
    leaf = F.struct("column_path", "source_path", "spark_type")
    schemas = leaves.groupBy("query_id").agg(F.to_json(F.array_sort(F.collect_list(leaf))).alias("columns"))
    rows = pages.join(schemas, "query_id").select("query_id", "page_no", "columns", "body")
    rows = rows.repartitionByRange(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), "query_id", "page_no").sortWithinPartitions("query_id", "page_no")
    rows.write.format("typedtables").mode("append").save(path)


def row_json(row: dict) -> str:
    """A typed row as JSON text, without nulls and empty objects, and timestamps in UTC."""

    def plain_value(v):
        if isinstance(v, dict):
            return {k: w for k, x in v.items() if (w := plain_value(x)) not in (None, {})}
        return v.replace(tzinfo=None).isoformat(timespec="microseconds") + "Z" if isinstance(v, datetime) else v

    return json.dumps(plain_value(row), ensure_ascii=False)


def json_rows(part: pa.RecordBatch, query_id=None) -> pa.RecordBatch:
    """Typed rows with their place in the first column, as place and JSON text."""
    place = part.column(0)
    query = place.field("query_id") if query_id is None else pa.array([query_id] * len(part), pa.int64())
    docs = [row_json(r) for r in part.select(part.schema.names[1:]).to_pylist()]
    return pa.RecordBatch.from_arrays([query, place.field("page_no"), place.field("pos"), pa.array(docs, pa.string())], ["query_id", "page_no", "pos", "row_json"])


ROWS = "query_id long, page_no long, pos int, row_json string"


def read_tables(spark: SparkSession, path: str) -> DataFrame:
    """Rows of all typed tables under ``path``, each as JSON text by column name."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (f for b in batches for f in b.to_pylist()):
            for part in pq.ParquetFile(pa.BufferReader(file["content"])).iter_batches(CHUNK):
                yield json_rows(part, file["query_id"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(path)
    table = F.regexp_extract("path", r"query_id=(-?\d+)/[^/]*$", 1)
    files = files.filter(table != "").select(table.cast("long").alias("query_id"), "content")
    return files.mapInArrow(rows, ROWS)
