"""Jobs over saved query pages: paging health, unpacking, schema discovery and typed reads.

Each function takes (spark, data_dir) and returns a DataFrame; ``data_dir`` holds the raw
tables as ``<name>.parquet``.
"""

from __future__ import annotations

from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinlake.functions import json as J
from twinlake.operators import schema as S
from twinlake.operators.decode import ddl_leaves, decode_value, field_key
from twinlake.operators.walk import walk
from twinlake.sources import pages as P
from twinlake.sources.options import validate_options
from twinlake.session import cut_lineage, scratch_path
from twinlake.sources.replay import replay
from twinlake.sources.tables import read_table
from twinlake.sources.typed_tables import ROWS, column_tree, free_name, json_rows, read_tables, spark_type, write_tables

DOC_KEYS = ("query_id", "page_no", "pos")
# Declared schemas that the driver parses and holds at once.
SCHEMA_TEXTS = 10_000


def _pages(spark, data_dir):
    return read_table(spark, data_dir, "result_pages")


def quarantine_bad_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved responses that cannot be unpacked, with the first reason that applies."""
    bad = P.quarantine_pages(_pages(spark, data_dir))
    return bad.select("query_id", "page_no", "attempt", "http_status", "reason")


def dedupe_page_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One usable response per query page: the status-200 row with the highest attempt."""
    return P.dedupe_attempts(_pages(spark, data_dir))


def unpack_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document of every good page, in result order, duplicates kept."""
    return P.documents(spark, data_dir).select(*DOC_KEYS, "doc")


def page_fetch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query: rows, failures, pages, documents, damaged pages and elapsed fetch time."""
    pages = _pages(spark, data_dir)
    base = pages.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("http_status") != 200, 1)).alias("failed"),
        F.count_distinct(F.when(F.col("http_status") == 200, F.col("page_no"))).alias("pages"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    docs = P.documents(spark, data_dir).groupBy("query_id").agg(F.count(F.lit(1)).alias("documents"))
    bad = (
        P.quarantine_pages(pages)
        .filter(F.col("reason") != "http_error")
        .groupBy("query_id")
        .agg(F.count(F.lit(1)).alias("bad_pages"))
    )
    out = base.join(docs, "query_id", "left").join(bad, "query_id", "left")
    elapsed = (F.unix_micros("last_fetch") - F.unix_micros("first_fetch")) / F.lit(1e6)
    return out.select(
        "query_id",
        "rows",
        "failed",
        "pages",
        F.coalesce("documents", F.lit(0)).cast("long").alias("documents"),
        F.coalesce("bad_pages", F.lit(0)).cast("long").alias("bad_pages"),
        "first_fetch",
        "last_fetch",
        elapsed.cast("double").alias("elapsed_s"),
    )


# The resume point stated in SQL over the raw table, used by the tests as a check.
RESUME_PAGED_QUERY_SQL = """
WITH ok AS (
  SELECT query_id, page_no, attempt, continuation_token,
         ROW_NUMBER() OVER (PARTITION BY query_id ORDER BY page_no DESC, attempt DESC) AS rn
  FROM result_pages WHERE http_status = 200
), saved AS (
  SELECT query_id, COUNT(DISTINCT page_no) AS pages_saved FROM result_pages WHERE http_status = 200 GROUP BY query_id
), ids AS (SELECT DISTINCT query_id FROM result_pages)
SELECT ids.query_id, ok.page_no AS last_page_no, COALESCE(saved.pages_saved, 0) AS pages_saved,
       COALESCE(ok.page_no IS NOT NULL AND ok.continuation_token IS NULL, FALSE) AS done,
       ok.continuation_token AS resume_token
FROM ids LEFT JOIN ok ON ok.query_id = ids.query_id AND ok.rn = 1
LEFT JOIN saved ON saved.query_id = ids.query_id
"""


def resume_paged_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query, the token from which paging resumes, or that the query finished."""
    pages = _pages(spark, data_dir)
    ok = pages.filter(F.col("http_status") == 200).groupBy("query_id").agg(
        F.max(F.struct("page_no", "attempt", "continuation_token")).alias("last"),
        F.count_distinct("page_no").alias("pages_saved"),
    )
    ids = pages.select("query_id").distinct()
    j = ids.join(ok, "query_id", "left")
    return j.select(
        "query_id",
        F.col("last.page_no").alias("last_page_no"),
        F.coalesce("pages_saved", F.lit(0)).cast("long").alias("pages_saved"),
        F.coalesce(F.col("last.page_no").isNotNull() & F.col("last.continuation_token").isNull(), F.lit(False)).alias("done"),
        F.col("last.continuation_token").alias("resume_token"),
    )


def check_token_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each query's saved pages form one unbroken chain of continuation tokens.

    Each page is compared with its predecessor by a lag over the query's pages; the window
    holds one row per page (a hundredth of the documents), never the documents themselves.
    """
    kept = P.dedupe_attempts(_pages(spark, data_dir)).select("query_id", "page_no", "request_token", "continuation_token")
    w = Window.partitionBy("query_id").orderBy("page_no")
    prev = F.lag("continuation_token").over(w)
    first = F.row_number().over(w) == 1
    marked = kept.withColumn(
        "broken",
        F.when(first, F.col("request_token").isNotNull()).otherwise(~F.col("request_token").eqNullSafe(prev)),
    )
    return marked.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.col("broken"), 1)).alias("broken_links"),
        F.min(F.when(F.col("broken"), F.col("page_no"))).alias("first_broken_page"),
        F.max(F.struct("page_no", "continuation_token")).alias("_last"),
    ).select(
        "query_id",
        "pages",
        "broken_links",
        "first_broken_page",
        ((F.col("broken_links") == 0) & F.col("_last.continuation_token").isNull()).alias("complete"),
    )


def replay_paged_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request it takes to read each valid query, with saved pages answering for the service."""
    queries = read_table(spark, data_dir, "twin_queries").join(_valid_queries(spark, data_dir).select("query_id"), "query_id", "left_semi")
    return replay(queries.select("query_id", "query_text"), _pages(spark, data_dir))


def validate_reader_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reason each saved query's reader options would be rejected."""
    return validate_options(read_table(spark, data_dir, "twin_queries"))


def _valid_queries(spark, data_dir) -> DataFrame:
    return validate_options(read_table(spark, data_dir, "twin_queries")).filter("ok").select(
        "query_id", "effective_limit"
    )


def sample_docs(spark: SparkSession, data_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """First ``effective_limit`` documents of each valid query, by (page_no, pos).

    The row_number filter with a literal bound lets Spark keep at most 100 rows per query
    in every map task before the shuffle, so a query with most of the pages is not a hot
    partition; the per-query limit (at most 100 for a valid query) is applied after.
    """
    docs = docs if docs is not None else P.documents(spark, data_dir)
    valid = _valid_queries(spark, data_dir)
    w = Window.partitionBy("query_id").orderBy("page_no", "pos")
    top = docs.join(valid, "query_id", "left_semi").withColumn("rn", F.row_number().over(w)).filter(
        F.col("rn") <= S.MAX_SAMPLE
    )
    return top.join(valid, "query_id").filter(F.col("rn") <= F.col("effective_limit")).drop("rn", "effective_limit")


def sample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inference sample of each valid query."""
    return sample_docs(spark, data_dir).select(*DOC_KEYS, "doc")


def classify_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of every object document labelled with its inference kind."""
    docs = P.documents(spark, data_dir)
    return walk(docs, keep=DOC_KEYS).select(*DOC_KEYS, "path", "kind")


def discover_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct property path per query, with its first document and document count."""
    nodes = walk(P.documents(spark, data_dir), keep=DOC_KEYS)
    g = nodes.groupBy("query_id", "path").agg(
        F.min(F.struct("page_no", "pos")).alias("f"), F.count(F.lit(1)).alias("documents")
    )
    return g.select(
        "query_id", "path", F.col("f.page_no").alias("first_page_no"), F.col("f.pos").alias("first_pos"), "documents"
    )


def _profile(spark, data_dir) -> DataFrame:
    nodes = walk(P.documents(spark, data_dir), keep=DOC_KEYS)
    return S.profile(nodes, ["query_id"], ["page_no", "pos"])


def profile_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query, path and kind: value count and first document."""
    return _profile(spark, data_dir).select(
        "query_id", "path", "kind", "n", F.col("first.page_no").alias("first_page_no"), F.col("first.pos").alias("first_pos")
    )


def split_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One column name per kind at each path; later kinds get numbered suffixes."""
    prof = _profile(spark, data_dir).filter(~F.col("kind").isin("null", "array"))
    return S.split_conflicts(prof, ["query_id"]).select("query_id", "path", "kind", "column_path")


def _inferred(spark, data_dir):
    sample = sample_docs(spark, data_dir)
    nodes = walk(sample, keep=DOC_KEYS)
    return S.infer_from_sample(nodes, sample, ["query_id"], ["page_no", "pos"])


def infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid query's merged schema from its sample; failed queries give no rows."""
    leaves, _ = _inferred(spark, data_dir)
    return leaves.select("query_id", "column_path", "spark_type")


def inference_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid queries whose schema cannot be inferred, with the reason (an empty sample included)."""
    leaves, failures = _inferred(spark, data_dir)
    valid = _valid_queries(spark, data_dir).select("query_id")
    has_sample = sample_docs(spark, data_dir).select("query_id").distinct()
    empty = valid.join(has_sample, "query_id", "left_anti").withColumn("reason", F.lit("empty_sample"))
    return failures.unionByName(empty)


def infer_schema_full_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each query's schema from all of its documents, tolerating nulls and arrays."""
    nodes = walk(P.documents(spark, data_dir), keep=DOC_KEYS)
    return S.infer_full(nodes, ["query_id"], ["page_no", "pos"]).select("query_id", "column_path", "spark_type")


def read_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of each valid query without a user schema, decoded to its inferred schema, in long form."""
    queries = read_table(spark, data_dir, "twin_queries")
    no_user = queries.filter(F.col("user_schema").isNull()).select("query_id")
    docs = P.documents(spark, data_dir).join(no_user, "query_id", "left_semi")
    leaves, _ = _inferred(spark, data_dir)
    leaves = leaves.join(no_user, "query_id", "left_semi").select(
        "query_id", F.col("path").alias("source_path"), "column_path", "spark_type"
    )
    nodes = walk(docs, keep=DOC_KEYS)
    return S.decode_long(nodes, leaves, ["query_id"], DOC_KEYS)


def user_schema_leaves(spark: SparkSession, queries: DataFrame) -> DataFrame:
    """Leaf columns of each query's declared DDL schema.

    Distinct schema texts are written by people, so they are parsed on the driver, a bounded
    number at a time, and joined back as a table. Columns: user_schema, source_path,
    column_path, spark_type, supported (false for the whole schema when any type is not
    string, double, boolean, timestamp or a struct of these), top (declared top-level
    column) and declared_type.
    """
    schema = "user_schema string, source_path array<string>, column_path array<string>, spark_type string, " \
             "supported boolean, top string, declared_type string"
    texts = (r[0] for r in queries.select("user_schema").filter(F.col("user_schema").isNotNull()).distinct().toLocalIterator())
    parts = []
    while some := list(islice(texts, SCHEMA_TEXTS)):
        parts.append(cut_lineage(spark.createDataFrame([row for t in some for row in ddl_leaves(spark, t)], schema)))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def _declared(spark, data_dir) -> DataFrame:
    """Leaf columns of valid queries with a declared schema of supported types."""
    queries = read_table(spark, data_dir, "twin_queries")
    valid = _valid_queries(spark, data_dir).select("query_id")
    q = queries.join(valid, "query_id", "left_semi").filter(F.col("user_schema").isNotNull()).select("query_id", "user_schema")
    leaves = user_schema_leaves(spark, q)
    ok_schemas = leaves.groupBy("user_schema").agg(F.bool_and("supported").alias("ok")).filter("ok").select("user_schema")
    return q.join(ok_schemas, "user_schema").join(leaves.filter("spark_type is not null"), "user_schema").select(
        "query_id", "source_path", "column_path", "spark_type"
    )


def read_with_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of valid queries with a user schema, decoded to that schema, in long form."""
    q_leaves = _declared(spark, data_dir)
    q = q_leaves.select("query_id").distinct()
    docs = P.documents(spark, data_dir).join(q.select("query_id"), "query_id", "left_semi")
    nodes = walk(docs, keep=DOC_KEYS)
    return S.decode_long(nodes, q_leaves, ["query_id"], DOC_KEYS)


def user_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared user-schema columns against what the query's sample would infer."""
    queries = read_table(spark, data_dir, "twin_queries")
    q = queries.filter(F.col("user_schema").isNotNull()).select("query_id", "user_schema")
    leaves = user_schema_leaves(spark, q)
    # A schema that can't be parsed declares no column.
    tops = leaves.filter("top is not null").select("user_schema", "top", "declared_type").distinct()
    declared = q.join(tops, "user_schema")
    # Sample of every query with a user schema, inferred without the null/array failure rules.
    docs = P.documents(spark, data_dir).join(q.select("query_id"), "query_id", "left_semi")
    limits = queries.select("query_id", F.coalesce("sample_limit", F.lit(30)).alias("lim"))
    w = Window.partitionBy("query_id").orderBy("page_no", "pos")
    sample = docs.withColumn("rn", F.row_number().over(w)).join(limits, "query_id").filter(F.col("rn") <= F.col("lim"))
    nodes = walk(sample, keep=DOC_KEYS).filter(~F.col("kind").isin("null", "array"))
    prof = S.profile(nodes, ["query_id"], ["page_no", "pos"])
    split = S.split_conflicts(prof, ["query_id"]).filter(F.size("column_path") == 1).select(
        "query_id", F.element_at("column_path", 1).alias("top"), F.col("kind").alias("inferred_type")
    )
    j = declared.join(split, ["query_id", "top"], "left")
    status = (
        F.when(F.col("inferred_type").isNull(), F.lit("absent"))
        .when(F.lower("inferred_type") == F.lower("declared_type"), F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return j.select(
        "query_id", F.col("top").alias("column"), F.lower("declared_type").alias("declared_type"), "inferred_type", status.alias("status")
    )


def typed_tables_by_query(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write one typed Parquet table per saved query under ``path``, and return all their rows.

    Columns are those the query declares, or else those of all its documents. Queries that can't
    run or have no column get no table. ``path`` defaults to a new folder in the session's shared one.
    The good pages are read to infer the columns and again to be written, so they are kept as a table.
    """
    path = path or scratch_path(spark, "typed_tables")
    valid = _valid_queries(spark, data_dir).select("query_id")
    inferring = read_table(spark, data_dir, "twin_queries").filter("user_schema is null").join(valid, "query_id", "left_semi").select("query_id")
    good = cut_lineage(P.good_pages(_pages(spark, data_dir)).select("query_id", "page_no", "body"))
    docs = P.unpack(good.join(inferring, "query_id", "left_semi"))
    inferred = S.infer_full(walk(docs, keep=DOC_KEYS), ["query_id"], ["page_no", "pos"]).withColumnRenamed("path", "source_path")
    leaves = _declared(spark, data_dir).unionByName(inferred.select("query_id", "source_path", "column_path", "spark_type"))
    write_tables(good, leaves, path)
    return read_tables(spark, path)


def _entity_rows(spark, data_dir) -> DataFrame:
    """Rows of ``entities``, each as one struct ``row``: names that differ only in case stay apart."""
    queries = read_table(spark, data_dir, "twin_queries").filter("user_schema is null").select("query_id")
    docs = P.documents(spark, data_dir).join(_valid_queries(spark, data_dir).select("query_id"), "query_id", "left_semi")
    docs = docs.join(queries, "query_id", "left_semi")
    sample = sample_docs(spark, data_dir, docs).withColumn("all", F.lit(0))
    leaves = S.infer_full(walk(sample, keep=("all", *DOC_KEYS)), ["all"], list(DOC_KEYS))
    leaves = leaves.select("column_path", F.col("path").alias("source_path"), "spark_type").orderBy("column_path").collect()
    schema = spark_type(column_tree(leaves))
    docs = docs if leaves else docs.filter(F.lit(False))
    place = F.struct(*DOC_KEYS).alias(free_name(schema.names))
    return docs.select(F.struct(place, *[decode_value(J.get_key("v", field_key(f)), f.dataType).alias(f.name) for f in schema.fields]).alias("row"))

def entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of all valid queries without a declared schema, as one table with nested columns.

    The schema is that of the queries' samples, taken together in order. Every document gives a
    row, with its query_id, page_no and pos in the first column, ``_row``. There are no rows if no
    sample holds a value.
    """
    return _entity_rows(spark, data_dir).select("row.*")


def read_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of ``entities``, each as JSON text by column name."""
    as_json = lambda parts: (json_rows(pa.RecordBatch.from_struct_array(p.column(0))) for p in parts)
    return _entity_rows(spark, data_dir).mapInArrow(as_json, ROWS)


def select_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join-query documents holding two aliased twins, read as flat columns per alias."""
    docs = P.documents(spark, data_dir)
    b = J.get_key("v", "building")
    f = J.get_key("v", "floor")
    has_both = J.as_map("v").isNotNull() & F.map_contains_key(J.as_map("v"), F.lit("building")) & F.map_contains_key(
        J.as_map("v"), F.lit("floor")
    )
    return docs.filter(F.coalesce(has_both, F.lit(False))).select(
        *DOC_KEYS,
        J.to_string(J.get_key(b, "$dtId")).alias("building_id"),
        J.to_string(J.get_path(b, ["$metadata", "$model"])).alias("building_model"),
        J.to_string(J.get_key(f, "$dtId")).alias("floor_id"),
        J.to_string(J.get_path(f, ["$metadata", "$model"])).alias("floor_model"),
        J.to_double(J.get_key(f, "level")).alias("floor_level"),
    )
