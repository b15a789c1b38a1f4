"""Drift-aware schema discovery over JSON documents.

Documents are walked into one row per (document, path, kind); a profile then counts kinds per
path and remembers where each first appeared. Type conflicts become sibling columns: the first
kind keeps the key and later kinds get ``key__1``, ``key__2``, ... All of it is grouped
aggregation with partial combining; only the finished schema of one query ever reaches the
driver, and only when a typed table is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinlake.functions import json as J
from twinlake.operators.walk import walk
from twinlake.session import cut_lineage

SPARK_TYPES = {"double": "double", "boolean": "boolean", "timestamp": "timestamp", "string": "string", "struct": "struct"}
MAX_SAMPLE = 100


def nodes_of(docs: DataFrame, keys, v: str = "v") -> DataFrame:
    """Every property of every document: ``keys``, path, value, kind."""
    return walk(docs, v=v, keep=keys)


def profile(nodes: DataFrame, group, order) -> DataFrame:
    """Count values per (group, path, kind) and locate the first document with that kind there.

    ``order`` lists the document-order columns; ``first`` is a struct of them. The profile is far
    smaller than the documents and read several times to name columns, so it is kept as a table.
    """
    return cut_lineage(nodes.groupBy(*group, "path", "kind").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*order)).alias("first")
    ))


def split_conflicts(prof: DataFrame, group) -> DataFrame:
    """Name one column per kind at each path: the first kind keeps the key, later ones ``key__k``.

    Input: a profile (group, path, kind, first[, ...]) without null and array kinds.
    Output adds ``idx``, ``name`` and ``column_path``; children of a struct are named under
    the column of their parent's struct kind.
    """
    w = Window.partitionBy(*group, "path").orderBy("first", "kind")
    named = prof.withColumn("idx", F.row_number().over(w) - 1).withColumn(
        "name",
        F.when(F.col("idx") == 0, F.element_at("path", -1)).otherwise(
            F.concat(F.element_at("path", -1), F.lit("__"), F.col("idx").cast("string"))
        ),
    )
    structs = named.filter(F.col("kind") == "struct").select(
        *group, F.col("path").alias("ppath"), F.col("name").alias("pname")
    )
    deep = named.filter(F.size("path") > 1).select(
        *group, "path", "kind", F.explode(F.sequence(F.lit(1), F.size("path") - 1)).alias("i")
    ).withColumn("ppath", F.slice("path", 1, F.col("i")))
    parents = deep.join(structs, [*group, "ppath"]).groupBy(*group, "path", "kind").agg(
        F.array_sort(F.collect_list(F.struct("i", "pname"))).alias("ps")
    )
    with_parents = named.join(parents, [*group, "path", "kind"], "left")
    column_path = F.concat(
        F.coalesce(F.transform("ps", lambda p: p["pname"]), F.array().cast("array<string>")), F.array("name")
    )
    return with_parents.withColumn("column_path", column_path).drop("ps")


def leaf_schema(split: DataFrame, group) -> DataFrame:
    """Leaf columns of a split profile: (group, path, kind, column_path, spark_type)."""
    return split.filter(F.col("kind") != "struct").select(
        *group, "path", "kind", "column_path", F.col("kind").alias("spark_type")
    )


def infer_from_sample(sample_nodes: DataFrame, sample_docs: DataFrame, group, order):
    """Infer a schema per group from its sample, failing groups the reader would reject.

    A group fails when its sample holds a document that is not an object, or a null or array
    value at any depth. Returns (leaves, failures); failures has (group..., reason).
    """
    non_object = sample_docs.filter(~J.is_object("v")).select(*group).distinct().withColumn(
        "reason", F.lit("non_object_document")
    )
    bad_values = sample_nodes.filter(F.col("kind").isin("null", "array")).groupBy(*group).agg(
        F.min(F.concat(F.lit("sample_has_"), F.col("kind"))).alias("reason")
    )
    failures = non_object.unionByName(bad_values).groupBy(*group).agg(F.min("reason").alias("reason"))
    good_nodes = sample_nodes.join(failures.select(*group), list(group), "left_anti")
    prof = profile(good_nodes, group, order)
    return leaf_schema(split_conflicts(prof, group), group), failures


def infer_full(nodes: DataFrame, group, order) -> DataFrame:
    """Schema per group over all documents: nulls and arrays ignored, an all-null path is a string."""
    return leaf_schema(split_conflicts(tolerant_profile(profile(nodes, group, order), group), group), group)


def tolerant_profile(prof: DataFrame, group) -> DataFrame:
    """A profile without arrays and nulls; a path that holds nothing but nulls counts as string."""
    prof = prof.filter(F.col("kind") != "array")
    has_real = prof.filter(F.col("kind") != "null").select(*group, "path").distinct().withColumn("_real", F.lit(True))
    return prof.join(has_real, [*group, "path"], "left").filter(
        (F.col("kind") != "null") | F.col("_real").isNull()
    ).withColumn("kind", F.when(F.col("kind") == "null", F.lit("string")).otherwise(F.col("kind"))).drop("_real")


def fits(kind, spark_type) -> F.Column:
    """Whether a value of this kind decodes to a non-NULL value of this column type."""
    k, t = J.col_(kind), J.col_(spark_type)
    return (k == t) | ((t == "string") & (k == "timestamp"))


def render(value, spark_type) -> F.Column:
    """Text of a decoded value: doubles as Spark prints them, booleans true/false, UTC timestamps."""
    v, t = J.col_(value), J.col_(spark_type)
    return (
        F.when(t == "double", J.to_double(v).cast("string"))
        .when(t == "boolean", F.when(J.to_boolean(v), F.lit("true")).otherwise(F.lit("false")))
        .when(t == "timestamp", J.utc_iso(J.to_timestamp(v)))
        .when(t == "string", J.to_string(v))
    )


def decode_long(nodes: DataFrame, leaves: DataFrame, group, doc_keys) -> DataFrame:
    """Typed table in long form: one row per document and leaf column with a non-NULL value.

    ``leaves`` has (group..., source_path, column_path, spark_type); a node fills a leaf when
    it sits at the leaf's source path and its kind fits the column type.
    """
    j = nodes.join(
        leaves.withColumnRenamed("source_path", "path"), [*group, "path"]
    ).filter(fits("kind", "spark_type"))
    return j.select(*doc_keys, "column_path", render("value", "spark_type").alias("value_text"))


def strip_suffix(name) -> F.Column:
    """Source key of a column name: a trailing ``__<digits>`` is removed."""
    return F.regexp_replace(J.col_(name), r"__\d+$", "")
