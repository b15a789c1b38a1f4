"""The change feed of JSON-patch messages addressed to twins.

Messages may be redelivered, arrive late, or carry unreadable patches. Every function here
keeps the hot twins (one chiller receives a tenth of all messages) out of single tasks: the
per-message work is a map-side projection, and keyed results use aggregations that combine
partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlake.functions import json as J
from twinlake.sources.tables import read_table

OPS = ("add", "replace", "remove")


def first_delivery() -> F.Column:
    """Aggregate: the earliest delivery in a group, by the order that ``dedupe_updates`` describes."""
    no_model = F.col("model_id").isNull().alias("no_model")
    return F.min(F.struct("enqueued_at", "patch", no_model, "model_id", "event_time", "twin_id"))


def dedupe_updates(updates: DataFrame) -> DataFrame:
    """One row per message id: the earliest delivery (ties by the smaller patch), with a delivery count.

    Deliveries equal in time and patch but differing elsewhere are ordered so that one with a
    model id wins, then by model id, event time and twin id, which makes the choice stable.
    Columns: message_id, twin_id, model_id, event_time, enqueued_at, patch, deliveries.
    """
    first = updates.groupBy("message_id").agg(
        first_delivery().alias("m"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return first.select(
        "message_id",
        F.col("m.twin_id").alias("twin_id"),
        F.col("m.model_id").alias("model_id"),
        F.col("m.event_time").alias("event_time"),
        F.col("m.enqueued_at").alias("enqueued_at"),
        F.col("m.patch").alias("patch"),
        "deliveries",
    )


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_updates(read_table(spark, data_dir, "twin_updates"))


def patch_problem(patch) -> F.Column:
    """NULL for a readable patch (a JSON array without repeated keys), else the reason."""
    p = J.col_(patch)
    problem = J.json_problem(p)
    return F.when(problem.isNotNull(), problem).when(~J.is_array(J.parse(p)), F.lit("not_array"))


def explode_operations(msgs: DataFrame, *keep: str) -> DataFrame:
    """One row per valid patch operation, in patch order.

    An element is an operation when it is an object with a string ``op`` of add, replace or
    remove (exact case), a string ``path``, and for add and replace a ``value`` key.
    Columns: message_id, op_index, twin_id, model_id, event_time, enqueued_at, op, path,
    value (variant, NULL for remove), value_json, kind, and before value those named in ``keep``.
    """
    # All parts of an element are computed inside the array: filters on them stay above the explode,
    # where the optimizer would otherwise repeat the parsing in each condition.
    def text(v):
        return F.when(F.schema_of_variant(v) == "STRING", v.try_cast("string"))

    def parts(m):
        value = F.when(text(m["op"]) != "remove", m["value"])
        return F.struct(
            text(m["op"]).alias("op"), text(m["path"]).alias("path"), F.map_contains_key(m, F.lit("value")).alias("has_value"),
            value.alias("value"), J.type_name(value).alias("value_type"),
        )

    elements = F.transform(F.transform(J.as_array(J.parse("patch")), J.as_map), parts)
    exploded = msgs.select(
        "message_id", "twin_id", "model_id", "event_time", "enqueued_at", *keep, F.posexplode(elements).alias("op_index", "e")
    )
    ok = F.col("e.op").isin(*OPS) & F.col("e.path").isNotNull() & ((F.col("e.op") == "remove") | F.col("e.has_value"))
    out = exploded.filter(ok).select(
        "message_id", F.col("op_index").cast("int").alias("op_index"), "twin_id", "model_id", "event_time", "enqueued_at",
        "e.op", "e.path", *keep, "e.value", J.to_json("e.value").alias("value_json"), "e.value_type",
    )
    # Spark takes rows without their variants for far smaller than they are, and would broadcast them.
    return J.with_kind(out, type_of="value_type").hint("merge")


def operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operations of the deduplicated feed."""
    return explode_operations(messages(spark, data_dir))


def operations_at(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Operations of the deduplicated feed at one ``path``.

    A patch with such an operation holds the path as it is or has an escaped character. No other is parsed.
    """
    names_it = F.col("patch").contains(path) | F.col("patch").contains("\\")
    return explode_operations(messages(spark, data_dir).filter(names_it)).filter(F.col("path") == path)


def unreadable_patches(msgs: DataFrame) -> DataFrame:
    """Deduplicated messages whose patch cannot be read, with the reason; the quarantine."""
    return msgs.withColumn("reason", patch_problem("patch")).filter(F.col("reason").isNotNull())


def latest_by_key(ops: DataFrame, keys=("twin_id", "path")) -> DataFrame:
    """The winning operation per key: greatest (event_time, message_id, op_index).

    A max over a struct is an ordinary aggregate, so partial aggregation collapses a hot
    key's rows in every map task before anything is shuffled.
    """
    best = ops.groupBy(*keys).agg(
        F.max(F.struct("event_time", "message_id", "op_index", "op", "value_json", "kind")).alias("w")
    )
    return best.select(
        *keys,
        F.col("w.value_json").alias("value_json"),
        F.col("w.kind").alias("kind"),
        (F.col("w.op") == "remove").alias("removed"),
        F.col("w.event_time").alias("updated_at"),
        F.col("w.message_id").alias("message_id"),
        F.col("w.op_index").alias("op_index"),
        F.col("w.op").alias("op"),
    )
