"""Walking every property of JSON documents, at any depth, in one pass.

The walk descends into objects but not into arrays. Its depth is measured first with one
aggregate over the documents; the walk itself is then a fixed chain of array expressions
and a single ``explode``, so each document is read once and no row is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinlake.functions import json as J

NODE = "struct<path:array<string>,value:variant>"


def _levels(v) -> F.Column:
    """The levels that a variant's schema string opens and closes: ``{`` or ``[``, and ``>``."""
    schema = F.schema_of_variant(J.col_(v))
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(schema, r"OBJECT<", "{"), r"ARRAY<", "["), r"[^\[{>]+", "")


def _object_depth(levels: str) -> F.Column:
    """Greatest nesting of objects, from what ``_levels`` gives.

    ``>`` closes the innermost level; a small stack of open levels tells whether that is an object.
    """
    chars = F.split(levels, "")

    def step(acc, ch):
        stack, objs = acc["stack"], acc["objs"]
        closes_obj = F.right(stack, F.lit(1)) == "{"
        popped = F.left(stack, F.greatest(F.length(stack) - 1, F.lit(0)))
        new_stack = F.when(ch == ">", popped).otherwise(F.concat(stack, ch))
        new_objs = (
            F.when(ch == "{", objs + 1).when((ch == ">") & closes_obj, objs - 1).otherwise(objs)
        )
        return F.struct(
            new_stack.alias("stack"), new_objs.alias("objs"), F.greatest(acc["mx"], new_objs).alias("mx")
        )

    start = F.struct(F.lit("").alias("stack"), F.lit(0).alias("objs"), F.lit(0).alias("mx"))
    return F.aggregate(chars, start, step)["mx"]


def max_depth(df: DataFrame, v: str = "v") -> int:
    """Deepest object nesting over all rows (0 when no row holds an object).

    Documents of one shape open the same levels, so the nesting is counted once per shape.
    """
    shapes = df.select(_levels(v).alias("levels")).distinct()
    row = shapes.select(F.max(_object_depth("levels")).alias("d")).first()
    return int(row["d"] or 0)


def _children(node) -> F.Column:
    entries = F.map_entries(J.as_map(node["value"]))
    kids = F.transform(
        entries, lambda e: F.struct(F.concat(node["path"], F.array(e["key"])).alias("path"), e["value"].alias("value"))
    )
    return F.coalesce(kids, F.array().cast(f"array<{NODE}>"))


def walk(df: DataFrame, v: str = "v", keep=(), depth: int | None = None) -> DataFrame:
    """One row per (document, property path) for every property reachable through objects.

    Columns: ``keep`` columns, path (array<string> of exact keys), value (variant), kind.
    Documents that are not objects give no rows.
    """
    if depth is None:
        depth = max_depth(df, v)
    keep = list(keep)
    if depth <= 0:
        empty = df.select(*keep, F.lit(None).cast("array<string>").alias("path"), F.col(v).alias("value")).filter(F.lit(False))
        return J.with_kind(empty)
    root = F.struct(F.array().cast("array<string>").alias("path"), F.col(v).alias("value"))
    level_cols = []
    cur = df.select(*keep, _children(root).alias("_l1"))
    level_cols.append("_l1")
    for d in range(2, depth + 1):
        prev = F.col(f"_l{d - 1}")
        cur = cur.withColumn(f"_l{d}", F.flatten(F.transform(prev, _children)))
        level_cols.append(f"_l{d}")
    nodes = F.concat(*[F.col(c) for c in level_cols]) if len(level_cols) > 1 else F.col(level_cols[0])
    typed = F.transform(nodes, lambda n: F.struct(n["path"].alias("path"), n["value"].alias("value"), J.type_name(n["value"]).alias("type")))
    out = cur.select(*keep, F.explode(typed).alias("n"))
    return J.with_kind(out.select(*keep, "n.path", "n.value", F.col("n.type").alias("_type")), type_of="_type")
