"""Jobs over exported twins: scans, filters, strict decoding, schemas and catalog checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinlake.functions import json as J
from twinlake.operators import schema as S
from twinlake.operators.decode import decode, decode_value
from twinlake.operators.walk import walk
from twinlake.session import scratch_path
from twinlake.sources import exports as X
from twinlake.sources.tables import read_table

LINE_KEYS = ("export_id", "line_no")
FACILITY = "dtmi:northwind:facility:"

# Declared property schemas of the model catalog and the column type each decodes to.
DECLARED_TYPES = {
    "double": "double",
    "integer": "double",
    "long": "double",
    "boolean": "boolean",
    "string": "string",
    "dateTime": "timestamp",
    "Object": "struct",
}


def scan_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current twin across all models, from the latest export of its plant."""
    return X.current_twins(spark, data_dir).select("twin_id", "model_id", "etag", "name", "export_id")


def scan_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current relationship as source, target and name."""
    return X.current_relationships(spark, data_dir).select("relationship_id", "src", "dst", "name", "etag", "export_id")


def filter_twins(spark: SparkSession, data_dir: str, mode: str = "auto") -> DataFrame:
    """Current twins whose ``status.mode`` is exactly the given string."""
    cur = X.current_twins(spark, data_dir)
    status = J.get_key("v", "status")
    m = J.to_string(J.get_key(status, "mode"))
    return cur.filter(J.is_object(status) & (m == F.lit(mode))).select(
        "twin_id", "model_id", J.to_double(J.get_key(status, "setpoint")).alias("setpoint")
    )


ROOM_MODELS = (FACILITY + "Room;1", FACILITY + "Room;2")


def filter_by_model(spark: SparkSession, data_dir: str, models=ROOM_MODELS) -> DataFrame:
    """Current twins whose model id is exactly one of ``models`` (no inheritance)."""
    cur = X.current_twins(spark, data_dir)
    return cur.filter(F.col("model_id").isin(*models)).select(
        "twin_id", "model_id", J.to_double(J.get_key("v", "capacity")).alias("capacity")
    )


def _edges_between_current(spark, data_dir, name=None):
    lines = X.twin_lines(spark, data_dir)
    cur = X.current_twins(spark, data_dir, lines).select("twin_id", "model_id")
    rel = X.current_relationships(spark, data_dir, lines)
    if name is not None:
        rel = rel.filter(F.col("name") == F.lit(name))
    src = cur.select(F.col("twin_id").alias("src"), F.col("model_id").alias("src_model"))
    dst = cur.select(F.col("twin_id").alias("dst"), F.col("model_id").alias("dst_model"))
    return rel.join(src, "src").join(dst, "dst")


def join_relationship(spark: SparkSession, data_dir: str, name: str = "isPartOf") -> DataFrame:
    """Current twins paired along one named relationship, one row per edge."""
    e = _edges_between_current(spark, data_dir, name)
    return e.select("relationship_id", "src", "src_model", "dst", "dst_model")


def two_hop_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms with their floor and building through two ``isPartOf`` hops."""
    e = _edges_between_current(spark, data_dir, "isPartOf")
    e1 = e.filter(F.col("src_model").startswith(FACILITY + "Room;") & (F.col("dst_model") == FACILITY + "Floor;1"))
    e2 = e.filter((F.col("src_model") == FACILITY + "Floor;1") & F.col("dst_model").startswith(FACILITY + "Building;"))
    j = e1.alias("a").join(e2.alias("b"), F.col("a.dst") == F.col("b.src"))
    return j.select(
        F.col("a.src").alias("room_id"),
        F.col("a.dst").alias("floor_id"),
        F.col("b.dst").alias("building_id"),
        F.col("a.relationship_id").alias("rel1_id"),
        F.col("b.relationship_id").alias("rel2_id"),
    )


def _lines(spark, data_dir) -> DataFrame:
    return X.twin_lines(spark, data_dir)


def _decode_lines(spark, data_dir, ddl: str) -> DataFrame:
    from pyspark.sql.types import _parse_datatype_string

    schema = _parse_datatype_string(ddl)
    return decode(_lines(spark, data_dir), schema, keep=(*LINE_KEYS, "twin_id"))


def decode_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested objects of twin documents decoded to structs; a non-object gives a NULL struct."""
    lines = _lines(spark, data_dir)
    status = T.StructType([T.StructField("mode", T.StringType()), T.StructField("setpoint", T.DoubleType()), T.StructField("fanSpeed", T.DoubleType())])
    address = T.StructType([T.StructField("line1", T.StringType()), T.StructField("city", T.StringType())])
    meta = T.StructType([
        T.StructField("$model", T.StringType()),
        T.StructField("name", T.StructType([T.StructField("lastUpdateTime", T.TimestampType())])),
    ])
    return lines.select(
        *LINE_KEYS,
        "twin_id",
        decode_value(J.get_key("v", "status"), status).alias("status"),
        decode_value(J.get_key("v", "address"), address).alias("address"),
        decode_value(J.get_key("v", "$metadata"), meta).alias("metadata"),
    )


def decode_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric properties as doubles, from JSON numbers only."""
    return _decode_lines(spark, data_dir, "reading double, power double, area double, yearBuilt double, serialNumber double")


def decode_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boolean properties, from JSON true and false only."""
    return _decode_lines(spark, data_dir, "running boolean, occupied boolean, reading boolean")


def decode_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """String properties, from JSON strings only, unchanged."""
    return _decode_lines(spark, data_dir, "name string, unit string, reading string, installedOn string, firmware string")


def decode_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO date-times parsed to UTC instants; anything else is NULL."""
    lines = _lines(spark, data_dir)
    return lines.select(
        *LINE_KEYS,
        "twin_id",
        J.to_timestamp(J.get_key("v", "installedOn")).alias("installed_on"),
        J.to_timestamp(J.get_path("v", ["$metadata", "name", "lastUpdateTime"])).alias("name_updated"),
    )


def route_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sibling columns of conflicted keys, each filled when the shared value fits its type."""
    return _decode_lines(
        spark,
        data_dir,
        "reading double, reading__1 string, reading__2 boolean, firmware struct<version:string,channel:string>, "
        "firmware__1 string, yearBuilt double, yearBuilt__1 string",
    )


def flatten_twin_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leaf property of every twin line as one row: JSON Pointer path, kind and JSON value."""
    lines = _lines(spark, data_dir)
    nodes = walk(lines, keep=(*LINE_KEYS, "twin_id"))
    leaves = nodes.filter((F.element_at("path", 1) != "$metadata") & (F.col("kind") != "struct"))
    pointer = F.concat(F.lit("/"), F.array_join(F.transform("path", J.pointer_escape), "/"))
    return leaves.select(*LINE_KEYS, "twin_id", pointer.alias("path"), "kind", J.to_json("value").alias("value_json"))


def quarantine_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines that cannot be used, with a reason and their copy count."""
    return X.quarantine_lines(spark, data_dir).select("source", "export_id", "line_no", "reason", "repeats")


def _model_lines(spark, data_dir):
    return _lines(spark, data_dir).filter(F.col("model_id").isNotNull())


def model_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged leaf columns per model over every exported line of that model."""
    lines = _model_lines(spark, data_dir)
    nodes = walk(lines, keep=("model_id", "exported_at", *LINE_KEYS)).filter(~F.col("kind").isin("null", "array"))
    prof = S.profile(nodes, ["model_id"], ["exported_at", *LINE_KEYS])
    return S.leaf_schema(S.split_conflicts(prof, ["model_id"]), ["model_id"]).join(
        prof.select("model_id", "path", "kind", "n"), ["model_id", "path", "kind"]
    )


def merge_model_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """One merged column schema per model, with how many lines hold each column's type."""
    return model_schemas(spark, data_dir).select("model_id", "column_path", "spark_type", F.col("n").alias("documents"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model properties whose values arrive with more than one JSON kind."""
    lines = _model_lines(spark, data_dir)
    nodes = walk(lines, keep=("model_id",))
    per = nodes.groupBy("model_id", "path", "kind").agg(F.count(F.lit(1)).alias("n"))
    g = per.groupBy("model_id", "path").agg(
        F.array_sort(F.collect_list(F.struct("kind", "n"))).alias("ks"),
        F.count(F.when(F.col("kind") != "null", 1)).alias("real"),
        F.sum("n").alias("total"),
    )
    return g.filter(F.col("real") >= 2).select(
        "model_id",
        "path",
        F.transform("ks", lambda x: x["kind"]).alias("kinds"),
        F.transform("ks", lambda x: x["n"]).alias("counts"),
        F.col("total").cast("long").alias("total"),
    )


def declared_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model_id, property, declared, decodes_to) from the catalog; the catalog has a fixed size."""
    models = read_table(spark, data_dir, "twin_models")
    items = F.from_json("contents", "array<struct<name:string,schema:string>>")
    ex = models.select("model_id", F.explode(items).alias("p")).select(
        "model_id", F.col("p.name").alias("property"), F.col("p.schema").alias("declared")
    )
    mapping = F.create_map(*[x for k, t in DECLARED_TYPES.items() for x in (F.lit(k), F.lit(t))])
    return ex.withColumn("decodes_to", mapping[F.col("declared")])


def _decodes(value, decodes_to) -> F.Column:
    t = J.col_(decodes_to)
    return (
        F.when(t == "double", J.is_number(value))
        .when(t == "boolean", J.is_boolean(value))
        .when(t == "string", J.is_string(value))
        .when(t == "timestamp", J.to_timestamp(value).isNotNull())
        .when(t == "struct", J.is_object(value))
        .otherwise(F.lit(False))
    )


def null_on_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and declared property: present values, and those decoding turns into NULL."""
    declared = declared_properties(spark, data_dir)
    lines = _model_lines(spark, data_dir).select("model_id", "v")
    j = lines.join(F.broadcast(declared), "model_id")
    value = J.as_map("v")[F.col("property")]
    present = value.isNotNull() & ~J.is_json_null(value)
    per = j.groupBy("model_id", "property").agg(
        F.count(F.when(present, 1)).alias("present"),
        F.count(F.when(present & ~_decodes(value, "decodes_to"), 1)).alias("mismatched"),
    )
    out = declared.join(per, ["model_id", "property"], "left")
    return out.select(
        "model_id",
        "property",
        "declared",
        F.coalesce("present", F.lit(0)).cast("long").alias("present"),
        F.coalesce("mismatched", F.lit(0)).cast("long").alias("mismatched"),
    )


def property_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and declared property, the share of current twins holding a value of the declared type."""
    declared = declared_properties(spark, data_dir)
    cur = X.current_twins(spark, data_dir).select("model_id", "v")
    j = cur.join(F.broadcast(declared), "model_id")
    value = J.as_map("v")[F.col("property")]
    per = j.groupBy("model_id", "property").agg(F.count(F.when(_decodes(value, "decodes_to"), 1)).alias("filled"))
    twins = cur.groupBy("model_id").agg(F.count(F.lit(1)).alias("twins"))
    out = declared.join(twins, "model_id").join(per, ["model_id", "property"], "left")
    filled = F.coalesce("filled", F.lit(0)).cast("long")
    return out.select(
        "model_id", "property", "twins", filled.alias("filled"), (filled / F.col("twins")).cast("double").alias("fill_rate")
    )


def model_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current twins per model id, matched in full against the model catalog."""
    models = read_table(spark, data_dir, "twin_models").select(
        F.col("model_id").alias("catalog_id"), F.regexp_replace("display_name", r"(?U)^\s+|\s+\z", "").alias("display_name")
    )
    counts = X.current_twins(spark, data_dir).groupBy("model_id").agg(F.count(F.lit(1)).alias("twins"))
    j = models.join(counts, F.col("catalog_id") == F.col("model_id"), "full")
    return j.select(
        F.coalesce("catalog_id", "model_id").alias("model_id"),
        "display_name",
        F.col("catalog_id").isNotNull().alias("in_catalog"),
        F.coalesce("twins", F.lit(0)).cast("long").alias("twins"),
    )


def stale_twins(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Current twins with no property change in the ``days`` before their export."""
    cur = X.current_twins(spark, data_dir)
    meta = F.map_values(J.as_map(J.get_key("v", "$metadata")))
    times = F.transform(meta, lambda m: J.to_timestamp(J.get_key(m, "lastUpdateTime")))
    last = F.array_max(F.filter(times, lambda t: t.isNotNull()))
    with_last = cur.withColumn("last_update", last)
    cutoff_us = F.unix_micros("exported_at") - F.lit(days * 86_400_000_000)
    stale = with_last.filter(F.col("last_update").isNull() | (F.unix_micros("last_update") < cutoff_us))
    age = F.floor((F.unix_micros("exported_at") - F.unix_micros("last_update")) / F.lit(86_400_000_000)).cast("int")
    return stale.select("twin_id", "model_id", "last_update", age.alias("age_days"))


def schema_from_leaves(leaves) -> T.StructType:
    """Build a nested schema from (column_path, spark_type) leaves.

    Names that differ only in case would collide in Spark and Parquet, so a later colliding
    name gets the next free ``__<n>`` suffix; the key it reads is kept in the field metadata.
    """
    tree: dict = {}
    for path, typ in leaves:
        node = tree
        for name in path[:-1]:
            node = node.setdefault(name, {})
            if not isinstance(node, dict):
                break
        else:
            node.setdefault(path[-1], typ)

    def build(node: dict) -> T.StructType:
        fields, seen = [], set()
        for name, sub in node.items():
            dt = build(sub) if isinstance(sub, dict) else T._parse_datatype_string(sub)
            if isinstance(dt, T.StructType) and not dt.fields:
                continue
            final, n = name, 0
            while final.lower() in seen:
                n += 1
                final = f"{name}__{n}"
            seen.add(final.lower())
            meta = {"source_key": source_key_of(name)} if final != name else {}
            fields.append(T.StructField(final, dt, True, meta))
        return T.StructType(fields)

    return build(tree)


def source_key_of(name: str) -> str:
    from twinlake.operators.decode import source_key

    return source_key(name)


def _path_safe(model_id: str) -> str:
    import hashlib
    import re

    readable = re.sub(r"[^A-Za-z0-9._-]+", "_", model_id)
    return f"{readable}-{hashlib.sha1(model_id.encode('utf-8')).hexdigest()[:8]}"


MAX_EXPORT_MODELS = 10_000


def export_twins_by_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write current twins as one Parquet folder per model, typed by that model's merged schema.

    Each model folder is replaced as a whole; twins without a model go to ``_unknown_model``
    with their raw document. Returns the written rows: twin_id, model_id, etag.
    """
    out_dir = out_dir or scratch_path(spark, "export_twins_by_model")
    # Twins are dealt into a folder per model first, so that writing a model reads its own twins only.
    dealt = scratch_path(spark, "twins_by_model")
    folder = F.coalesce(F.sha1("model_id"), F.lit("none"))
    X.current_twins(spark, data_dir).select("twin_id", "model_id", "etag", "doc", folder.alias("model")).write.partitionBy("model").parquet(dealt)
    columns = "twin_id string, model_id string, etag string, doc string"
    cur = spark.read.schema(f"{columns}, model string").parquet(dealt)
    models = [tuple(r) for r in cur.select("model_id", "model").distinct().limit(MAX_EXPORT_MODELS + 1).collect()]
    if len(models) > MAX_EXPORT_MODELS:
        raise ValueError("too many distinct model ids for one folder each")
    schema_rows = model_schemas(spark, data_dir).select("model_id", "column_path", "spark_type").collect()
    by_model: dict = {}
    for r in schema_rows:
        by_model.setdefault(r["model_id"], []).append((list(r["column_path"]), r["spark_type"]))
    for m, own in models:
        twins = spark.read.schema(columns).parquet(f"{dealt}/model={own}")
        if m is None:
            twins.select("twin_id", "etag", "doc").write.mode("overwrite").parquet(f"{out_dir}/_unknown_model")
            continue
        schema = schema_from_leaves(by_model.get(m, []))
        typed = decode(twins.select("twin_id", J.parse("doc").alias("v")), schema, keep=("twin_id",))
        typed.write.mode("overwrite").parquet(f"{out_dir}/{_path_safe(m)}")
    listed = cur.select("twin_id", "model_id", "etag")
    if not models:
        return listed
    written = spark.read.parquet(*[f"{out_dir}/{_path_safe(m)}" if m is not None else f"{out_dir}/_unknown_model" for m, _ in models])
    return written.select("twin_id").join(listed, "twin_id")


def twin_features(df: DataFrame) -> DataFrame:
    """Feature tokens of a twin document, from its top-level keys outside the identity keys.

    Tokens: ``key:kind`` for every key; ``key=value`` for short strings (units, modes); and
    ``key~e<n>`` with the decimal order of magnitude of numbers. Ids and model ids are never read.
    """
    entries = F.map_entries(J.as_map("v"))
    kept = F.filter(entries, lambda e: ~e["key"].isin("$dtId", "$etag", "$metadata"))

    def tokens_of(e):
        k, val = e["key"], e["value"]
        kind_tok = F.concat(k, F.lit(":"), J.kind(val))
        s = J.to_string(val)
        str_tok = F.when(F.length(s) <= 24, F.concat(k, F.lit("="), F.lower(F.trim(s))))
        x = J.to_double(val)
        mag = F.when(x.isNotNull(), F.concat(k, F.lit("~e"), F.floor(F.log10(F.abs(x) + F.lit(1.0))).cast("int").cast("string")))
        return F.filter(F.array(kind_tok, str_tok, mag), lambda t: t.isNotNull())

    tokens = F.flatten(F.transform(kept, tokens_of))
    return df.withColumn("tokens", F.coalesce(tokens, F.array().cast("array<string>")))


# Places that feature tokens are hashed to, however many different values the documents hold.
FEATURES = 2048


def train_model_predictor(spark: SparkSession, data_dir: str, model_dir: str | None = None):
    """Train a classifier from document features to model id; returns (fitted pipeline, test accuracy).

    Labelled twins are the current twins with a model id; twins whose id ends in 0-7 train
    and those ending in 8 or 9 test. The pipeline is saved under ``model_dir`` when given.

    Every step of the training sends a weight per feature and model to Spark's driver. Tokens are hashed
    to a fixed number of features, so new values in the documents don't make those messages longer.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer

    cur = twin_features(X.current_twins(spark, data_dir)).filter(F.col("model_id").isNotNull())
    last = F.substring("twin_id", -1, 1)
    train = cur.filter(last.isin(*"01234567"))
    test = cur.filter(last.isin("8", "9"))
    indexer = StringIndexer(inputCol="model_id", outputCol="label", handleInvalid="keep").fit(train)
    pipe = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="features", binary=True, numFeatures=FEATURES),
        indexer,
        LogisticRegression(maxIter=100, regParam=1e-3, family="multinomial", aggregationDepth=3),
        IndexToString(inputCol="prediction", outputCol="predicted_model", labels=indexer.labels),
    ])
    fitted = pipe.fit(train)
    scored = fitted.transform(test)
    acc = scored.agg(F.avg((F.col("predicted_model") == F.col("model_id")).cast("double"))).first()[0]
    if model_dir:
        fitted.write().overwrite().save(model_dir)
    return fitted, acc


def predict_twin_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted model of the twin behind every deduplicated update message without a model id."""
    from twinlake.sources import updates as U

    fitted, acc = train_model_predictor(spark, data_dir, scratch_path(spark, "predict_twin_model"))
    spark.sparkContext.setJobDescription(f"predict_twin_model test accuracy {acc:.4f}")
    msgs = U.messages(spark, data_dir).filter(F.col("model_id").isNull()).select("message_id", "twin_id")
    cur = twin_features(X.current_twins(spark, data_dir)).select("twin_id", "tokens")
    scored = fitted.transform(cur.withColumn("model_id", F.lit(None).cast("string")))
    return msgs.join(scored.select("twin_id", "predicted_model"), "twin_id").select("message_id", "twin_id", "predicted_model")
