"""Work that must grow no faster than the tables: each text parsed once, each step done once, no large broadcasts."""

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from twinlake.llm import language, near_duplicates
from twinlake.operators import graph, schema
from twinlake.plans import combined, feed, twins
from twinlake.sources import exports as X
from twinlake.sources import pages as P
from twinlake.sources import updates as U
from twinlake.sources.tables import SCHEMAS
from twinlake.streaming import latest

START = dt.datetime(2024, 1, 1, 8)


def message(n, value="1"):
    """A made-up update message."""
    return dict(message_id=n, twin_id=f"t-{n}", model_id="m", event_time=START, enqueued_at=START, patch='[{"op":"add","path":"/a","value":%s}]' % value)


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def counted(spark, name):
    """A function that returns its argument, and the number of its calls."""
    calls = spark.sparkContext.accumulator(0)

    def same(x):
        calls.add(1)
        return x

    return F.udf(same, "string")(name).alias(name), calls


def test_filters_do_not_parse_a_patch_again(spark, tables):
    ops = U.operations(spark, tables(twin_updates=[message(1)]))
    assert plan(ops.filter("kind = 'double' and path = '/a'")).lower().count("parsejson(") == 1


def test_operations_are_not_broadcast(spark, tables):
    ops = U.operations(spark, tables(twin_updates=[message(1)])).select("twin_id", "path")
    join = ops.join(spark.createDataFrame([("t-1",)], "twin_id string"), "twin_id")
    assert "BroadcastHashJoin" not in join._jdf.queryExecution().sparkPlan().toString()


def test_a_page_is_parsed_once_to_check_it(spark, tables):
    body = spark.createDataFrame([("{}",)], "body string")
    checked = body.filter(P.page_problem(F.lit(200), "body").isNull())
    # Texts that can't be parsed are looked at again, to tell why.
    assert plan(checked).lower().count("parsejson(") == 2


def test_no_sketch_of_twins_per_message(spark, tables):
    found = feed.approx_distinct_twins_per_model(spark, tables(twin_updates=[message(1), message(2)]))
    steps = [s for s in found._jdf.queryExecution().sparkPlan().toString().splitlines() if "approx_count_distinct" in s]
    assert steps and not any("message_id" in s for s in steps)
    assert [tuple(r) for r in found.collect()] == [("m", 2, 2.0)]


def test_spells_read_their_values_once(spark):
    rows = [("t", "/on", START + dt.timedelta(days=d), d, 0, d % 2 == 0) for d in range(4)]
    values = spark.createDataFrame(rows, "twin_id string, path string, event_time timestamp, message_id long, op_index int, b boolean")
    twin, calls = counted(spark, "twin_id")
    assert feed.true_spells(values.select(twin, *values.columns[1:])).count() == 2
    assert calls.value == 4


def test_hops_read_vertices_once(spark):
    ids = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "twin_id string")
    edges = spark.createDataFrame([("a", "b"), ("c", "b"), ("c", "d"), ("d", "gone")], "src string, dst string")
    twin, calls = counted(spark, "twin_id")
    assert sorted(graph.hops(ids.select(twin), edges, "a").collect()) == [("a", 0), ("b", 1), ("c", 2), ("d", 3)]
    assert calls.value == 4


def test_schemas_read_documents_once(spark):
    nodes = spark.createDataFrame([("q", ["a"], "double", 1), ("q", ["a"], "string", 2)], "q string, path array<string>, kind string, pos int")
    query, calls = counted(spark, "q")
    leaves = schema.infer_full(nodes.select(query, "path", "kind", "pos"), ["q"], ["pos"]).collect()
    assert sorted(r.column_path[0] for r in leaves) == ["a", "a__1"] and calls.value == 2


def test_small_files_are_read_in_one_batch(spark, tmp_path):
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting, None)
    spark.createDataFrame([message(n) for n in range(3)], SCHEMAS["twin_updates"]).repartition(3, "message_id").write.parquet(f"{tmp_path}/twin_updates.parquet")
    latest.start_latest(spark, str(tmp_path), f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    assert os.listdir(f"{tmp_path}/out/changes") == ["batch=0"]
    assert latest.current_values(spark, f"{tmp_path}/out").count() == 3 and spark.conf.get(setting, None) == before


def test_texts_reach_python_a_few_at_a_time(spark):
    texts = spark.range(0, 3000, numPartitions=1).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    sizes = spark.sparkContext.accumulator(0)

    def seen(ids: pd.Series) -> pd.Series:
        sizes.add(len(ids) > 1000)
        return ids

    docs = texts.withColumn("doc_id", F.pandas_udf(seen, "long")("doc_id"))
    assert near_duplicates.duplicate_classes(docs).count() == 3000
    assert sizes.value == 0 and spark.conf.get(key) == before


def test_predictor_has_one_size_for_any_number_of_values(spark, tables):
    def line(n):
        model, key = ("m1", "area") if n % 2 else ("m2", "power")
        doc = '{"$dtId":"t-%d","$metadata":{"$model":"%s"},"name":"made up %d","%s":%d}' % (n, model, n, key, n)
        return dict(export_id=1, line_no=n, exported_at=START, doc=doc)

    fitted, accuracy = twins.train_model_predictor(spark, tables(twin_exports=[line(n) for n in range(40)]))
    assert accuracy == 1.0
    assert fitted.stages[-2].coefficientMatrix.numCols == twins.FEATURES


def test_numbers_of_the_feed_are_read_once(spark, tables):
    data = tables(twin_updates=[message(1)])
    for query in (feed.reading_anomalies, feed.forecast_property_values):
        assert "parsejson(" not in plan(query(spark, data)).lower()


def test_the_end_of_the_feed_needs_no_deduplication(spark, tables, monkeypatch):
    data = tables(twin_updates=[message(1)], relationship_exports=[dict(export_id=1, line_no=1, exported_at=START, doc="{}")])
    checked, calls = counted(spark, "twin_id")
    messages = U.messages(spark, data).withColumn("twin_id", checked)
    monkeypatch.setattr(U, "messages", lambda *_: messages)
    located = feed.updates_with_location_as_of(spark, data)
    assert calls.value == 0
    assert located.count() == 0 and calls.value > 0


def test_exported_twins_are_parsed_once_for_air_handlers(spark, tables, monkeypatch):
    doc = '{"$dtId":"ahu-00-1","$metadata":{"$model":"dtmi:northwind:facility:AirHandler;1"}}'
    line = dict(export_id=1, line_no=1, exported_at=START, doc=doc)
    data = tables(twin_updates=[message(1)], twin_exports=[line], relationship_exports=[{**line, "doc": "{}"}])
    reads, lines = [], X.twin_lines
    monkeypatch.setattr(X, "twin_lines", lambda *a: reads.append(1) or lines(*a))
    assert combined.air_handling_of_empty_rooms(spark, data).count() == 0
    assert len(reads) == 1


def test_only_patches_that_may_hold_a_path_are_parsed(spark, tables, monkeypatch):
    escaped = {**message(2), "patch": r'[{"op":"add","path":"\/\u0061","value":2}]'}
    other = {**message(3), "patch": '[{"op":"add","path":"/b","value":3}]'}
    parsed, explode = [], U.explode_operations
    monkeypatch.setattr(U, "explode_operations", lambda m: parsed.append(m) or explode(m))
    ops = U.operations_at(spark, tables(twin_updates=[message(1), escaped, other]), "/a")
    assert sorted(r.message_id for r in ops.collect()) == sorted(r.message_id for r in parsed[0].collect()) == [1, 2]


def test_relationships_of_past_runs_are_not_parsed(spark, tables, monkeypatch):
    twin = '{"$dtId":"room-00-1","$metadata":{"$model":"m"}}'
    link = '{"$relationshipId":"r","$sourceId":"room-00-1","$targetId":"b","$relationshipName":"isPartOf"}'
    rows = lambda doc: [dict(export_id=n, line_no=1, exported_at=START + dt.timedelta(days=n), doc=doc) for n in (1, 2)]
    parsed, with_parts = [], X._with_parts
    monkeypatch.setattr(X, "_with_parts", lambda lines, parts: parsed.append(lines) or with_parts(lines, parts))
    found = X.current_relationships(spark, tables(twin_exports=rows(twin), relationship_exports=rows(link)))
    assert [(r.export_id, r.src, r.dst) for r in found.collect()] == [(2, "room-00-1", "b")]
    assert [r.export_id for r in parsed[-1].collect()] == [2]


def test_no_text_is_shuffled_to_drop_few_duplicates(spark):
    docs = spark.createDataFrame([(1, "a made up text"), (2, "a made up text"), (3, "another one")], "doc_id long, text string")
    kept = near_duplicates.drop_duplicates(docs)
    assert "BroadcastHashJoin" in kept._jdf.queryExecution().sparkPlan().toString()
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_a_filter_on_the_language_does_not_read_texts_again(spark):
    docs = spark.createDataFrame([(1, "a made up text"), (2, "12")], "doc_id long, text string")
    known = language.identify(docs, {"en": [ord("a")]}).filter("lang_pred != 'und'")
    assert known._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython") == 1
    assert [(r.doc_id, r.lang_pred) for r in known.collect()] == [(1, "en")]
