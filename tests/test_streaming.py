"""Streaming jobs give the batch result, also when deliveries of one message differ."""

import datetime as dt
import json

from twinlake.plans import feed, pages
from twinlake.sources.tables import SCHEMAS
from twinlake.streaming import latest, schemas, silence

START = dt.datetime(2024, 1, 1, 8)


def delivery(message, minute, delay, value, path="/t"):
    at = START + dt.timedelta(minutes=minute)
    return dict(message_id=message, twin_id="a", model_id="m", event_time=at, enqueued_at=at + dt.timedelta(minutes=delay),
                patch='[{"op":"replace","path":"%s","value":%s}]' % (path, value))


# Made-up messages: redeliveries with other values, before and after the first one, and one that is too late.
ROWS = [
    delivery(1, 5, 1, 10), delivery(1, 5, 150, 99),
    delivery(2, 10, 30, 98), delivery(2, 10, 2, 20),
    delivery(3, 20, 121, 97),
    delivery(4, 70, 1, 30), delivery(4, 70, 1, 30),
    delivery(5, 600, 1, 40),
]


def test_latest_values_equal_the_batch_result(spark, tables):
    folder = tables(twin_updates=ROWS + [delivery(6, 5, 9, 1, "/u"), delivery(6, 5, 3, 2, "/v")])
    got = latest.latest_property_stream(spark, folder)
    want = feed.latest_property_values(spark, folder)
    assert got.columns == want.columns and sorted(got.collect()) == sorted(want.collect())
    assert sorted(r.path for r in got.collect()) == ["/t", "/v"]


def test_silences_after_restarts_and_late_messages(spark, tmp_path):
    """Made-up messages in three runs of the stream; each run sees one more file."""
    def at(day, twin, message, delay=0):
        when = START + dt.timedelta(days=day)
        return dict(message_id=message, twin_id=twin, model_id="m", event_time=when,
                    enqueued_at=when + dt.timedelta(days=delay), patch="")

    def run(*rows):
        spark.createDataFrame(rows, SCHEMAS["twin_updates"]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/twin_updates.parquet")
        silence.start_message_log(spark, str(tmp_path), f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
        found = silence.current_silences(spark, f"{tmp_path}/out").collect()
        days = lambda t: t and (t - START).total_seconds() / 86400
        return sorted((r.twin_id, days(r.silent_from), days(r.resumed_at)) for r in found)

    assert run(at(0, "a", 1), at(0, "b", 2), at(7, "b", 3), at(20, "c", 4)) == [("a", 0, None), ("b", 7, None)]
    # A message of "a" ends its silence and one of "b" comes late; message 4 is delivered again, with another time.
    assert run(at(18, "a", 5), at(13, "b", 6), at(2, "c", 4, 30)) == [("a", 0, 18)]
    assert run(at(9, "a", 7), at(20.5, "d", 8)) == [("a", 0, 9), ("a", 9, 18), ("b", 13, None)]


def test_schemas_grow_with_new_pages_only(spark, tmp_path):
    """Made-up pages: a later page arrives first, one page is saved again, another is saved twice."""
    def page(no, attempt, *docs, status=200):
        body = json.dumps({"value": list(docs), "continuationToken": None})
        return dict(query_id=1, page_no=no, attempt=attempt, http_status=status, fetched_at=START + dt.timedelta(hours=10 * no + attempt),
                    request_token=None, continuation_token=None, body=body)

    def run(*rows):
        if rows:
            spark.createDataFrame(rows, SCHEMAS["result_pages"]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/result_pages.parquet")
        schemas.profile_new_pages(spark, str(tmp_path), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        rows = schemas.profiled_schemas(spark, f"{tmp_path}/out").collect()
        full = pages.infer_schema_full_scan(spark, str(tmp_path)).collect()
        assert sorted(r[:3] for r in rows) == sorted(tuple(r) for r in full)
        return {"/".join(r.column_path): (r.spark_type, r.documents, (r.added_at - START).total_seconds() / 3600) for r in rows}

    second = page(2, 1, {"a": 1, "o": {"x": None}}, {"a": 2, "gone": True})
    assert run(second) == {"a": ("double", 2, 21), "o/x": ("string", 1, 21), "gone": ("boolean", 1, 21)}
    first = run(page(1, 1, {"a": "text", "t": [1]}), second)
    assert first == {"a": ("string", 1, 11), "a__1": ("double", 2, 21), "o/x": ("string", 1, 21), "gone": ("boolean", 1, 21)}
    assert run() == first
    assert run(page(2, 2, {"a": 3, "o": {"x": 5}}), page(1, 2, status=500)) == {
        "a": ("string", 1, 11), "a__1": ("double", 1, 22), "o/x": ("double", 1, 22)}
