import datetime as dt

from twinlake.plans import pages

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
QUERY = (7, T0, "https://twins.example.net", "tenant", "client", "kv/reader", "SELECT * FROM DIGITALTWINS", None, None)


def _pages(*bodies):
    return [(7, i, 1, 200, T0, None, None, b) for i, b in enumerate(bodies)]


def _schema(spark, d, fn=pages.infer_schema):
    return sorted((tuple(r.column_path), r.spark_type) for r in fn(spark, d).collect())


def test_type_conflict_splits_into_siblings(spark, tables):
    body1 = '{"value":[{"$dtId":"a","dt":{"$dtId":"a","data":{"temperature":20.5}}},' \
            '{"$dtId":"b","dt":{"$dtId":"b","data":{"co2":400,"pressure":"high"}}}]}'
    body2 = '{"value":[{"$dtId":"c","dt":{"$dtId":"c","data":{"temperature":21,"co2":410,"pressure":1013}}}]}'
    d = tables(twin_queries=[QUERY], result_pages=_pages(body1, body2))
    assert _schema(spark, d) == [
        (("$dtId",), "string"),
        (("dt", "$dtId"), "string"),
        (("dt", "data", "co2"), "double"),
        (("dt", "data", "pressure"), "string"),
        (("dt", "data", "pressure__1"), "double"),
        (("dt", "data", "temperature"), "double"),
    ]
    rows = {(r.pos, r.page_no, tuple(r.column_path)): r.value_text for r in pages.read_inferred(spark, d).collect()}
    assert rows[(0, 1, ("dt", "data", "pressure__1"))] == "1013.0"
    assert (0, 1, ("dt", "data", "pressure")) not in rows
    assert rows[(1, 0, ("dt", "data", "pressure"))] == "high"


def test_struct_conflict_names_children_under_struct_column(spark, tables):
    body = '{"value":[{"fw":"1.2"},{"fw":{"version":"2.0"}},{"fw":{"channel":"beta"}}]}'
    d = tables(twin_queries=[QUERY], result_pages=_pages(body))
    assert _schema(spark, d) == [(("fw",), "string"), (("fw__1", "channel"), "string"), (("fw__1", "version"), "string")]


def test_sample_with_null_or_array_fails_but_full_scan_tolerates(spark, tables):
    body = '{"value":[{"a":1,"n":null,"tags":["x"]},{"a":"t","n":null}]}'
    d = tables(twin_queries=[QUERY], result_pages=_pages(body))
    assert _schema(spark, d) == []
    assert _schema(spark, d, pages.infer_schema_full_scan) == [(("a",), "double"), (("a__1",), "string"), (("n",), "string")]


def test_keys_after_sample_are_dropped(spark, tables):
    q = QUERY[:7] + (1, None)
    body = '{"value":[{"a":1},{"a":2,"late":true}]}'
    d = tables(twin_queries=[q], result_pages=_pages(body))
    assert _schema(spark, d) == [(("a",), "double")]
    got = sorted((r.pos, tuple(r.column_path), r.value_text) for r in pages.read_inferred(spark, d).collect())
    assert got == [(0, ("a",), "1.0"), (1, ("a",), "2.0")]


def test_user_schema_decodes_without_inference(spark, tables):
    q = QUERY[:8] + ("`$dtId` STRING, reading DOUBLE, seen__1 BOOLEAN",)
    body = '{"value":[{"$dtId":"x","reading":"FAULT","seen":true},{"$dtId":"y","reading":3}]}'
    d = tables(twin_queries=[q], result_pages=_pages(body))
    got = sorted((r.pos, tuple(r.column_path), r.value_text) for r in pages.read_with_schema(spark, d).collect())
    assert got == [(0, ("$dtId",), "x"), (0, ("seen__1",), "true"), (1, ("$dtId",), "y"), (1, ("reading",), "3.0")]


def test_unsupported_user_type_fails_the_query(spark, tables):
    q = QUERY[:8] + ("a STRING, b ARRAY<STRING>",)
    d = tables(twin_queries=[q], result_pages=_pages('{"value":[{"a":"x"}]}'))
    assert pages.read_with_schema(spark, d).count() == 0


def test_profile_independent_of_page_size(spark, tables):
    docs = ['{"a":1}', '{"a":"s","b":{"c":true}}', '{"b":2}', '{"a":1.5}']
    one = tables(twin_queries=[QUERY], result_pages=_pages('{"value":[' + ",".join(docs) + "]}"))
    assert sorted(pages.split_type_conflicts(spark, one).select("path", "kind", "column_path").collect()) == sorted(
        [
            (["a"], "double", ["a"]),
            (["a"], "string", ["a__1"]),
            (["b"], "struct", ["b"]),
            (["b", "c"], "boolean", ["b", "c"]),
            (["b"], "double", ["b__1"]),
        ]
    )
