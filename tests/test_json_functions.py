import datetime as dt

from pyspark.sql import functions as F

from twinlake.functions import json as J

UTC = dt.timezone.utc


def _eval(spark, values, expr_fn, col="s"):
    df = spark.createDataFrame([(v,) for v in values], f"{col} string")
    return [r[0] for r in df.select(expr_fn(F.col(col))).collect()]


def test_kinds(spark):
    docs = ['1', '1.5', '123456789012345678901234', 'true', '"x"', '"2021-05-06T07:08:09Z"', '"2021-05-06"', 'null', '{}', '[1]']
    got = _eval(spark, docs, lambda c: J.kind(J.parse(c)))
    assert got == ["double", "double", "double", "boolean", "string", "timestamp", "string", "null", "struct", "array"]


def test_iso_timestamps_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        cases = {
            "2021-05-06T07:08:09Z": "2021-05-06T07:08:09.000000Z",
            "2021-05-06t07:08:09z": "2021-05-06T07:08:09.000000Z",
            "2021-05-06T07:08:09": "2021-05-06T07:08:09.000000Z",
            "2021-05-06T07:08:09.1234569Z": "2021-05-06T07:08:09.123456Z",
            "2021-05-06T07:08": "2021-05-06T07:08:00.000000Z",
            "2021-05-06T07:08+02:00": "2021-05-06T05:08:00.000000Z",
            "2021-05-06T07:08:09+02:00[Europe/Paris]": "2021-05-06T05:08:09.000000Z",
            "2021": None,
            "2021-05-06": None,
            "2021-05-06 07:08:09": None,
            "2021-02-30T00:00:00Z": None,
            "2021-05-06T24:00:00Z": None,
            "05/06/2021": None,
        }
        got = _eval(spark, list(cases), lambda c: J.utc_iso(J.iso_timestamp(c)))
        assert got == list(cases.values())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_strict_decoding_never_coerces(spark):
    docs = ['{"a": 12}', '{"a": "12"}', '{"a": true}', '{"a": null}', '{"a": [1]}', '{"a": {"b": 1}}', '{"b": 1}']
    def v(c):
        return J.get_key(J.parse(c), "a")

    assert _eval(spark, docs, lambda c: J.to_double(v(c))) == [12.0, None, None, None, None, None, None]
    assert _eval(spark, docs, lambda c: J.to_string(v(c))) == [None, "12", None, None, None, None, None]
    assert _eval(spark, docs, lambda c: J.to_boolean(v(c))) == [None, None, True, None, None, None, None]


def test_json_problems(spark):
    texts = ['{"a":1}', '{"a":1,"a":2}', '{"a":{"b":1,"b":1}}', '{"a":1', "[1,2]"]
    assert _eval(spark, texts, J.json_problem) == [None, "duplicate_key", "duplicate_key", "unparseable", None]


def test_keys_are_exact(spark):
    doc = '{"temp": 1, "Temp": 2, "fw.channel": "x", "a__b": 3, "$dtId": "d"}'
    p = J.parse
    assert _eval(spark, [doc], lambda c: J.to_double(J.get_key(p(c), "Temp"))) == [2.0]
    assert _eval(spark, [doc], lambda c: J.to_string(J.get_key(p(c), "fw.channel"))) == ["x"]
    assert _eval(spark, [doc], lambda c: J.to_double(J.get_key(p(c), "a__b"))) == [3.0]
    assert _eval(spark, [doc], lambda c: J.to_string(J.get_key(p(c), "$dtId"))) == ["d"]


def test_json_pointer(spark):
    doc = '{"status": {"set/point": 5, "m~x": "y"}, "tags": ["a", "b"]}'
    ptrs = ["/status/set~1point", "/status/m~0x", "/tags/1", "/missing", "/tags/9"]
    df = spark.createDataFrame([(doc, p) for p in ptrs], "d string, p string")
    got = [r[0] for r in df.select(J.to_json(J.follow_pointer(J.parse("d"), J.pointer_segments("p")))).collect()]
    assert got == ["5", '"y"', '"b"', None, None]


def test_text_behind_a_value_is_refused(spark):
    # Deliberately broken texts, made up for the test.
    good = ['{"a":1}', " [1, 2]\n", '"x"', "3", "null", '{"a":"]"}']
    bad = ['{"a":1}garbage', '{"a":1}]', "1,2", '{"a":1}{"b":2}', '"a":1', "[1]]", ""]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string").repartition(2)
    got = {r.t: r.problem for r in df.select("t", J.json_problem("t").alias("problem")).collect()}
    assert got == {**dict.fromkeys(good), **dict.fromkeys(bad, "unparseable")}


def test_line_break_behind_a_date_time_is_refused(spark):
    df = spark.createDataFrame([("2026-03-01T10:00:00Z",), ("2026-03-01T10:00:00Z\n",)], "t string")
    assert [r.v is not None for r in df.select(J.iso_timestamp("t").alias("v")).collect()] == [True, False]


def test_problems_are_told_apart(spark):
    cases = {
        '{"a":1}': None, "[1]": None, '{"a":1,"a":2}': "duplicate_key", '[{"a":{"b":1,"b":[1]}}]': "duplicate_key", "{'value':[]}": "unparseable",
        '{"a":1,"a":2': "unparseable", '{"a":1,"a":2} x': "unparseable", "": "unparseable", None: "unparseable", '{"a":1,"a":2},{"b":1}': "unparseable",
    }
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    assert {r.t: r.p for r in df.select("t", J.json_problem("t").alias("p")).collect()} == cases
