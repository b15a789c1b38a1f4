"""The paging data source against a replayed service: no network and no port are used."""

import json
import textwrap

import pytest

from twinlake.sources.service import OptionsError, TwinQuerySource, TwinTableSource, check_options

# Made-up service replies: a token response and three pages of two documents, whose
# continuation tokens are strings holding JSON that must come back unchanged.
REPLAY = textwrap.dedent('''
    import json

    TOKENS = [None, '{"token":"a","range":{"min":"1","max":"FF"}}', '{"token":"b"}']
    PAGES = [
        {"value": [{"col1": "r1"}, {"col1": "r2"}], "continuationToken": TOKENS[1]},
        {"value": [{"col1": "r3"}, {"col1": "r4"}], "continuationToken": TOKENS[2]},
        {"value": [{"col1": "r5"}, {"col1": "r6"}], "continuationToken": None},
    ]

    def send(method, url, headers, body):
        if "oauth2/token" in url:
            return 200, "OK", json.dumps({"access_token": "secret-token", "expires_on": "4102444800"})
        if headers.get("Authorization") != "Bearer secret-token" or "api-version=2020-10-31" not in url:
            return 401, "Unauthorized", "{}"
        req = json.loads(body)
        if "query" in req:
            return 200, "OK", json.dumps(PAGES[0])
        i = TOKENS.index(req.get("continuationToken")) if req.get("continuationToken") in TOKENS else -1
        if i <= 0:
            return 400, "Bad Request", '{"error":{"code":"BadToken"}}'
        return 200, "OK", json.dumps(PAGES[i])
''')

OPTIONS = {
    "endpoint": "https://twins.example.net/instance",
    "tenantId": "tenant",
    "clientId": "client",
    "clientSecret": "made-up-secret",
}


@pytest.fixture
def replay(spark, tmp_path):
    p = tmp_path / "twin_replay.py"
    p.write_text(REPLAY)
    spark.sparkContext.addPyFile(str(p))
    spark.dataSource.register(TwinQuerySource)
    return "twin_replay:send"


def test_follows_tokens_to_the_end(spark, replay):
    df = spark.read.format("twinquery").options(**OPTIONS, query="SELECT * FROM DIGITALTWINS", transport=replay).load()
    rows = sorted(df.collect(), key=lambda r: r.page_no)
    assert [r.page_no for r in rows] == [0, 1, 2]
    assert rows[0].request_token is None and rows[1].request_token == '{"token":"a","range":{"min":"1","max":"FF"}}'
    assert rows[2].continuation_token is None
    docs = [d["col1"] for r in rows for d in json.loads(r.body)["value"]]
    assert docs == ["r1", "r2", "r3", "r4", "r5", "r6"]


def test_max_pages_and_parallel_queries(spark, replay):
    queries = json.dumps(["SELECT * FROM DIGITALTWINS", "SELECT R FROM RELATIONSHIPS R"])
    df = spark.read.format("twinquery").options(**OPTIONS, queries=queries, maxPages="1", transport=replay).load()
    assert sorted((r.query_idx, r.page_no) for r in df.collect()) == [(0, 0), (1, 0)]


@pytest.mark.parametrize(
    "change,message",
    [
        ({"endpoint": "http://twins.example.net"}, "https"),
        ({"endpoint": "not a url"}, "https"),
        ({"tenantId": ""}, "tenantid"),
        ({"query": "   "}, "blank"),
        ({"limit": "0"}, "limit"),
        ({"limit": "101"}, "limit"),
        ({"limit": "ten"}, "limit"),
        ({"queries": '["a", "b"]', "continuationToken": "t"}, "single query"),
    ],
)
def test_options_rejected_before_any_request(change, message):
    o = {**OPTIONS, "query": "SELECT * FROM DIGITALTWINS", **change}
    with pytest.raises(OptionsError) as e:
        check_options(o)
    assert message in str(e.value)
    assert "made-up-secret" not in str(e.value)


def test_starts_from_a_saved_token(spark, replay):
    token = '{"token":"a","range":{"min":"1","max":"FF"}}'
    df = spark.read.format("twinquery").options(**OPTIONS, query="SELECT * FROM DIGITALTWINS", continuationToken=token, transport=replay).load()
    assert [json.loads(r.body)["value"][0]["col1"] for r in sorted(df.collect())] == ["r3", "r5"]


# A made-up service with two pages of twins, which notes every request in a file.
NOTING = textwrap.dedent('''
    import json, pathlib

    PAGES = {
        None: [{"$dtId": "a", "level": 1, "status": {"mode": "on"}}, {"$dtId": "b", "level": "two", "Level": True}],
        "next": [{"$dtId": "c", "level": 3, "later": 1, "status": "off"}, 7, {"$dtId": None, "status": {}}],
    }

    def send(method, url, headers, body):
        if "oauth2/token" in url:
            return 200, "OK", json.dumps({"access_token": "t", "expires_on": "4102444800"})
        token = json.loads(body).get("continuationToken")
        with open(pathlib.Path(__file__).with_suffix(".log"), "a") as f:
            f.write(f"{token}\\n")
        return 200, "OK", json.dumps({"value": PAGES[token], "continuationToken": None if token else "next"})
''')


@pytest.fixture
def noted(spark, tmp_path):
    (tmp_path / "noting.py").write_text(NOTING)
    spark.dataSource.register(TwinTableSource)
    spark.dataSource.register(TwinQuerySource)
    return f"{tmp_path}/noting.py:send"


def test_typed_table_from_code_and_sql(spark, noted):
    options = {**OPTIONS, "query": "SELECT * FROM DIGITALTWINS", "limit": "2", "transport": noted}
    df = spark.read.format("twins").options(**options).load()
    assert df.schema.simpleString() == "struct<$dtId:string,level:double,level__1:string,status:struct<mode:string>,Level:boolean>"
    rows = [
        ("a", 1.0, None, ("on",), None), ("b", None, "two", None, True), ("c", 3.0, None, None, None), (None,) * 5, (None, None, None, (None,), None),
    ]
    assert [tuple(r) for r in df.collect()] == rows
    given = ", ".join(f"{k} '{v}'" for k, v in options.items())
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW live_twins (`$dtId` STRING, level__1 STRING) USING twins OPTIONS ({given})")
    assert [tuple(r) for r in spark.sql("SELECT * FROM live_twins WHERE level__1 IS NOT NULL").collect()] == [("b", "two")]
    with pytest.raises(Exception, match="unsupported column types: n int"):
        spark.read.format("twins").schema("n int").options(**options).load().collect()


def test_stream_goes_on_after_the_last_page_read(spark, noted, tmp_path):
    def run():
        pages = spark.readStream.format("twinquery").options(**OPTIONS, query="SELECT * FROM DIGITALTWINS", transport=noted).load()
        out = pages.writeStream.option("checkpointLocation", str(tmp_path / "ck")).format("parquet")
        return out.trigger(availableNow=True).start(str(tmp_path / "pages")).awaitTermination(60)

    # Each run reads what can be planned at its start: one page.
    assert [run(), spark.read.parquet(str(tmp_path / "pages")).count()] == [True, 1]
    assert run() and run()
    saved = spark.read.parquet(str(tmp_path / "pages")).orderBy("page_no").collect()
    assert [(r.page_no, r.request_token, r.continuation_token) for r in saved] == [(0, None, "next"), (1, "next", None)]
    # The first page was requested before the restart only.
    assert (tmp_path / "noting.log").read_text().split() == ["None", "next"]
