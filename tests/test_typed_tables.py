"""Typed tables, the merged table and replayed reads, on small made-up queries and pages."""

import json
from datetime import datetime

import pytest

from twinlake.plans import pages

AT = datetime(2026, 3, 1)
DOCS = {
    # Kinds that clash, names that differ only in case, nulls, arrays and documents that are no objects.
    1: [{"a": 1, "A": "x", "s": {"t": "2026-03-01T10:00:00.5+02:00", "n": None}}, {"a": "one", "s": 5, "l": [1]}, 3, {"a": True, "s": {"t": "no time"}}],
    2: [{"a": 2**60, "b": "2026-03-01", "d": "2026-03-01T10:00Z"}, {"b": {"c": 0.5}, "a": "7"}],
    3: [{"a": 1}],
    4: [None, []],
    6: [{"a": {}, "z": None}],
}
SCHEMAS = {2: "a DOUBLE, a__1 STRING, b STRUCT<c: DOUBLE>, d STRING, d__1 TIMESTAMP", 3: "a INT"}


def page(query, number, docs, sent=None, token=None, status=200, attempt=1, body=None):
    return query, number, attempt, status, AT, sent, token, body or json.dumps({"value": docs, "continuationToken": token})


@pytest.fixture
def saved(tables):
    option = lambda q: (q, AT, "https://twins.example", "tenant", "client" if q != 5 else None, "vault-entry", "SELECT * FROM DIGITALTWINS", None, SCHEMAS.get(q))
    rows = [page(q, 0, docs) for q, docs in DOCS.items()]
    return tables(twin_queries=[option(q) for q in [1, 2, 3, 4, 5, 6]], result_pages=rows + rows[:1] + [page(5, 0, [{"a": 1}])])


def by_place(df):
    return {(r.query_id, r.page_no, r.pos): json.loads(r.row_json) for r in df.collect()}


def test_one_typed_table_per_query(spark, saved, tmp_path):
    assert by_place(pages.typed_tables_by_query(spark, saved, str(tmp_path / "typed"))) == {
        # A date-time fits the text column beside its own, too.
        (1, 0, 0): {"a": 1, "A": "x", "s": {"t": "2026-03-01T08:00:00.500000Z", "t__1": "2026-03-01T10:00:00.5+02:00"}},
        (1, 0, 1): {"a__1": "one", "s__1": 5},
        (1, 0, 2): {},
        (1, 0, 3): {"a__2": True, "s": {"t__1": "no time"}},
        (2, 0, 0): {"a": 2.0**60, "d": "2026-03-01T10:00Z", "d__1": "2026-03-01T10:00:00.000000Z"},
        (2, 0, 1): {"a__1": "7", "b": {"c": 0.5}},
        (6, 0, 0): {},
    }
    # Any reader sees ordinary nested columns.
    table = spark.read.parquet(str(tmp_path / "typed" / "query_id=2"))
    assert table.drop("_row").schema.simpleString() == "struct<a:double,a__1:string,b:struct<c:double>,d:string,d__1:timestamp>"
    assert table.filter("b.c = 0.5").count() == 1


def test_entities_share_one_schema(spark, saved):
    got = by_place(pages.read_entities(spark, saved))
    assert set(got) == {(1, 0, i) for i in range(4)} | {(4, 0, 0), (4, 0, 1), (6, 0, 0)}
    assert got[1, 0, 3] == {"a__2": True, "s": {"t__1": "no time"}} and got[4, 0, 1] == {}


def test_no_queries_and_no_pages(spark, tables):
    empty = tables(twin_queries=[], result_pages=[])
    for job in (pages.typed_tables_by_query, pages.read_entities, pages.replay_paged_query):
        assert job(spark, empty).count() == 0


def test_replay_tells_how_each_query_ends(spark, tables):
    option = lambda q: (q, AT, "https://twins.example", "tenant", "client", "vault-entry", "SELECT * FROM DIGITALTWINS", None, None)
    rows = [
        # Answers out of order, a failed attempt, an empty page in between.
        page(1, 0, [1, 2], None, "t1"), page(1, 7, [], "t1", "t2"), page(1, 3, [3], "t2"), page(1, 3, [], "t2", status=503),
        page(2, 0, [1], None, '{"t": "a"}'), page(2, 1, [2], '{"t":"a"}'),
        page(3, 0, [1], None, "x"), page(3, 1, [1], "x", "x"),
        page(4, 0, [1], None, "x"), page(4, 1, None, "x", body='{"value": [1'),
    ]
    got = pages.replay_paged_query(spark, tables(twin_queries=[option(q) for q in range(1, 6)], result_pages=rows)).collect()
    assert sorted(map(tuple, got)) == [
        (1, 1, None, 0, 2, "next"), (1, 2, "t1", 7, 0, "next"), (1, 3, "t2", 3, 1, "end"),
        (2, 1, None, 0, 1, "next"), (2, 2, '{"t": "a"}', None, None, "no_page"),
        (3, 1, None, 0, 1, "next"), (3, 2, "x", 1, 1, "next"), (3, 3, "x", 1, None, "repeated"),
        (4, 1, None, 0, 1, "next"), (4, 2, "x", 1, None, "bad_page"),
        (5, 1, None, None, None, "no_page"),
    ]


def test_typed_tables_check_their_pages_once(spark, saved, tmp_path, monkeypatch):
    checks, good_pages = [], pages.P.good_pages
    monkeypatch.setattr(pages.P, "good_pages", lambda p: checks.append(1) or good_pages(p))
    pages.typed_tables_by_query(spark, saved, str(tmp_path / "typed"))
    assert len(checks) == 1
