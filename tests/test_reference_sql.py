"""Queries checked against the SQL statement of what they compute, run in DuckDB."""

import math
import os

import duckdb
import pytest

from twinlake.plans import feed, pages

CASES = [
    ("dedupe_updates", feed.dedupe_updates, feed.DEDUPE_UPDATES_SQL),
    ("late_update_report", feed.late_update_report, feed.LATE_UPDATE_REPORT_SQL),
    ("resume_paged_query", pages.resume_paged_query, pages.RESUME_PAGED_QUERY_SQL),
]


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        v = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    return v


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, sf, name, fn, sql):
    d = os.path.join(data_root, sf)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("twin_updates", "result_pages"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    want = sorted(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())
    df = fn(spark, d)
    got = sorted(tuple(_norm(x) for x in r) for r in df.collect())
    assert got == want
