import datetime as dt

from twinlake.plans import pages

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _page(q, n, attempt, status, body, req=None, cont=None, secs=0):
    return (q, n, attempt, status, T0 + dt.timedelta(seconds=secs), req, cont, body)


# Saved responses made up for the test: a failed attempt before a good one, an exact copy,
# a damaged body, a page without `value`, an empty page that still carries a token.
ROWS = [
    _page(1, 0, 1, 429, '{"error":{"code":"TooMany","message":"later"}}'),
    _page(1, 0, 2, 200, '{"value":[{"a":1},{"a":"x"}],"continuationToken":"{\\"t\\":1}"}', cont='{"t":1}', secs=1),
    _page(1, 0, 2, 200, '{"value":[{"a":1},{"a":"x"}],"continuationToken":"{\\"t\\":1}"}', cont='{"t":1}', secs=1),
    _page(1, 1, 1, 200, '{"value":[],"continuationToken":"{\\"t\\":2}"}', req='{"t":1}', cont='{"t":2}', secs=2),
    _page(1, 2, 1, 200, '{"value":[{"a":2.5,"b":{"c":true}}],"continuationToken":null}', req='{"t":2}', secs=3),
    _page(2, 0, 1, 200, '{"value":[{"a":1}', secs=5),
    _page(3, 0, 1, 200, '{"items":[]}', secs=6),
    _page(3, 1, 1, 200, '{"value":{"a":1}}', req="x", cont="y", secs=7),
    _page(4, 0, 1, 200, '{"value":[{"a":1,"a":2}]}', secs=8),
]


def test_quarantine_and_unpack(spark, tables):
    d = tables(result_pages=ROWS)
    bad = {(r.query_id, r.page_no, r.attempt): r.reason for r in pages.quarantine_bad_pages(spark, d).collect()}
    assert bad == {
        (1, 0, 1): "http_error",
        (2, 0, 1): "unparseable",
        (3, 0, 1): "no_value",
        (3, 1, 1): "value_not_array",
        (4, 0, 1): "duplicate_key",
    }
    docs = sorted((r.query_id, r.page_no, r.pos, r.doc) for r in pages.unpack_pages(spark, d).collect())
    assert docs == [(1, 0, 0, '{"a":1}'), (1, 0, 1, '{"a":"x"}'), (1, 2, 0, '{"a":2.5,"b":{"c":true}}')]


def test_token_chain_and_resume(spark, tables):
    d = tables(result_pages=ROWS)
    chains = {r.query_id: r for r in pages.check_token_chains(spark, d).collect()}
    assert (chains[1].pages, chains[1].broken_links, chains[1].complete) == (3, 0, True)
    assert chains[3].broken_links == 1 and chains[3].first_broken_page == 1 and not chains[3].complete
    resume = {r.query_id: r for r in pages.resume_paged_query(spark, d).collect()}
    assert resume[1].done and resume[1].resume_token is None and resume[1].pages_saved == 3
    assert not resume[3].done and resume[3].resume_token == "y"


def test_fetch_stats(spark, tables):
    d = tables(result_pages=ROWS)
    s = {r.query_id: r for r in pages.page_fetch_stats(spark, d).collect()}
    assert (s[1].rows, s[1].failed, s[1].pages, s[1].documents, s[1].bad_pages) == (5, 1, 3, 3, 0)
    assert s[1].elapsed_s == 3.0
    assert (s[3].documents, s[3].bad_pages) == (0, 2)
