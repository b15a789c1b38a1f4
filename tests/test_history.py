import datetime as dt
import json

import pytest

from twinlake.plans import history, twins


def _line(run, line, twin, etag):
    doc = {"$dtId": twin, "$etag": etag, "name": twin, "$metadata": {"$model": "dtmi:x:Room;1"}}
    return (run, line, dt.datetime(2026, 3, run), json.dumps(doc))


# Exports made up for the test; the second run changes one twin and lacks another. The third has
# only a truncated line.
EXPORTS = [
    _line(1, 1, "room-07-1", "a"), _line(1, 2, "room-07-2", "a"),
    _line(2, 1, "room-07-1", "b"),
    (3, 1, dt.datetime(2026, 3, 3), '{"$dtId":"room-07-1"'),
]


def _rows(df):
    return sorted((r.twin_id, r.etag, r.versions) for r in df.collect())


@pytest.mark.parametrize("stopped", [True, False])
def test_loads_end_in_the_merged_table_also_after_a_stop(spark, tables, tmp_path, monkeypatch, stopped):
    d = tables(twin_exports=EXPORTS)
    loader = history.ExportLoader(spark, str(tmp_path / "state"))
    assert loader.load(d, only_ids={1}) == [1]
    if stopped:
        with monkeypatch.context() as m:
            m.setattr(loader, "refresh", lambda schema: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                loader.load(d)
    assert loader.load(d) == [2, 3]
    assert loader.load(d) == []
    assert _rows(loader.current()) == _rows(history.upsert_current_twins(spark, d))
    assert ("room-07-1", "b", 2) in _rows(loader.current())


def test_reasons_of_unusable_lines(spark, tables):
    docs = ['[{"a":1,"a":2}]', '{"$dtId":"a","$dtId":"b"}', '{"$dtId":', "7", '{"$dtId":1}', '{"$dtId":"a"}', '{"$dtId":"a","$metadata":{"$model":"m"}}']
    d = tables(twin_exports=[(1, i, dt.datetime(2026, 3, 1), t) for i, t in enumerate(docs)], relationship_exports=[])
    got = sorted((r.line_no, r.reason) for r in twins.quarantine_export_lines(spark, d).collect())
    assert got == [(0, "not_object"), (1, "duplicate_key"), (2, "unparseable"), (3, "not_object"), (4, "missing_id"), (5, "missing_field")]
