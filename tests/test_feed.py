import datetime as dt

from twinlake.plans import feed

T0 = dt.datetime(2026, 3, 1)  # naive: the test session runs in UTC


def _t(hours):
    return T0 + dt.timedelta(hours=hours)


def _msg(mid, twin, et_h, patch, enq_h=None, model="dtmi:x;1"):
    return (mid, twin, model, _t(et_h), _t(et_h if enq_h is None else enq_h), patch)


# Feed messages made up for the test: a redelivery, a late arrival that wins, a remove,
# an empty patch, a truncated patch, an invalid operation and a twin id with a trailing space.
FEED = [
    _msg(1, "t1", 1, '[{"op":"replace","path":"/reading","value":1}]'),
    _msg(1, "t1", 1, '[{"op":"replace","path":"/reading","value":1}]', enq_h=2),
    _msg(2, "t1", 5, '[{"op":"replace","path":"/reading","value":"FAULT"},{"op":"move","path":"/x"}]'),
    _msg(3, "t1", 4, '[{"op":"add","path":"/reading","value":7}]', enq_h=30),
    _msg(4, "t1", 6, '[{"op":"remove","path":"/status/mode"}]'),
    _msg(5, "t1 ", 7, '[{"op":"replace","path":"/reading","value":9}]'),
    _msg(6, "t2", 8, "[]"),
    _msg(7, "t2", 9, '[{"op":"replace","path":"/reading"'),
    _msg(8, "t2", 10, '[{"op":"replace","path":"/occupied","value":true},{"op":"replace","path":"/occupied","value":true}]'),
    _msg(9, "t2", 30, '[{"op":"replace","path":"/occupied","value":false}]'),
    _msg(10, "t2", 31, '[{"op":"replace","path":"/occupied","value":true}]'),
]


def test_dedupe_and_explode(spark, tables):
    d = tables(twin_updates=FEED)
    m = {r.message_id: r for r in feed.dedupe_updates(spark, d).collect()}
    assert len(m) == 10 and m[1].deliveries == 2 and m[1].enqueued_at == _t(1)
    ops = sorted((r.message_id, r.op_index, r.op, r.kind) for r in feed.explode_patches(spark, d).collect())
    assert ops == [
        (1, 0, "replace", "double"), (2, 0, "replace", "string"), (3, 0, "add", "double"), (4, 0, "remove", None),
        (5, 0, "replace", "double"), (8, 0, "replace", "boolean"), (8, 1, "replace", "boolean"),
        (9, 0, "replace", "boolean"), (10, 0, "replace", "boolean"),
    ]
    bad = {r.message_id: r.reason for r in feed.unreadable_patches(spark, d).collect()}
    assert bad == {7: "unparseable"}


def test_latest_values_by_event_time(spark, tables):
    d = tables(twin_updates=FEED)
    got = {(r.twin_id, r.path): (r.value_json, r.removed, r.message_id) for r in feed.latest_property_values(spark, d).collect()}
    assert got[("t1", "/reading")] == ('"FAULT"', False, 2)
    assert got[("t1", "/status/mode")] == (None, True, 4)
    assert got[("t1 ", "/reading")] == ("9", False, 5)


def test_occupancy_sessions(spark, tables):
    d = tables(twin_updates=FEED)
    got = sorted((r.twin_id, r.start_time, r.end_time, r.updates) for r in feed.occupancy_sessions(spark, d).collect())
    assert got == [("t2", _t(10), _t(30), 2), ("t2", _t(31), None, 1)]


def test_daily_forward_fill(spark, tables):
    d = tables(twin_updates=FEED)
    got = {(r.twin_id, r.path, r.day): r.value for r in feed.daily_forward_fill(spark, d).collect()}
    day0, day1 = T0.date(), T0.date() + dt.timedelta(days=1)
    # t1 /reading: 1 at 01h, 7 at 04h, "FAULT" at 05h: the day ends on a non-number.
    assert got[("t1", "/reading", day0)] is None
    assert got[("t1", "/reading", day1)] is None
    assert got[("t1 ", "/reading", day1)] == 9.0


def test_late_report_and_top_k(spark, tables):
    d = tables(twin_updates=FEED)
    late = {r.day: r for r in feed.late_update_report(spark, d).collect()}
    day0 = T0.date()
    assert late[day0].messages == 8 and late[day0].late_1h == 1 and late[day0].redelivered == 1
    top = [(r.rank, r.twin_id, r.messages) for r in feed.top_k_busiest_twins(spark, d).collect() if r.day == day0]
    assert sorted(top) == [(1, "t1", 4), (2, "t2", 3), (3, "t1 ", 1)]


def test_forward_fill_lasts_to_the_end_of_the_feed(spark, tables):
    # Made-up messages: the last one has no operation but still sets the last day.
    d = tables(twin_updates=[
        _msg(1, "t", 1, '[{"op":"replace","path":"/a","value":"off"}]'),
        _msg(2, "t", 25, '[{"op":"replace","path":"/a","value":2}]'),
        _msg(3, "t", 73, '[{"op":"remove","path":"/a"}]'),
        _msg(4, "u", 97, "[]"),
    ])
    rows = {r.day.day: r.value for r in feed.daily_forward_fill(spark, d).collect()}
    assert rows == {2: 2.0, 3: 2.0, 4: None, 5: None}


def test_unreadable_patches_are_kept_with_a_reason(spark, tables):
    bad = feed.unreadable_patches(spark, tables(twin_updates=FEED)).collect()
    assert [(r.message_id, r.patch) for r in bad] == [(7, FEED[7][-1])] and bad[0].reason
