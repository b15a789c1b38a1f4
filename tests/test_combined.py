"""Jobs over several sources, on small made-up twins, exports and messages."""

import json
from datetime import datetime, timedelta

from twinlake.plans import combined

T0 = datetime(2026, 3, 1)  # naive: the test session runs in UTC
MODEL = "dtmi:northwind:facility:"


def at(hours):
    return T0 + timedelta(hours=hours)


def message(n, twin, hours, *ops):
    patch = [{"op": "remove", "path": p} if v is None else {"op": "replace", "path": p, "value": v} for p, v in ops]
    return n, twin, None, at(hours), at(hours), json.dumps(patch)


def twin(export, line, hours, twin_id, model="Room", **rest):
    return export, line, at(hours), json.dumps({"$dtId": twin_id, "$metadata": {"$model": f"{MODEL}{model};1"}, **rest})


def edge(export, line, hours, src, name, dst):
    return export, line, at(hours), json.dumps({"$relationshipId": f"r{line}", "$sourceId": src, "$relationshipName": name, "$targetId": dst})


def test_merged_results(spark, tables):
    def page(query, number, hours, *docs):
        return query, number, 1, 200, at(hours), None, None, json.dumps({"value": docs})

    whole = {"$metadata": {"$model": "m"}}
    rows = [
        page(2, 0, 5, {"$dtId": "a", "y": None, "x": 2.0}),
        page(1, 0, 1, {"$dtId": "a", "x": 0, "gone": 1}, {"$dtId": "b", "x": "b"}, 7, {"$dtId": 5, "x": 1}),
        page(1, 1, 2, {"$dtId": "a", "x": 1, "y": {"k": 1}, **whole}),
        page(3, 0, 3, {"T": {"$dtId": "b", "z": [1]}, "n": 1}, {"$dtId": "B", "inner": {"$dtId": "b", "z": 2}}),
    ]
    got = combined.merge_saved_results(spark, tables(result_pages=rows + rows[:1])).collect()
    assert {(r.twin_id, r.property): (json.loads(r.value_json), r.fetched_at, r.query_id) for r in got} == {
        ("a", "x"): (2, at(5), 2), ("a", "y"): (None, at(5), 2), ("a", "$metadata"): ({"$model": "m"}, at(2), 1),
        ("b", "x"): ("b", at(1), 1), ("b", "z"): (2, at(3), 3),
    }


def test_feed_against_exports(spark, tables):
    exports = [
        twin(1, 1, 10, "room-01-1", x=1, s={"a": 1, "b": [True]}, t="7"), twin(2, 1, 20, "room-01-1", x=2, n=None), twin(2, 2, 20, "room-01-2", x=1),
    ]
    feed = [
        message(1, "room-01-1", 1, ("/x", 5)), message(2, "room-01-1", 10, ("/x", 1.0), ("/s", {"b": [True], "a": 1.0}), ("/t", 7)),
        message(3, "room-01-1", 15, ("/gone", None), ("/s/a", 1)), message(4, "room-01-1", 21, ("/x", 9)), message(5, "room-01-2 ", 1, ("/x", 1)),
    ]
    got = combined.reconcile_feed_with_exports(spark, tables(twin_exports=exports + exports[:1], twin_updates=feed)).collect()
    assert {(r.export_id, r.path): (r.fed_at, r.agrees) for r in got} == {
        (1, "/x"): (at(10), True), (1, "/s"): (at(10), True), (1, "/t"): (at(10), False),
        (2, "/x"): (at(10), False), (2, "/s"): (at(10), False), (2, "/t"): (at(10), False), (2, "/gone"): (at(15), True), (2, "/s/a"): (at(15), False),
    }
    assert len(got) == 8


def test_air_handling_of_empty_rooms(spark, tables):
    exports = [twin(1, 1, 0, "ahu-01-1", "AirHandler"), twin(1, 2, 0, "room-01-1"), twin(1, 3, 0, "room-01-2"), twin(1, 4, 0, "ahu-01-2", "AirHandler")]
    edges = [edge(1, 1, 0, "ahu-01-1", "serves", "room-01-1"), edge(1, 2, 0, "ahu-01-1", "serves", "room-01-2"), edge(1, 3, 0, "ahu-01-1", "serves", "room-01-1")]
    edges.append(edge(1, 4, 0, "ahu-01-1", "serves", "room-01-9"))
    feed = [
        message(1, "ahu-01-1", 20, ("/running", True)), message(2, "ahu-01-1", 30, ("/running", False)),
        message(3, "room-01-1", 18, ("/occupied", True)), message(4, "room-01-1", 22, ("/occupied", False)),
        message(5, "room-01-2", 21, ("/occupied", True)), message(6, "room-01-2", 23, ("/occupied", False)),
        message(7, "room-01-2", 29, ("/occupied", True)), message(8, "ahu-01-2", 40, ("/running", True)), message(9, "x", 41, ("/x", 1)),
    ]
    got = combined.air_handling_of_empty_rooms(spark, tables(twin_exports=exports, relationship_exports=edges, twin_updates=feed)).collect()
    hour = 3_600_000_000
    assert sorted(map(tuple, got)) == [
        ("ahu-01-1", at(0).date(), 2, 4 * hour, 1 * hour), ("ahu-01-1", at(24).date(), 2, 6 * hour, 5 * hour), ("ahu-01-2", at(24).date(), 0, hour, hour),
    ]


def test_room_conditions(spark, tables):
    edges = [edge(1, i, 0, f"{s}-01-{i}", "locatedIn", "room-01-1") for i, s in enumerate(["tsens", "tsens", "occs", "co2s"])]
    feed = [
        message(1, "tsens-01-0", 1.1, ("/reading", 20)), message(2, "tsens-01-0", 1.2, ("/reading", 21)), message(3, "tsens-01-1", 1.9, ("/reading", 25)),
        message(4, "occs-01-2", 1.5, ("/reading", True)), message(5, "occs-01-2", 1.6, ("/reading", False)), message(6, "co2s-01-3", 1.5, ("/reading", "FAULT")),
        message(7, "tsens-01-7", 1.5, ("/reading", 3)), message(8, "co2s-01-3", 2, ("/reading", 400)),
    ]
    got = combined.room_conditions_hourly(spark, tables(relationship_exports=edges, twin_updates=feed + feed[:1])).collect()
    assert sorted(map(tuple, got)) == [("room-01-1", at(1), 22.0, None, None, 0.5, 3), ("room-01-1", at(2), None, 400.0, None, None, 1)]
