"""Page, vector and source operators against plain versions, on small made-up tables."""

import numpy as np
import pytest

from twinlake.llm import mixing, nearest


def page(body):
    return f"<html><head><title>t</title></head><body>{body}</body></html>"


def test_neighbours_by_brute_force(spark):
    rng = np.random.default_rng(3)
    v = rng.normal(size=(400, 24)).round(2)
    v[50:120] = v[7]
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    odd = [(1000, None), (1001, [0.0] * 24), (1002, [float("nan")] * 24), (1003, [None] * 24), (1004, [float("inf")] * 24), (None, v[0].tolist())]
    usable = nearest.usable(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    got = nearest.nearest(usable.filter("id % 50 = 0"), usable).orderBy("query_id", "rank").collect()
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    want = []
    for q in range(0, 400, 50):
        cosine = (unit * unit[q]).sum(axis=1)
        cosine[q] = -9
        want += [(q, k + 1, int(i)) for k, i in enumerate(np.lexsort((np.arange(400), -cosine.round(12)))[:5])]
    assert [(r.query_id, r["rank"], r.vec_id) for r in got] == want
    few = usable.filter("id in (0, 3, 4)")
    assert nearest.nearest(few.filter("id = 0"), few).count() == 2
    assert nearest.nearest(few.limit(0), few).count() == 0


def test_mix_reaches_the_weights(spark):
    sizes = {"big": 900, "mid": 300, "small": 60, None: 30}
    rows, n = [], 0
    for s, size in sizes.items():
        for _ in range(size):
            rows.append((n, s, " ".join(["w"] * (n % 9))))
            n += 1
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    tokens = {s: sum(len(t.split(" ")) + 1 for _, x, t in rows if x == s) for s in sizes}
    for limit in (1.0, 2.0, 4.0):
        got = mixing.mix(docs, limit).collect()
        assert {r.doc_id for r in got} == set(range(n))
        used = {s: sum(len(r.text.split(" ")) + 1 for r in got if r.source == s) for s in sizes}
        exponent = 1 - np.log(limit) / np.log(tokens["big"] / tokens[None])
        for s in sizes:
            want = tokens[s] * (tokens["big"] / tokens[s]) ** (1 - exponent)
            assert want - 1 <= used[s] <= want + 10
    assert mixing.mix(docs.limit(0)).count() == 0


def test_exponent_for_entropy(spark):
    sources = spark.createDataFrame([("a", 800), ("b", 150), ("c", 50)], "s string, tokens long")
    n = np.array([800, 150, 50.0])
    entropy = lambda a: -(p := n**a / (n**a).sum()) @ np.log2(p)
    a = mixing.source_exponent(sources, 1e9, 1.3)
    assert entropy(a) == pytest.approx(1.3, abs=1e-6)
    assert mixing.source_exponent(sources, 4.0, 9.0) == pytest.approx(1 - np.log(4) / np.log(16), abs=1e-6)
    assert mixing.source_exponent(sources, 100.0) == 0.0
