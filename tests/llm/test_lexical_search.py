"""Ranked search against scoring every document, on small made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from twinlake.llm import lexical_search as L

TEXT = "id long, text string, doc_id long, score string"


def plain_ranking(docs, items, best):
    """Score all documents for all items, straight from the formulas."""
    words = lambda t: re.findall(L.TERM, (t or "").translate({ord(c): c.lower() for c in L.UPPER}))
    bags = [(i, Counter(words(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    df = Counter(w for _, b in bags for w in b)
    asked = {}
    for i, t in items:
        asked.setdefault(i, set()).update(words(t))
    out = []
    for i, ws in asked.items():
        scored = []
        for d, b in bags:
            m = 50 + 50 * b.total() * n_docs // max(1, n_terms)
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * b[w] // (1000 * b[w] + 20 * m)) for w in ws if b[w])
            scored += [(-s, d)] if s > 0 and d is not None else []
        out += [(i, k + 1, d, -s) for k, (s, d) in enumerate(sorted(scored)[:best])]
    return sorted(out, key=str)


def found(spark, docs, items, best):
    table = lambda rows: spark.createDataFrame([(i, t, 0, "") for i, t in rows], TEXT)
    return sorted((tuple(r) for r in L.search(table(docs), table(items), best).collect()), key=str)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    text = lambda n: " ".join(rng.choices(words, [1 / (i + 1) for i in range(60)], k=n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(900)]
    docs += [(1000 + i, docs[5][1]) for i in range(80)]
    docs += [(2000, None), (2001, ""), (2002, " .,; "), (2003, "Ünit w3-W4 ÜNIT é"), (None, "w1 w2"), (2004, text(20_000)), (3, docs[3][1])]
    items = [(i, text(8)) for i in range(12)] + [(20, docs[5][1]), (21, None), (22, "?"), (23, "ünit Ünit É"), (None, "w7 w8"), (1, "w50"), (24, "absent")]
    return docs, items


@pytest.mark.parametrize("best", [3, 50])
def test_same_as_scoring_everything(spark, texts, best):
    assert found(spark, *texts, best) == plain_ranking(*texts, best)


def test_several_passes_and_no_rows(spark, texts, monkeypatch):
    docs, items = texts
    monkeypatch.setattr(L, "PASS_TERMS", 30)
    assert found(spark, docs, items, 5) == plain_ranking(docs, items, 5)
    assert found(spark, [], items, 5) == found(spark, docs, [], 5) == []


def test_bounds_hold_and_skip_balls():
    rng = np.random.default_rng(1)
    # Documents on eight topics, each with terms of its own.
    rows = np.repeat(np.arange(2048), 12)
    columns = np.concatenate([np.sort(rng.choice(40, 12, replace=False)) + 40 * (i % 8) for i in range(2048)])
    values, weights = rng.integers(1, 900_000, len(rows)), rng.integers(1, 9000, 320)
    tree = L.BallTree(2048, rows, columns, values, weights)
    item = np.arange(40, 60)
    exact = np.bincount(rows, np.where(np.isin(columns, item), values * weights[columns], 0), minlength=2048)
    inner = 2**tree.depth - 1
    seen = []
    for node in range(inner, 2 * inner + 1):
        near, scores = tree.leaf_scores(node, item, weights)
        assert scores.tolist() == exact[near].tolist()
        path = node
        while path:
            assert scores.max(initial=0) <= tree.bounds(slice(path, path + 1), item)[0]
            path = (path - 1) // 2
        seen.append(tree.bounds(slice(node, node + 1), item)[0] >= np.sort(exact)[-10])
    assert sum(seen) < len(seen) / 2
