import collections

from twinlake.operators import graph as G

# A small made-up graph: a chain, a branch, a two-cycle, a self-loop and an isolated vertex.
EDGES = [("a", "b"), ("b", "c"), ("c", "d"), ("e", "c"), ("x", "y"), ("y", "x"), ("s", "s"), ("b", "c")]
VERTICES = ["a", "b", "c", "d", "e", "x", "y", "s", "lonely"]


def _edges(spark):
    return spark.createDataFrame(EDGES, "src string, dst string")


def _vertices(spark):
    return spark.createDataFrame([(v,) for v in VERTICES], "twin_id string")


def _bfs(adj, start):
    dist, todo = {}, collections.deque([(start, 0)])
    while todo:
        v, d = todo.popleft()
        for w in adj.get(v, ()):
            if w not in dist:
                dist[w] = d + 1
                todo.append((w, d + 1))
    return dist


def test_reachability_matches_bfs(spark):
    got = {(r.twin_id, r.ancestor_id): r.depth for r in G.reachability(_edges(spark)).collect()}
    adj = collections.defaultdict(set)
    for s, d in EDGES:
        adj[s].add(d)
    want = {(v, w): d for v in VERTICES for w, d in _bfs(adj, v).items()}
    assert got == want
    assert got[("x", "x")] == 2 and got[("s", "s")] == 1


def test_depths_on_a_long_chain_with_a_shortcut(spark):
    n = 70
    pairs = [(i, i + 1) for i in range(n)] + [(3, 40)]
    got = {(r.twin_id, r.ancestor_id): r.depth for r in G.reachability(spark.createDataFrame(pairs, "src long, dst long")).collect()}
    adj = collections.defaultdict(set)
    for s, d in pairs:
        adj[s].add(d)
    assert got == {(v, w): d for v in range(n) for w, d in _bfs(adj, v).items()}


def test_shortest_cycles(spark):
    # Two cycles that share "p", a path between cycles, and loose ends on both sides.
    more = [("p", "q"), ("q", "r"), ("r", "p"), ("p", "t"), ("t", "p"), ("r", "m"), ("m", "x"), ("in", "p"), ("y", "out")]
    edges = spark.createDataFrame(EDGES + more, "src string, dst string")
    got = {r.twin_id: r.length for r in G.shortest_cycles(edges).collect()}
    assert got == {"x": 2, "y": 2, "s": 1, "p": 2, "t": 2, "q": 3, "r": 3}
    assert G.shortest_cycles(edges.filter("src = 'a'")).count() == 0


def test_components_and_hops(spark):
    labels = {r.twin_id: r.label for r in G.components(_vertices(spark), _edges(spark)).collect()}
    assert labels == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "x": "x", "y": "x", "s": "s", "lonely": "lonely"}
    hops = {r.twin_id: r.hops for r in G.hops(_vertices(spark), _edges(spark), "d").collect()}
    assert hops == {"d": 0, "c": 1, "b": 2, "e": 2, "a": 3}


def test_pagerank_matches_power_iteration(spark):
    import numpy as np

    idx = {v: i for i, v in enumerate(VERTICES)}
    n = len(VERTICES)
    out = collections.defaultdict(set)
    for s, d in EDGES:
        if s != d:
            out[s].add(d)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = np.full(n, 0.15 / n) + 0.85 * sum(r[idx[v]] for v in VERTICES if not out[v]) / n
        for s, ds in out.items():
            for d in ds:
                nxt[idx[d]] += 0.85 * r[idx[s]] / len(ds)
        r = nxt
    got = {row.twin_id: row.rank for row in G.pagerank(_vertices(spark), _edges(spark), tol=1e-9).collect()}
    for v in VERTICES:
        assert abs(got[v] - r[idx[v]]) / r[idx[v]] < 1e-6
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_components_of_a_long_chain(spark):
    n = 300
    v = spark.createDataFrame([(i,) for i in range(n + 2)], "id long")
    e = spark.createDataFrame([(i, i + 1) for i in range(n - 1)] + [(n, n + 1)], "src long, dst long")
    got = {r.id: r.label for r in G.components(v, e, "id").collect()}
    assert got == {**{i: 0 for i in range(n)}, n: n, n + 1: n}
