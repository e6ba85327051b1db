"""Triangles, wedges and PageRank on small graphs with known answers."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import graph as G

# A wheel: a ring of six with a hub, whose triangles are the six spokes' gaps.
RING = [(i, i % 6 + 1) for i in range(1, 7)]


def _edges(spark, pairs):
    return spark.createDataFrame([(int(a), int(b)) for a, b in pairs], "a long, b long")


def test_triangle_fixture(spark):
    e = _edges(spark, [tuple(sorted(p)) for p in RING] + [(0, i) for i in range(1, 7)])
    got = {(r.a, r.b, r.c) for r in G.triangles(e).collect()}
    assert got == {(0, *sorted(p)) for p in RING}
    assert G.triangle_count(e).first()["triangles"] == 6


def test_complete_graph_with_tiny_blocks(spark):
    n = 9
    e = _edges(spark, [(a, b) for a, b in itertools.combinations(range(n), 2)])
    assert G.triangle_count(e, block=2).first()["triangles"] == 84
    assert G.wedges(e, block=3).count() == n * (n - 1) * (n - 2) // 2


def test_salted_wedges_match_brute_force(spark):
    # one hub with many neighbours plus a few ordinary edges
    pairs = [(0, i) for i in range(1, 40)] + [(1, 2), (2, 3), (5, 7), (5, 5), (3, 1)]
    e = G.canonical_edges(spark.createDataFrame(pairs, "a long, b long"))
    adj = {}
    for r in e.collect():
        adj.setdefault(r.a, set()).add(r.b)
        adj.setdefault(r.b, set()).add(r.a)
    brute = {(c, a, b) for c, ns in adj.items() for a, b in itertools.combinations(sorted(ns), 2)}
    got = [(r.center, r.a, r.b) for r in G.wedges(e, block=4).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute


# Directed links a>b, b>c, c>d, d>c, d>e and the ranks after rounds 1 to 3.
LINKS = [("a", "b"), ("b", "c"), ("c", "d"), ("d", "c"), ("d", "e")]
ROUNDS = {
    1: {"b": 1.0, "c": 1.425, "d": 1.0, "e": 0.575},
    2: {"c": 1.425, "d": 1.36125, "e": 0.575},
    3: {"c": 0.72853125, "d": 1.36125, "e": 0.72853125},
}


def test_lossy_pagerank_rounds(spark):
    links = spark.createDataFrame(LINKS, "src string, dst string")
    seen = {}

    def keep(i, lowest, highest):
        seen[i] = lowest, highest

    G.pagerank(links, 3, on_round=keep)
    for i, expect in ROUNDS.items():
        ranks = G.pagerank(links, i)
        found = {r.id: r.rank for r in ranks.collect()}
        assert found == pytest.approx(expect) and set(found) == set(expect)
        assert seen[i] == G.extremes(ranks)
    lo, hi = seen[3]
    assert lo[0] == "c" and hi[0] == "d"
    seen.clear()
    G.pagerank(links.limit(0), 2, on_round=keep)
    assert not seen


def test_links_are_not_shuffled_each_round(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    links = spark.createDataFrame(LINKS, "src string, dst string")
    weighted = G.persisted_links(links)
    ranks = links.select(F.col("src").alias("id"), F.lit(1.0).alias("rank")).distinct()
    plan = G.pagerank_step(weighted, ranks, 0.85, None)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    weighted.unpersist()
    lines = plan[: plan.index("InMemoryRelation")].splitlines()
    join = next(i for i, line in enumerate(lines) if "SortMergeJoin" in line)
    assert not any("Exchange" in line for line in lines[join:])


def test_keep_all_and_fixed_point(spark):
    import numpy as np

    links = spark.createDataFrame(LINKS + [("e", "e")], "src string, dst string")
    ids = sorted({x for pair in LINKS + [("e", "e")] for x in pair})
    out = {s: [d for t, d in LINKS + [("e", "e")] if t == s] for s in ids}
    m = np.zeros((len(ids), len(ids)))
    for s, ds in out.items():
        for d in ds:
            m[ids.index(d), ids.index(s)] += 1.0 / len(ds)
    exact = np.linalg.solve(np.eye(len(ids)) - 0.85 * m, np.full(len(ids), 0.15))
    got = {r.id: r.rank for r in G.pagerank_fixed_point(links).collect()}
    for i, v in enumerate(ids):
        assert got[v] == pytest.approx(exact[i], rel=1e-6)
    twenty = {r.id: r.rank for r in G.pagerank(links, 20, keep_all_vertices=True).collect()}
    assert set(twenty) == set(ids) and min(twenty.values()) >= 0.15


def _fixed_ranks(links, damping):
    pages, rank = {p for link in links for p in link}, {}
    out = {p: sum(a == p for a, _ in links) for p in pages}
    for _ in range(300):
        got = dict.fromkeys(pages, 0.0)
        for a, b in links:
            got[b] += rank.get(a, 1.0) / out[a]
        rank = {p: 1 - damping + damping * got[p] for p in pages}
    return rank


def test_fixed_point_takes_few_rounds(spark, monkeypatch):
    draw, rounds = random.Random(7), []
    links = sorted({(str(draw.randrange(60)), str(draw.randrange(80))) for _ in range(300)})
    for name in ("contributions", "pagerank_step"):
        real = getattr(G, name)
        monkeypatch.setattr(G, name, lambda *args, real=real: rounds.append(1) or real(*args))
    got = {r.id: r.rank for r in G.pagerank_fixed_point(spark.createDataFrame(links, "src string, dst string")).collect()}
    assert got == {p: pytest.approx(r, rel=1e-6) for p, r in _fixed_ranks(links, 0.85).items()}
    assert len(rounds) <= 30


def test_fixed_point_is_found_when_mixing_fails(spark, monkeypatch):
    monkeypatch.setattr(G, "_cancelling", lambda products: [3.0] + [0.0] * (len(products) - 1))
    links = [("a", "b"), ("b", "a"), ("b", "c"), ("c", "c"), ("d", "a")]
    got = {r.id: r.rank for r in G.pagerank_fixed_point(spark.createDataFrame(links, "src string, dst string"), 0.3, 1e-3).collect()}
    assert got == {p: pytest.approx(r, rel=1e-3) for p, r in _fixed_ranks(links, 0.3).items()}


def test_lookup_labels(spark):
    df = spark.createDataFrame([("1",), ("2",)], "id string")
    labels = spark.createDataFrame([("1", "b"), ("1", "a"), ("3", "c")], "id string, url string")
    got = {r.id: r.urls for r in G.lookup_labels(df, labels).collect()}
    assert got == {"1": ["a", "b"], "2": []}


def test_connected_components(spark):
    path = [(i, i + 1) for i in range(50, 80)]
    star = [(9, i) for i in range(10, 40)]
    links = spark.createDataFrame(path + star + [(3, 3), (None, 4), (2, 1)], "x long, y long")
    got = {r.node: r.component for r in G.connected_components(links).collect()}
    assert got == {i: 50 for i in range(50, 81)} | {i: 9 for i in range(9, 40)} | {1: 1, 2: 1}


def test_triangle_estimate(spark):
    rnd = random.Random(3)
    ties = {(a, b) for a in range(60) for b in range(a + 1, 60) if rnd.random() < 0.5}
    exact = sum((a, b) in ties and (a, c) in ties and (b, c) in ties for a, b, c in itertools.combinations(range(60), 3))
    edges = spark.createDataFrame(sorted(ties), "a bigint, b bigint")
    assert G.estimate_triangles(edges).first()[0] == exact
    assert G.estimate_triangles(edges, 8000, tied=100).first()[0] == pytest.approx(exact, rel=0.05)
    # Too few pairs to tell: the sample grows until it says enough.
    assert G.estimate_triangles(edges, 50).first()[0] == pytest.approx(exact, rel=0.05)
    assert G.estimate_triangles(edges.limit(0)).first()[0] == 0


def _cores(edges):
    """Core numbers by taking away the vertex with the fewest neighbours, again and again."""
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    degree, core, k = {v: len(n) for v, n in near.items()}, {}, 0
    while near:
        v = min(near, key=lambda x: len(near[x]))
        k = max(k, len(near[v]))
        core[v] = k
        for other in near.pop(v):
            near[other].discard(v)
    return {(v, degree[v], core[v]) for v in core}


def test_core_numbers(spark):
    draw = random.Random(3)
    edges = {tuple(sorted(draw.sample(range(40), 2))) for _ in range(120)}
    edges |= {(100, i) for i in range(101, 140)} | {(i, i + 1) for i in range(200, 212)}
    got = G.core_numbers(spark.createDataFrame(sorted(edges), "a long, b long"))
    assert {tuple(r) for r in got.collect()} == _cores(edges)
    assert G.core_numbers(spark.createDataFrame([], "a long, b long")).count() == 0


def test_core_numbers_keep_ties_dealt(spark, monkeypatch):
    dealt, real = [], G._dealt
    monkeypatch.setattr(G, "_dealt", lambda rows, key: dealt.append((key, real(rows, key))) or dealt[-1][1])
    # A clique, a weaker one tied to it and a tail, so that bounds fall one after another.
    edges = set(itertools.combinations(range(9), 2)) | set(itertools.combinations(range(20, 25), 2))
    edges |= {(i, i + 20) for i in range(5)} | {(24, 30)} | {(i, i + 1) for i in range(30, 36)}
    got = G.core_numbers(spark.createDataFrame(sorted(edges), "a long, b long"))
    assert {tuple(r) for r in got.collect()} == _cores(edges)
    assert [key for key, _ in dealt] == ["center"] and not dealt[0][1].is_cached


def test_hubs_and_authorities(spark):
    draw = random.Random(4)
    links = {(str(draw.randrange(12)), str(draw.randrange(15))) for _ in range(40)}
    pages = {p for link in links for p in link}
    hub = dict.fromkeys(pages, 1.0)
    for _ in range(20):
        authority = {p: sum(hub[a] for a, b in links if b == p) for p in pages}
        authority = {p: x / max(authority.values()) for p, x in authority.items()}
        hub = {p: sum(authority[b] for a, b in links if a == p) for p in pages}
        hub = {p: x / max(hub.values()) for p, x in hub.items()}
    got = {r.id: (r.hub, r.authority) for r in G.hubs_and_authorities(spark.createDataFrame(sorted(links), "src string, dst string")).collect()}
    assert got == {p: (pytest.approx(hub[p]), pytest.approx(authority[p])) for p in pages}


def _suggestions(edges, k):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    out = set()
    for m in near:
        common = [(-len(near[m] & near[x]), x) for x in near if x != m and x not in near[m] and near[m] & near[x]]
        out |= {(m, i + 1, x, -n) for i, (n, x) in enumerate(sorted(common)[:k])}
    return out


def test_suggestions_with_hubs_equal_all_pairs(spark):
    draw = random.Random(5)
    edges = {tuple(sorted(draw.sample(range(60), 2))) for _ in range(150)}
    edges |= {(h, i) for h in (0, 1, 2) for i in range(3, 60) if draw.random() < 0.6}
    frame = spark.createDataFrame(sorted(edges), "a long, b long")
    for hub in (8, 20, 1000):
        assert {tuple(r) for r in G.suggest_neighbours(frame, 4, hub).collect()} == _suggestions(edges, 4)


def test_suggestions_are_counted_in_more_parts_for_more_pairs(spark):
    draw = random.Random(6)
    edges = {tuple(sorted(draw.sample(range(60), 2))) for _ in range(200)}
    near = [v for edge in edges for v in edge]
    pairs = sum(near.count(v) * (near.count(v) - 1) for v in set(near))
    got = G.suggest_neighbours(spark.createDataFrame(sorted(edges), "a long, b long"), 4, at_once=50)
    assert got.rdd.getNumPartitions() >= pairs / 50 > 16
    assert {tuple(r) for r in got.collect()} == _suggestions(edges, 4)


def test_a_star_forms_few_pairs(spark):
    fans = spark.range(1, 3001).select(F.lit(0).cast("long").alias("a"), F.col("id").alias("b"))
    near = G.symmetric(fans)
    none = spark.createDataFrame([], "member long, suggestion long, common long")
    assert G._with_hubs(none, near, near.where("center = 0"), 10).count() <= 3000 * 12
    got = G.suggest_neighbours(fans, 10, 100).where("member = 5").orderBy("rank")
    assert [r.suggestion for r in got.collect()] == [1, 2, 3, 4, 6, 7, 8, 9, 10, 11]


def test_hub_rounds_shuffle_no_links(spark, monkeypatch):
    links = spark.createDataFrame([("a", "b"), ("a", "c"), ("d", "c"), ("c", "c")], "src string, dst string")
    dealt, real = [], G._dealt
    monkeypatch.setattr(G, "_dealt", lambda rows, key: dealt.append((key, real(rows, key))) or dealt[-1][1])
    found = {r.id: (round(r.hub, 4), round(r.authority, 4)) for r in G.hubs_and_authorities(links, 1).collect()}
    assert found == {"a": (1.0, 0.0), "b": (0.0, 0.3333), "c": (0.75, 1.0), "d": (0.75, 0.0)}
    assert [key for key, _ in dealt] == ["src", "dst"]
    assert not any(rows.is_cached for _, rows in dealt)
