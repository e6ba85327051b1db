"""Approximate jobs stay within their stated bounds of the exact answers."""

import bisect

import pytest

from conftest import duck
from quarry.plans import baskets, corpus, weblogs
from quarry.plans.weblogs import PARSED_LOG_CTE


@pytest.fixture(params=["sf0.001", "sf0.01"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_clients_within_two_percent(spark, tables):
    got = {r.day: r.clients for r in weblogs.approx_distinct_clients_daily(spark, tables).collect()}
    con = duck(tables, ["access_log"])
    exact = dict(con.execute(PARSED_LOG_CTE + "SELECT day, count(DISTINCT client) FROM v GROUP BY day").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.02 * n


def test_bytes_quantiles_rank_bounds(spark, tables):
    con = duck(tables, ["access_log"])
    rows = con.execute(PARSED_LOG_CTE + "SELECT left(CAST(status AS VARCHAR), 1) || 'xx', bytes FROM v WHERE bytes IS NOT NULL").fetchall()
    by_class = {}
    for k, b in rows:
        by_class.setdefault(k, []).append(b)
    got = weblogs.approx_bytes_quantiles(spark, tables).collect()
    assert {(r.status_class, r.q) for r in got} == {(k, q) for k in by_class for q in (0.5, 0.95, 0.99)}
    for r in got:
        vals = sorted(by_class[r.status_class])
        n = len(vals)
        lo, hi = bisect.bisect_left(vals, r.bytes) + 1, bisect.bisect_right(vals, r.bytes)
        assert lo <= hi, "value not from the class"
        # one rank of slack: for small classes no integer rank lies within 0.01 n of q n
        slack = 0.01 * n + 1
        assert lo - slack <= r.q * n and hi + slack >= r.q * n


def test_distinct_words_within_three_percent(spark, tables):
    got = {r.collection: r.distinct_words for r in corpus.approx_distinct_words(spark, tables).collect()}
    con = duck(tables, ["corpus_lines"])
    exact = dict(con.execute(
        corpus.LOWER_WORDS_CTE.replace(
            "SELECT unnest(", "SELECT collection, unnest("
        ).replace("words AS (SELECT word FROM w", "words AS (SELECT collection, word FROM w")
        + "SELECT collection, count(DISTINCT word) FROM words GROUP BY collection"
    ).fetchall())
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.03 * n


def test_heavy_words_bounds(spark, tables):
    got = {r.word: r["count"] for r in corpus.approx_heavy_words(spark, tables).collect()}
    exact = {r.word: r["count"] for r in corpus.word_count_lower(spark, tables).collect()}
    total = sum(exact.values())
    assert all(w in got for w, n in exact.items() if n >= 0.001 * total)
    assert all(exact[w] >= 0.0005 * total and abs(c - exact[w]) <= 0.0001 * total for w, c in got.items())


def test_approx_pairs_bounds(spark, tables):
    got = {(r.a, r.b): r["count"] for r in baskets.approx_frequent_pairs(spark, tables).collect()}
    con = duck(tables, ["baskets"])
    n = con.execute(baskets.VALID_BASKET_ITEMS_CTE + "SELECT n FROM n").fetchall()[0][0]
    exact = {(a, b): c for a, b, c in con.execute(baskets.VALID_BASKET_ITEMS_CTE + "SELECT a, b, count FROM pair_counts").fetchall()}
    assert all(p in got for p, c in exact.items() if c >= 0.01 * n)
    assert all(exact[p] >= 0.009 * n and abs(c - exact[p]) <= 0.001 * n for p, c in got.items())
