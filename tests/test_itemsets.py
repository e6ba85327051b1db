"""Itemset miners on random baskets, against brute force."""

import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.operators import itemsets as I
from quarry.operators.graph import neighbour_pairs

# Thirty baskets in which items 1, 2 and 3 are popular.
_draw = random.Random(7)
BASKETS = [sorted({i for i in range(1, 10) if _draw.random() < (0.8 if i < 4 else 0.3)}) for _ in range(30)]


def counted(size, least):
    """Sets of ``size`` items in at least ``least`` baskets, by brute force."""
    counts = Counter(c for b in BASKETS for c in itertools.combinations(b, size))
    return {c: n for c, n in counts.items() if n >= least}


@pytest.fixture(scope="module")
def market(spark):
    return spark.createDataFrame(list(enumerate(BASKETS)), "basket_id long, items array<long>")


def _pairs(df):
    return {(r.a, r.b): r["count"] for r in df.collect()}


def test_frequent_pairs_at_12(market):
    assert _pairs(I.frequent_pairs(market, 12)) == counted(2, 12) != {}


def test_all_cooccurring_pairs(market):
    assert _pairs(I.count_pairs(market, 1)) == counted(2, 1)


def test_apriori_levels(market):
    got = {tuple(r["items"]): r["count"] for r in I.apriori(market, 12).collect()}
    assert got == counted(1, 12) | counted(2, 12)


def test_son_equals_one_pass_for_any_chunking(market):
    expect = _pairs(I.frequent_pairs(market, 6))
    for seed in range(4):
        chunked = market.withColumn("chunk", I.hash_chunk(F.col("basket_id"), (1, 1, 1), seed))
        cands, freq = I.son_frequent_pairs(chunked, "chunk", 6)
        assert _pairs(freq) == expect
        assert set(expect) <= {(r.a, r.b) for r in cands.collect()}


def test_every_chunk_variant_is_a_subset(market):
    chunked = market.withColumn("chunk", F.pmod("basket_id", F.lit(2)).cast("int"))
    strict = _pairs(I.pairs_frequent_in_all_chunks(chunked, "chunk", 2, 3, 6))
    loose = _pairs(I.frequent_pairs(market, 6))
    assert set(strict) <= set(loose)
    assert all(strict[k] == loose[k] for k in strict)


def test_triples_and_candidates(market):
    pairs = I.apriori_pairs(market, 12)
    triples = {(r.a, r.b, r.c): r["count"] for r in I.frequent_triples(market, pairs, 12).collect()}
    assert triples == counted(3, 12) != {}
    pairs6 = I.apriori_pairs(market, 6)
    got = {(r.a, r.b, r.c): r["count"] for r in I.frequent_triples(market, pairs6, 6).collect()}
    assert got == counted(3, 6)
    cands = {(r.a, r.b, r.c) for r in I.next_candidates(pairs).collect()}
    frequent = sorted(counted(2, 12))
    assert cands == {(*p, q[1]) for p, q in itertools.combinations(frequent, 2) if p[0] == q[0]}


def test_kept_baskets_are_pruned_without_a_shuffle(market):
    kept = market.repartition(3, "basket_id").persist()
    kept.count()
    pairs = I.apriori_pairs(kept, 12)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    # Only counted pairs are shuffled.
    assert plan.count("ENSURE_REQUIREMENTS") == plan.count("Exchange hashpartitioning(a#") == 1
    assert _pairs(pairs) == counted(2, 12)
    kept.unpersist()


def test_triples_of_common_items_are_counted_in_parts(market, monkeypatch):
    monkeypatch.setattr(I, "BASKETS_AT_ONCE", 4)
    pairs = I.apriori_pairs(market, 6)
    got = {(r.a, r.b, r.c): r["count"] for r in I.frequent_triples(market, pairs, 6).collect()}
    assert got == counted(3, 6)


def test_inner_pairs_listed_in_steps(monkeypatch):
    monkeypatch.setattr(I, "PAIRS_AT_ONCE", 5)
    a, b, n = I._count_inner_pairs(pa.array([*BASKETS, []], pa.list_(pa.int64())), 6)
    assert dict(zip(zip(a.tolist(), b.tolist()), n.tolist())) == counted(2, 6)


def test_random_split_is_stable_and_balanced(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "basket_id")
    one = {r.basket_id: r.chunk for r in I.random_split(df, "basket_id", (10, 10), 0).collect()}
    two = {r.basket_id: r.chunk for r in I.random_split(df.repartition(7), "basket_id", (10, 10), 0).collect()}
    assert one == two
    share = sum(one.values()) / len(one)
    assert 0.49 <= share <= 0.51


def test_fp_growth_matches_brute_force(spark):
    rnd = random.Random(3)
    baskets = [sorted(rnd.sample(range(1, 9), rnd.randint(1, 6))) for _ in range(60)]
    df = spark.createDataFrame(list(enumerate(baskets)), "basket_id long, items array<long>")
    got = {tuple(r["items"]): r["count"] for r in I.frequent_itemsets(df, 10).collect()}
    brute = Counter()
    for b in baskets:
        for k in range(1, len(b) + 1):
            brute.update(itertools.combinations(b, k))
    assert got == {s: n for s, n in brute.items() if n >= 10}


def test_containment_join(market):
    cands = market.sparkSession.createDataFrame([(1, 2), (3, 5)], "a long, b long")
    got = {(r.basket_id, r.a, r.b) for r in I.candidate_containment(market, cands).collect()}
    brute = {
        (i, a, b) for i, bk in enumerate(BASKETS) for a, b in [(1, 2), (3, 5)]
        if a in bk and b in bk
    }
    assert got == brute


def test_levelwise_apriori_matches_brute_force(spark):
    rnd = random.Random(8)
    baskets = [sorted(rnd.sample(range(1, 8), rnd.randint(1, 6))) for _ in range(50)]
    df = spark.createDataFrame(list(enumerate(baskets)), "basket_id long, items array<long>")
    got = {tuple(r["items"]): r["count"] for r in I.apriori_levels(df, 8).collect()}
    brute = Counter()
    for b in baskets:
        for k in range(1, len(b) + 1):
            brute.update(itertools.combinations(b, k))
    assert got == {s: n for s, n in brute.items() if n >= 8}
    capped = {tuple(r["items"]) for r in I.apriori_levels(df, 8, max_size=3).collect()}
    assert capped == {s for s in got if len(s) <= 3}


def test_itemset_support_and_helpers(market):
    spark = market.sparkSession
    wanted = [(1, 2), (1, 2, 4), (8, 9), (1, 7, 9)]
    cands = spark.createDataFrame([(list(reversed(w)),) for w in wanted], "items array<long>")
    expected = {w: counted(len(w), 1)[w] for w in wanted if w in counted(len(w), 1)}
    got = {tuple(r["items"]): (r["count"], r.frequent) for r in I.itemset_support(market, cands, min_count=12).collect()}
    assert got == {w: (n, n >= 12) for w, n in expected.items()} and len({n >= 12 for n in expected.values()}) == 2
    frac = {tuple(r["items"]): r.frequent for r in I.itemset_support(market, cands, min_support=0.4).collect()}
    assert frac == {w: n >= 12 for w, n in expected.items()}
    with pytest.raises(ValueError):
        I.itemset_support(market, cands)
    assert I.distinct_items(market).count() == 9
    u = I.union_candidates(cands, cands.select(F.array_sort("items").alias("items")))
    assert u.count() == 4
    assert {tuple(r["items"]) for r in I.next_candidates_k(
        spark.createDataFrame([([1, 2],), ([1, 4],), ([2, 4],)], "items array<long>"), 3).collect()} == {(1, 2, 4)}


def test_levelwise_agrees_with_fp_growth_on_tables(spark, tables_small):
    from quarry.sources.tables import basket_sets

    baskets = basket_sets(spark, tables_small).select("basket_id", "items")
    a = {tuple(r["items"]): r["count"] for r in I.apriori_levels(baskets, 3).collect()}
    b = {tuple(r["items"]): r["count"] for r in I.frequent_itemsets(baskets, 3).collect()}
    assert a == b


def test_popular_first_item_is_split_over_join_keys(spark):
    pairs = [(1, b) for b in range(2, 60)] + [(2, 3), (2, 9)]
    df = spark.createDataFrame(pairs, "center long, nbr long")
    whole, split = (sorted(map(tuple, neighbour_pairs(df, block).collect())) for block in (4096, 8))
    assert whole == split == sorted((a, b, c) for (a, b), (x, c) in itertools.product(pairs, pairs) if a == x and b < c)


def test_pairs_with_missing_and_repeated_neighbours(spark):
    rows = [(None, 4), (None, 5), (1, None), (1, 2), (1, 2), (1, 3), (6, 7)]
    df = spark.createDataFrame(rows, "center long, nbr long")
    for block in (4096, 2):
        assert sorted(map(tuple, neighbour_pairs(df, block).collect())) == [(1, 2, 3), (1, 2, 3)]


def test_listed_pairs_are_a_row_for_each_neighbour(spark):
    near = {1: set(range(2, 12)), 2: {1, 5}, 3: {9}}
    df = spark.createDataFrame([(c, n) for c in near for n in near[c]], "center long, nbr long")
    whole = neighbour_pairs(df, listed=True).collect()
    assert len(whole) == df.count() and all(set(r.others) == near[r.center] for r in whole)
    split = [(r.center, r.a, b) for r in neighbour_pairs(df, 3, listed=True).collect() for b in r.others]
    assert sorted(split) == sorted((c, a, b) for c in near for a in near[c] for b in near[c])


def test_fractional_threshold_is_exact(spark):
    baskets = spark.createDataFrame([(i, [1, 2] if i < 7 else [3]) for i in range(100)], "basket_id long, items array<long>")
    wanted = spark.createDataFrame([([1, 2],)], "items array<long>")
    row = I.itemset_support(baskets, wanted, min_support=0.07).first()
    assert (row["count"], row["frequent"]) == (7, True)


def test_association_rules(spark):
    rows = [(1, [1, 2, 3]), (2, [1, 2]), (3, [1, 3]), (4, [2]), (5, [1, 2, 3])]
    baskets = spark.createDataFrame(rows, "basket_id bigint, items array<bigint>")
    got = {(tuple(r.antecedent), r.consequent): r for r in I.association_rules(I.frequent_itemsets(baskets, 2), 5).collect()}

    def holding(items):
        return sum(set(items) <= set(held) for _, held in rows)

    sets = [s for k in (2, 3) for s in itertools.combinations((1, 2, 3), k) if holding(s) >= 2]
    assert set(got) == {(tuple(x for x in s if x != c), c) for s in sets for c in s}
    for (antecedent, c), rule in got.items():
        assert rule["count"] == holding((*antecedent, c))
        assert rule.confidence == pytest.approx(rule["count"] / holding(antecedent))
        assert rule.lift == pytest.approx(rule.confidence / (holding([c]) / 5))
