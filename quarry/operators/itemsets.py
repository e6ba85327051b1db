"""Frequent-itemset mining on baskets of distinct items.

Baskets are rows ``(basket_id, items)`` where ``items`` is an ascending,
duplicate-free array (see :func:`quarry.sources.tables.parse_baskets`).
All counting is ``groupBy(...).count()``, so Spark combines partial counts
on the map side before the shuffle; a hot pair or item never reaches one
task as raw rows.

Thresholds are inclusive and compared in exact integer arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import neighbour_pairs
from quarry.operators.prefix_tree import count_sets, distinct_sets, holding, sets_held
from quarry.session import cut_lineage


def basket_pairs(baskets: DataFrame, items: str = "items", keep: Sequence[str] = ("basket_id",)) -> DataFrame:
    """Every 2-combination ``a < b`` of each basket, one row per pair.

    ``posexplode`` gives each item with its position, and the partners are
    the slice after it, so the pairs are produced by a generator inside the
    scan stage instead of by a self-join.
    """
    first = baskets.select(*keep, F.posexplode(items).alias("pos", "a"), F.col(items).alias("_items"))
    return first.select(
        *keep,
        "a",
        F.explode(
            F.slice("_items", F.col("pos") + 2, F.greatest(F.size("_items") - F.col("pos") - 1, F.lit(0)))
        ).alias("b"),
    )


def item_counts(baskets: DataFrame, items: str = "items") -> DataFrame:
    """``(item, count)``: the number of baskets holding each item."""
    return baskets.select(F.explode(items).alias("item")).groupBy("item").count()


def count_pairs(baskets: DataFrame, min_count: int = 1, group: Sequence[str] = ()) -> DataFrame:
    """``(*group, a, b, count)`` for pairs in at least ``min_count`` baskets."""
    pairs = basket_pairs(baskets, keep=tuple(group))
    counted = pairs.groupBy(*group, "a", "b").count()
    return counted.where(F.col("count") >= min_count)


def frequent_pairs(baskets: DataFrame, min_count: int = 12) -> DataFrame:
    """One pass over all pairs of all baskets, then the threshold."""
    return count_pairs(baskets, min_count)


def restrict_items(baskets: DataFrame, keep_items: DataFrame) -> DataFrame:
    """Drop from every basket the items not listed in ``keep_items(item)``.

    The long form is semi-joined to the kept items and regrouped by basket;
    AQE broadcasts the item list only when its measured size is small.
    Baskets left with fewer than two items are dropped.
    """
    long = baskets.select("basket_id", F.explode("items").alias("item"))
    kept = long.join(keep_items.select("item"), "item", "left_semi")
    return (
        kept.groupBy("basket_id")
        .agg(F.array_sort(F.collect_list("item")).alias("items"))
        .where(F.size("items") >= 2)
    )


def apriori(baskets: DataFrame, min_count: int) -> DataFrame:
    """Level-wise A-Priori for sizes 1 and 2: ``(items, size, count)``.

    Level 1 counts items; level 2 counts pairs only over the frequent
    items, which is exact because a pair can be no more frequent than
    either of its items.
    """
    singles = item_counts(baskets).where(F.col("count") >= min_count)
    pruned = restrict_items(baskets, singles)
    pairs = count_pairs(pruned, min_count)
    level1 = singles.select(F.array("item").alias("items"), F.lit(1).alias("size"), "count")
    level2 = pairs.select(F.array("a", "b").alias("items"), F.lit(2).alias("size"), "count")
    return level1.unionByName(level2)


def hash_chunk(key: Column, weights: Sequence[float], seed: int) -> Column:
    """Chunk number of a key: a seeded hash against cumulative weights.

    The chunk depends only on the key and the seed, never on partitioning
    or on other rows, so reruns and growing tables keep every assignment.
    """
    total = float(sum(weights))
    if total <= 0:
        raise ValueError("weights must sum to a positive number")
    u = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 52)) / F.lit(float(1 << 52))
    bound = 0.0
    expr = None
    for i, w in enumerate(weights[:-1]):
        bound += w / total
        expr = F.when(u < bound, F.lit(i)) if expr is None else expr.when(u < bound, F.lit(i))
    last = F.lit(len(weights) - 1)
    return last if expr is None else expr.otherwise(last)


def random_split(df: DataFrame, key: str, weights: Sequence[float] = (10, 10), seed: int = 0) -> DataFrame:
    """One row per distinct key with its seeded ``chunk``."""
    return df.select(key).distinct().select(key, hash_chunk(F.col(key), weights, seed).cast("int").alias("chunk"))


def _chunk_sizes(baskets: DataFrame, chunk: str) -> dict[int, int]:
    rows = baskets.groupBy(chunk).count().collect()
    return {r[0]: r[1] for r in rows}


def son_candidates(baskets: DataFrame, chunk: str, min_count: int) -> DataFrame:
    """SON pass 1: pairs frequent within at least one chunk.

    A pair is a candidate when ``count_c * N >= min_count * n_c`` for some
    chunk ``c`` of ``n_c`` baskets out of ``N``; every globally frequent pair
    passes in at least one chunk.  The per-chunk sizes form a table with one
    row per chunk, so they are brought to the driver as literals.
    """
    sizes = _chunk_sizes(baskets, chunk)
    total = sum(sizes.values())
    local = count_pairs(baskets, 1, group=(chunk,))
    need = None
    for c, n_c in sizes.items():
        cond = F.col(chunk) == F.lit(c)
        value = F.lit(min_count * n_c)
        need = F.when(cond, value) if need is None else need.when(cond, value)
    if need is None:
        return local.select("a", "b").limit(0)
    passes = F.col("count") * F.lit(total) >= need
    return local.where(passes).select("a", "b").distinct()


def candidate_containment(baskets: DataFrame, candidates: DataFrame) -> DataFrame:
    """``(basket_id, a, b)`` for each basket holding a candidate pair.

    Baskets are walked down a tree of the candidates where they are read,
    so a pair that most baskets hold is no hot join key.
    """
    held = sets_held(baskets, candidates.select(F.array("a", "b").alias("items")))
    return held.select("basket_id", F.col("items")[0].alias("a"), F.col("items")[1].alias("b"))


def son_frequent_pairs(baskets: DataFrame, chunk: str, min_count: int = 12) -> tuple[DataFrame, DataFrame]:
    """Two-pass SON: ``(candidates, frequent)``.

    Pass 2 counts pairs over all baskets, applies the global threshold and
    keeps the candidates.  Pairs are counted before they meet the
    candidates, so a popular pair is shuffled as one row per partition.  The
    result equals :func:`frequent_pairs` for every chunking.
    """
    candidates = son_candidates(baskets, chunk, min_count)
    return candidates, count_pairs(baskets, min_count).join(candidates, ["a", "b"], "left_semi")


def pairs_frequent_in_all_chunks(
    baskets: DataFrame, chunk: str, n_chunks: int = 2, local_min: int = 6, total_min: int = 12
) -> DataFrame:
    """Pairs counted at least ``local_min`` in every chunk and ``total_min`` overall.

    This is the join variant of local mining: a pair counted 8 and 5 is lost
    even though 13 reaches 12, so the result is a subset of the frequent
    pairs.
    """
    local = count_pairs(baskets, local_min, group=(chunk,))
    return (
        local.groupBy("a", "b")
        .agg(F.count("*").alias("chunks"), F.sum("count").alias("count"))
        .where((F.col("chunks") == n_chunks) & (F.col("count") >= total_min))
        .select("a", "b", F.col("count").cast("bigint").alias("count"))
    )


def next_candidates(pairs: DataFrame) -> DataFrame:
    """Triples ``a < b < c`` merging frequent pairs ``(a, b)`` and ``(a, c)``; no subset pruning.

    An item that starts very many pairs is split over several join keys.
    """
    found = neighbour_pairs(pairs.select(F.col("a").alias("center"), F.col("b").alias("nbr")).distinct())
    return found.select(F.col("center").alias("a"), F.col("a").alias("b"), F.col("b").alias("c"))


#: Baskets that one task looks through for the triples of one item.
BASKETS_AT_ONCE = 1 << 20
#: Pairs that a task lists at once.
PAIRS_AT_ONCE = 1 << 22


def frequent_triples(baskets: DataFrame, pairs: DataFrame, min_count: int = 12) -> DataFrame:
    """``(a, b, c, count)`` for triples in at least ``min_count`` baskets.

    Candidates are the triples whose three pairs are all in ``pairs``.  They
    are far more than the frequent ones, so they are never listed: each triple
    is counted where the baskets with its rarest item meet, as a pair of the
    more common items in them.  Only frequent triples are matched to ``pairs``.
    """
    kind = dict(baskets.dtypes)["items"].removeprefix("array<").removesuffix(">")
    counts = cut_lineage(item_counts(baskets).where(F.col("count") >= min_count))
    long = baskets.select("basket_id", F.explode("items").alias("item")).join(counts, "item")
    common_first = F.sort_array(F.collect_list(F.struct("count", "item")), asc=False)
    ordered = long.groupBy("basket_id").agg(common_first.alias("sorted")).where(F.size("sorted") >= 3)
    # A very common item has its baskets dealt to several groups.
    parts = F.ceil(F.col("rarest.count") / F.lit(BASKETS_AT_ONCE)).cast("int")
    by_rarest = ordered.select("basket_id", "sorted", F.posexplode("sorted").alias("place", "rarest")).where(F.col("place") >= 2).select(
        F.col("rarest.item").alias("item"),
        parts.alias("parts"),
        F.pmod(F.xxhash64("basket_id"), parts).cast("int").alias("part"),
        F.array_sort(F.slice("sorted.item", 1, F.col("place"))).alias("others"),
    )

    def count(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        item, parts, _ = key
        least = min_count if parts.as_py() == 1 else 1
        a, b, n = _count_inner_pairs(group.column("others").combine_chunks(), least)
        return pa.table({"item": pa.repeat(item, len(n)), "b": a, "c": b, "count": n})

    found = by_rarest.groupBy("item", "parts", "part").applyInArrow(count, f"item {kind}, b {kind}, c {kind}, count long")
    triple = F.array_sort(F.array("item", "b", "c"))
    counted = found.groupBy(triple.alias("items")).agg(F.sum("count").alias("count")).where(F.col("count") >= min_count)
    triples = counted.select(*(F.col("items")[i].alias(c) for i, c in enumerate("abc")), "count")
    for first, second in ("ab", "ac", "bc"):
        triples = triples.join(pairs.select(F.col("a").alias(first), F.col("b").alias(second)), [first, second], "left_semi")
    return triples.select("a", "b", "c", "count")


def _count_inner_pairs(lists: pa.ListArray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(a, b, count) of the pairs ``a < b`` that are in at least ``least`` of the ascending lists."""
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    values, number, often = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    kept = often[number] >= least
    row, number = row[kept], number[kept]
    pairs, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    waiting: list[np.ndarray] = []

    def merge() -> None:
        nonlocal pairs, counts
        new, n = np.unique(np.concatenate(waiting), return_counts=True)
        both, place = np.unique(np.concatenate([pairs, new]), return_inverse=True)
        pairs, counts = both, np.bincount(place, np.concatenate([counts, n]), len(both)).astype(np.int64)
        waiting.clear()

    first = np.arange(len(row))
    for apart in range(1, len(row)):
        first = first[: np.searchsorted(first, len(row) - apart)]
        first = first[row[first] == row[first + apart]]
        if not len(first):
            break
        waiting.append(number[first] * len(values) + number[first + apart])
        if sum(map(len, waiting)) >= PAIRS_AT_ONCE:
            merge()
    if waiting:
        merge()
    frequent = counts >= least
    return values[pairs[frequent] // len(values)], values[pairs[frequent] % len(values)], counts[frequent]


def frequent_itemsets(baskets: DataFrame, min_count: int, num_partitions: int | None = None) -> DataFrame:
    """All itemsets in at least ``min_count`` baskets, of any size.

    Uses MLlib's parallel FP-Growth.  Its support threshold is a fraction
    turned back into a count with ``ceil``; the half-count offset makes that
    conversion land exactly on ``min_count``.
    """
    from pyspark.ml.fpm import FPGrowth

    total = baskets.count()
    if total == 0:
        return baskets.sparkSession.createDataFrame([], "items array<bigint>, size int, count bigint")
    support = (min_count - 0.5) / total
    fp = FPGrowth(itemsCol="items", minSupport=max(min(support, 1.0), 0.0), minConfidence=1.0)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    model = fp.fit(baskets.select("items"))
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.size("items").alias("size"),
        F.col("freq").cast("bigint").alias("count"),
    ).where(F.col("count") >= min_count)


def association_rules(itemsets: DataFrame, total: int) -> DataFrame:
    """``(antecedent, consequent, count, confidence, lift)`` of every rule that the sets allow.

    ``itemsets(items, count)`` lists sets counted over ``total`` baskets
    together with all their subsets.  Each set of two or more items gives
    one rule for each item in it.
    """
    rules = itemsets.where(F.size("items") > 1).select(
        F.col("items").alias("all"), "count", F.explode("items").alias("consequent")
    ).select(F.array_remove("all", F.col("consequent")).alias("antecedent"), "consequent", "count")
    sets = itemsets.select(F.col("items").alias("antecedent"), F.col("count").cast("double").alias("with_antecedent"))
    singles = itemsets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("count").cast("double").alias("with_consequent")
    )
    return rules.join(sets, "antecedent").join(singles, "consequent").select(
        "antecedent", "consequent", "count",
        (F.col("count") / F.col("with_antecedent")).alias("confidence"),
        (F.col("count") * F.lit(float(total)) / (F.col("with_antecedent") * F.col("with_consequent"))).alias("lift"),
    )


def apriori_pairs(baskets: DataFrame, min_count: int) -> DataFrame:
    """Frequent pairs ``(a, b, count)`` counted over frequent items only."""
    # Once the items are counted, Spark knows whether they are few enough to be sent to the baskets.
    singles = cut_lineage(item_counts(baskets).where(F.col("count") >= min_count))
    return count_pairs(restrict_items(baskets, singles), min_count)


def distinct_items(baskets: DataFrame) -> DataFrame:
    """Every item of every basket once, as 1-itemsets ``(items)``."""
    return baskets.select(F.explode("items").alias("item")).distinct().select(F.array("item").alias("items"))


def union_candidates(*itemsets: DataFrame) -> DataFrame:
    """Union of itemset tables ``(items)``, each set sorted and listed once."""
    if not itemsets:
        raise ValueError("give at least one itemset table")
    out = itemsets[0].select(F.array_sort(F.array_distinct("items")).alias("items"))
    for more in itemsets[1:]:
        out = out.unionByName(more.select(F.array_sort(F.array_distinct("items")).alias("items")))
    return out.distinct()


def containment_join(baskets: DataFrame, candidates: DataFrame) -> DataFrame:
    """``(basket_id, items)`` for every basket containing a candidate itemset.

    Candidates of any size work; an empty one is in no basket.
    """
    return sets_held(baskets, distinct_sets(candidates))


def itemset_support(
    baskets: DataFrame, candidates: DataFrame, min_count: int | None = None, min_support: float | None = None
) -> DataFrame:
    """``(items, count, support, frequent)`` for candidates found in some basket.

    Exactly one of ``min_count`` (baskets) and ``min_support`` (a fraction of
    all baskets) sets the inclusive threshold.  Candidates in no basket get
    no row.
    """
    if (min_count is None) == (min_support is None):
        raise ValueError("give exactly one of min_count and min_support")
    total = baskets.count()
    counted = count_sets(baskets, distinct_sets(candidates))
    support = F.col("count") / F.lit(total) if total else F.lit(None).cast("double")
    if min_count is not None:
        frequent = F.col("count") >= F.lit(min_count)
    else:
        # In whole numbers: 7 of 100 baskets reach a support of 0.07.
        share = Fraction(str(min_support))
        frequent = F.col("count") * F.lit(share.denominator) >= F.lit(share.numerator * total)
    return counted.select("items", "count", support.alias("support"), frequent.alias("frequent"))


def next_candidates_k(itemsets: DataFrame, k: int) -> DataFrame:
    """Candidate ``k``-itemsets from frequent ``(k-1)``-itemsets ``(items)``.

    Two sorted ``(k-1)``-sets sharing their first ``k-2`` items merge into
    one ``k``-set; the join key is that prefix.  For ``k = 2`` the prefix is
    empty, so pairs must come from baskets instead (see
    :func:`basket_pairs`).
    """
    if k < 3:
        raise ValueError("candidates of size 2 come from basket pairs, not from a prefix join")
    sets = itemsets.select(F.array_sort("items").alias("items")).distinct()
    found = neighbour_pairs(sets.select(F.slice("items", 1, k - 2).alias("center"), F.element_at("items", k - 1).alias("nbr")))
    return found.select(F.concat("center", F.array("a", "b")).alias("items"))


def _prune_candidates(current: DataFrame, size: int) -> DataFrame:
    """Candidate ``size``-sets from the prefix join, kept only when every
    ``(size-1)``-subset is in ``current`` (the A-Priori subset test)."""
    return holding(next_candidates_k(current, size), current, size)


def apriori_levels(baskets: DataFrame, min_count: int, max_size: int | None = None) -> DataFrame:
    """Level-wise A-Priori: ``(items, size, count)`` of every frequent itemset.

    Levels 1 and 2 are :func:`apriori`.  From level 3 on, the frequent sets
    of one level are merged into candidates for the next, which are counted
    inside the baskets.  Every level is checkpointed.  Stops at ``max_size``
    or when a level is empty.
    """
    levels = [cut_lineage(apriori(baskets, min_count))]
    current, size = levels[0].where(F.col("size") == 2).select("items"), 2
    while (max_size is None or size < max_size) and not current.isEmpty():
        size += 1
        counted = count_sets(baskets, _prune_candidates(current, size)).where(F.col("count") >= min_count)
        levels.append(cut_lineage(counted.select("items", F.lit(size).alias("size"), "count")))
        current = levels[-1].select("items")
    return reduce(DataFrame.unionByName, levels)
