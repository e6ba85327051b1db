"""Market-basket jobs over the ``baskets`` table.

Every job parses the raw till baskets the same way (see
:func:`quarry.sources.tables.parse_baskets`): items split on runs of
spaces and tabs, a basket is valid only when all its tokens are ASCII
digit codes, repeated deliveries of a basket count once and a basket is a
set of codes.  Thresholds are inclusive.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; jobs that
also save files take an optional ``out_dir``, which must be new; without it
they write to a new folder below the session's checkpoint folder.  The ``*_SQL`` constants
state the same results in DuckDB SQL over the raw tables and are used by
the tests as independent references.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import parsing as P
from quarry.operators import graph as G
from quarry.operators import itemsets as I
from quarry.sources import tables as T
from quarry.sources import text as X
from quarry.session import cut_lineage, run_folder, save_table

# Threshold of the pair jobs: a pair is frequent in at least 12 baskets.
MIN_COUNT = 12
# Fractional support of fractional_support_pairs, as the integer ratio 3/10.
SUPPORT_NUM, SUPPORT_DEN = 3, 10
# Share of baskets for the all-sizes and approximate jobs: 1 in 100.
PERCENT = 100


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.basket_sets(spark, tables_dir).select("basket_id", "store", "items")


def basket_parse(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Long-form ``(basket_id, item)`` of the valid baskets.

    The long-form table is written as parquet under ``items/`` and the
    rejected baskets under ``quarantine/``.
    """
    valid, quarantine = T.parse_baskets(T.read_table(spark, tables_dir, "baskets"))
    folder = out_dir or run_folder(spark, "baskets")
    quarantine.write.parquet(f"{folder}/quarantine")
    return save_table(T.basket_items(valid), f"{folder}/items")


def frequent_pairs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pairs ``a < b`` in at least 12 baskets, counted over all pairs in one pass."""
    result = cut_lineage(I.frequent_pairs(_valid(spark, tables_dir), MIN_COUNT))
    folder = out_dir or run_folder(spark, "frequent-pairs")
    X.write_key_values(result, folder, F.format_string("(%d %d)", "a", "b"), "count", order_by=["a", "b"])
    return result


def apriori_frequent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent items and pairs (sizes 1 and 2) at a count of 12."""
    return I.apriori(cut_lineage(_valid(spark, tables_dir)), MIN_COUNT)


def _mod2(baskets: DataFrame) -> DataFrame:
    """Chunk ``basket_id mod 2``; checkpointed, as both SON passes read it."""
    return cut_lineage(baskets.withColumn("chunk", F.pmod(F.col("basket_id"), F.lit(2)).cast("int")))


def son_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SON pass 1 over two chunks (``basket_id mod 2``): the candidate pairs."""
    return I.son_candidates(_mod2(_valid(spark, tables_dir)), "chunk", MIN_COUNT)


def son_frequent_pairs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The two-pass SON job; equals :func:`frequent_pairs` for any chunking.

    Pass 1 writes ``candidates/`` as ``a b`` lines and pass 2 writes
    ``frequent/`` as ``(a b)<TAB>count`` lines.
    """
    candidates, result = I.son_frequent_pairs(_mod2(_valid(spark, tables_dir)), "chunk", MIN_COUNT)
    result = cut_lineage(result)
    folder = out_dir or run_folder(spark, "son-pairs")
    X.write_records(candidates.orderBy("a", "b"), f"{folder}/candidates", "%d %d", ["a", "b"])
    X.write_key_values(result, f"{folder}/frequent", F.format_string("(%d %d)", "a", "b"), "count", order_by=["a", "b"])
    return result


def pairs_frequent_in_every_chunk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs counted at least 6 in both chunks and at least 12 in all."""
    return I.pairs_frequent_in_all_chunks(_mod2(_valid(spark, tables_dir)), "chunk", 2, MIN_COUNT // 2, MIN_COUNT)


def item_supports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every code with its basket count and its share of all valid baskets."""
    baskets = _valid(spark, tables_dir)
    total = baskets.count()
    return I.item_counts(baskets).select("item", "count", (F.col("count") / F.lit(total)).alias("support"))


def basket_pair_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 2-combination ``(basket_id, a, b)`` of every valid basket."""
    return I.basket_pairs(_valid(spark, tables_dir))


def basket_chunk_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 10:10 split of all basket ids (valid or not), seed 0."""
    raw = T.read_table(spark, tables_dir, "baskets")
    return I.random_split(raw, "basket_id", (10, 10), seed=0)


def fractional_support_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose support reaches 0.3 of all valid baskets.

    Only items that reach it alone are paired, which loses no pair.
    """
    baskets = cut_lineage(_valid(spark, tables_dir))
    total = baskets.count()
    least = max(1, -(-total * SUPPORT_NUM // SUPPORT_DEN))
    return I.apriori_pairs(baskets, least).select("a", "b", "count", (F.col("count") / F.lit(total)).alias("support"))


def next_candidate_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triples merged from frequent pairs sharing their first code."""
    return I.next_candidates(cut_lineage(I.apriori_pairs(_valid(spark, tables_dir), MIN_COUNT)))


def frequent_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triples ``a < b < c`` in at least 12 baskets."""
    # Kept dealt by basket, so that items taken out of their baskets find back without a shuffle.
    baskets = _valid(spark, tables_dir).select("basket_id", "items").repartition("basket_id").persist()
    baskets.count()  # plans know how a kept table is dealt only once it is there
    pairs = cut_lineage(I.apriori_pairs(baskets, MIN_COUNT))
    triples = cut_lineage(I.frequent_triples(baskets, pairs, MIN_COUNT))
    baskets.unpersist()
    return triples


def candidate_containment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every SON candidate pair, the valid baskets holding it."""
    baskets = _mod2(_valid(spark, tables_dir))
    candidates = I.son_candidates(baskets, "chunk", MIN_COUNT)
    return I.candidate_containment(baskets, candidates)


def frequent_itemsets_all_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Itemsets of any size in at least 1% of the valid baskets."""
    baskets = cut_lineage(_valid(spark, tables_dir).select("items"))
    total = baskets.count()
    min_count = max(1, -(-total // PERCENT))
    found = I.frequent_itemsets(baskets, min_count)
    return found.select("items", "size", "count", (F.col("count") / F.lit(total)).alias("support"))


def association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules "who buys these also buys that" from the sets in at least 1% of the baskets.

    One rule for each set and each code in it, with its confidence and lift;
    no rule is left out for being weak.
    """
    baskets = cut_lineage(_valid(spark, tables_dir).select("items"))
    total = baskets.count()
    found = cut_lineage(I.frequent_itemsets(baskets, max(1, -(-total // PERCENT))))
    return I.association_rules(found, total)


def itemset_support_for_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In how many valid baskets each product set of ``candidate_itemsets`` is.

    Lines are parsed like baskets; a set listed twice counts once, and one
    that no basket holds has no row.  Sets are flagged as frequent by count
    (12 baskets) and by share (3 in 10 baskets).
    """
    baskets = cut_lineage(_valid(spark, tables_dir).select("basket_id", "items"))
    line = F.col("items")
    listed = T.read_table(spark, tables_dir, "candidate_itemsets").where(P.basket_problem(line).isNull())
    counted = I.itemset_support(baskets, listed.select(P.basket_item_set(line).alias("items")), min_count=MIN_COUNT)
    by_share = F.col("count") * SUPPORT_DEN >= F.lit(baskets.count() * SUPPORT_NUM)
    return counted.select(
        "items", "count", "support", F.col("frequent").alias("frequent_by_count"), by_share.alias("frequent_by_share")
    )


def basket_reader(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Round trip of every basket through a text line of product codes.

    Lines go to ``text/`` and are read back in scan order, repeats kept.
    Texts that no line can hold and lines that don't parse go to
    ``quarantine/``.  A new run folder is used without ``out_dir``.
    """
    folder = out_dir or run_folder(spark, "basket-text")
    unfit = X.write_plain_lines(T.read_table(spark, tables_dir, "baskets"), f"{folder}/text", "items")
    parsed, rejected = X.read_basket_lines(spark, f"{folder}/text")
    unfit.unionByName(rejected).write.parquet(f"{folder}/quarantine")
    return parsed


def apriori_all_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every itemset of any size in at least 12 valid baskets, level by level."""
    baskets = cut_lineage(_valid(spark, tables_dir).select("basket_id", "items"))
    return I.apriori_levels(baskets, MIN_COUNT)


def copurchase_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles of the graph whose edges are the frequent pairs."""
    pairs = cut_lineage(I.apriori_pairs(_valid(spark, tables_dir), MIN_COUNT).select("a", "b"))
    return G.triangles(pairs)


def store_frequent_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs in at least 12 valid baskets of the same store."""
    return I.count_pairs(_valid(spark, tables_dir), MIN_COUNT, group=("store",)).select(
        "store", "a", "b", "count"
    )


def approx_frequent_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs in at least 1% of baskets, with candidate memory bounded.

    Items below 1% of the baskets are removed before any pair is formed;
    there can be at most ``100 * mean basket size`` such items, so the pair
    table is bounded independently of the catalog.  Counts over the pruned
    baskets are exact, which lies inside every tolerance of the job.
    """
    baskets = cut_lineage(_valid(spark, tables_dir))
    total = baskets.count()
    min_count = max(1, -(-total // PERCENT))
    return I.apriori_pairs(baskets, min_count)


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw ``baskets`` table, used by the tests.

VALID_BASKET_ITEMS_CTE = r"""
WITH raw AS (SELECT DISTINCT basket_id, items FROM baskets),
tok AS (
  SELECT basket_id, string_split_regex(trim(items, ' ' || chr(9)), '[ \t]+') AS t
  FROM raw WHERE items IS NOT NULL AND trim(items, ' ' || chr(9)) <> ''
),
valid AS (
  SELECT basket_id, t FROM tok
  WHERE len(list_filter(t, lambda x: NOT regexp_full_match(x, '[0-9]{1,18}'))) = 0
),
items AS (SELECT DISTINCT basket_id, CAST(unnest(t) AS BIGINT) AS item FROM valid),
n AS (SELECT count(*) AS n FROM valid),
pair_counts AS (
  SELECT x.item AS a, y.item AS b, count(*) AS count
  FROM items x JOIN items y ON x.basket_id = y.basket_id AND x.item < y.item
  GROUP BY 1, 2
)
"""

BASKET_PARSE_SQL = VALID_BASKET_ITEMS_CTE + "SELECT basket_id, item FROM items"

FREQUENT_PAIRS_SQL = VALID_BASKET_ITEMS_CTE + "SELECT a, b, count FROM pair_counts WHERE count >= 12"

APRIORI_FREQUENT_SQL = VALID_BASKET_ITEMS_CTE + """
SELECT [item] AS items, 1 AS size, count(*) AS count FROM items GROUP BY item HAVING count(*) >= 12
UNION ALL
SELECT [a, b], 2, count FROM pair_counts WHERE count >= 12
"""

SON_CANDIDATES_SQL = VALID_BASKET_ITEMS_CTE + """,
chunk_n AS (SELECT basket_id % 2 AS chunk, count(*) AS n_c FROM valid GROUP BY 1),
local AS (
  SELECT x.basket_id % 2 AS chunk, x.item AS a, y.item AS b, count(*) AS count
  FROM items x JOIN items y ON x.basket_id = y.basket_id AND x.item < y.item GROUP BY 1, 2, 3
)
SELECT DISTINCT a, b FROM local JOIN chunk_n USING (chunk), n WHERE count * n.n >= 12 * n_c
"""

PAIRS_FREQUENT_IN_EVERY_CHUNK_SQL = VALID_BASKET_ITEMS_CTE + """,
local AS (
  SELECT x.basket_id % 2 AS chunk, x.item AS a, y.item AS b, count(*) AS count
  FROM items x JOIN items y ON x.basket_id = y.basket_id AND x.item < y.item GROUP BY 1, 2, 3
)
SELECT a, b, sum(count)::BIGINT AS count FROM local WHERE count >= 6
GROUP BY a, b HAVING count(*) = 2 AND sum(count) >= 12
"""

ITEM_SUPPORTS_SQL = VALID_BASKET_ITEMS_CTE + """
SELECT item, count(*) AS count, count(*) / any_value(n.n) AS support FROM items, n GROUP BY item
"""

BASKET_PAIR_LIST_SQL = VALID_BASKET_ITEMS_CTE + """
SELECT x.basket_id, x.item AS a, y.item AS b
FROM items x JOIN items y ON x.basket_id = y.basket_id AND x.item < y.item
"""

FRACTIONAL_SUPPORT_PAIRS_SQL = VALID_BASKET_ITEMS_CTE + """
SELECT a, b, count, count / n.n AS support FROM pair_counts, n WHERE 10 * count >= 3 * n.n
"""

NEXT_CANDIDATE_TRIPLES_SQL = VALID_BASKET_ITEMS_CTE + """,
f AS (SELECT a, b FROM pair_counts WHERE count >= 12)
SELECT DISTINCT x.a, x.b, y.b AS c FROM f x JOIN f y ON x.a = y.a AND x.b < y.b
"""

FREQUENT_TRIPLES_SQL = VALID_BASKET_ITEMS_CTE + """
SELECT x.item AS a, y.item AS b, z.item AS c, count(*) AS count
FROM items x JOIN items y ON x.basket_id = y.basket_id AND x.item < y.item
JOIN items z ON z.basket_id = x.basket_id AND y.item < z.item
GROUP BY 1, 2, 3 HAVING count(*) >= 12
"""

CANDIDATE_CONTAINMENT_SQL = SON_CANDIDATES_SQL.replace(
    "SELECT DISTINCT a, b FROM local",
    ", cand AS (SELECT DISTINCT a, b FROM local",
).rstrip() + """)
SELECT x.basket_id, x.item AS a, y.item AS b
FROM items x JOIN items y ON x.basket_id = y.basket_id AND x.item < y.item
JOIN cand ON cand.a = x.item AND cand.b = y.item
"""

ITEMSET_SUPPORT_FOR_CANDIDATES_SQL = VALID_BASKET_ITEMS_CTE + r""",
lines AS (
  SELECT string_split_regex(trim(items, ' ' || chr(9)), '[ \t]+') AS t FROM candidate_itemsets
  WHERE trim(items, ' ' || chr(9)) <> ''
),
cand AS (
  SELECT DISTINCT list_sort(list_distinct(CAST(t AS BIGINT[]))) AS set FROM lines
  WHERE len(list_filter(t, lambda x: NOT regexp_full_match(x, '[0-9]{1,18}'))) = 0
),
hits AS (
  SELECT set, basket_id FROM (SELECT set, unnest(set) AS item FROM cand) JOIN items USING (item)
  GROUP BY set, basket_id HAVING count(*) = len(set)
)
SELECT set AS items, count(*) AS count, count(*) / any_value(n.n) AS support, count(*) >= 12 AS frequent_by_count,
  10 * count(*) >= 3 * any_value(n.n) AS frequent_by_share
FROM hits, n GROUP BY set
"""

BASKET_READER_SQL = r"""
WITH tok AS (
  SELECT string_split_regex(trim(items, ' ' || chr(9)), '[ \t]+') AS t FROM baskets
  WHERE trim(items, ' ' || chr(9)) <> '' AND NOT regexp_matches(items, '[\r\n]')
)
SELECT CAST(t AS BIGINT[]) AS items FROM tok
WHERE len(list_filter(t, lambda x: NOT regexp_full_match(x, '[0-9]{1,18}'))) = 0
"""

COPURCHASE_TRIANGLES_SQL = VALID_BASKET_ITEMS_CTE + """,
f AS (SELECT a, b FROM pair_counts WHERE count >= 12)
SELECT x.a, x.b, y.b AS c FROM f x JOIN f y ON x.a = y.a AND x.b < y.b
JOIN f z ON z.a = x.b AND z.b = y.b
"""

STORE_FREQUENT_PAIRS_SQL = r"""
WITH raw AS (SELECT DISTINCT basket_id, store, items FROM baskets),
tok AS (
  SELECT basket_id, store, string_split_regex(trim(items, ' ' || chr(9)), '[ \t]+') AS t
  FROM raw WHERE items IS NOT NULL AND trim(items, ' ' || chr(9)) <> ''
),
valid AS (
  SELECT basket_id, store, t FROM tok
  WHERE len(list_filter(t, lambda x: NOT regexp_full_match(x, '[0-9]{1,18}'))) = 0
),
items AS (SELECT DISTINCT basket_id, store, CAST(unnest(t) AS BIGINT) AS item FROM valid)
SELECT x.store, x.item AS a, y.item AS b, count(*) AS count
FROM items x JOIN items y ON x.basket_id = y.basket_id AND x.item < y.item
GROUP BY 1, 2, 3 HAVING count(*) >= 12
"""
