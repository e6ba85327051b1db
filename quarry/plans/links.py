"""Link-graph jobs over ``page_links`` (src, dst) and ``page_urls`` (id, url).

Links lose null ends and repeats; ids are compared as exact strings and
self-links stay.  The PageRank jobs follow the lossy, unnormalised rule
unless they say otherwise: only pages with out-links start (at 1.0), and
each round a page gets ``0.15 + 0.85 * received`` only if it receives
something at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph as G
from quarry.operators import text as TX
from quarry.session import run_folder
from quarry.sources import tables as T
from quarry.sources import text as X

DAMPING = 0.85
SHORT_ROUNDS, LONG_ROUNDS = 2, 20


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.page_links(T.read_table(spark, tables_dir, "page_links"))


def _urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, "page_urls").select("id", "url")


def _with_urls(df: DataFrame, urls: DataFrame) -> DataFrame:
    return G.lookup_labels(df, urls, "id", "url", "urls")


def page_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each linking page with its sorted distinct out-links and out-degree."""
    return G.adjacency_lists(_links(spark, tables_dir))


def rank_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each page receives in one round from 1.0 on every linking page."""
    links = _links(spark, tables_dir)
    ones = links.select(F.col("src").alias("id")).distinct().select("id", F.lit(1.0).alias("rank"))
    return G.contributions(G.weighted_links(links), ones).select("id", F.col("received").alias("contribution"))


def link_hubs_authorities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that good lists link to, and pages that are good lists, by score."""
    return G.hubs_and_authorities(T.page_links(T.read_table(spark, tables_dir, "page_links")))


def page_url_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every linked page with its URLs, an empty list when none are known."""
    raw = T.read_table(spark, tables_dir, "page_links")
    pages = raw.select(F.col("src").alias("id")).union(raw.select(F.col("dst").alias("id"))).where(
        F.col("id").isNotNull()
    ).distinct()
    return _with_urls(pages, _urls(spark, tables_dir)).select("id", "urls")


def _ranked(spark: SparkSession, tables_dir: str, rounds: int, out_dir: str | None,
            report: bool, keep_all: bool = False) -> tuple[DataFrame, list]:
    """PageRank by the lossy or the keep-all rule; with ``report`` the extremes of every round are kept."""
    seen: list[tuple[int, str, str, float]] = []

    def keep(i: int, lowest: tuple, highest: tuple) -> None:
        seen.append((i, "lowest", *lowest))
        seen.append((i, "highest", *highest))

    ranks = G.pagerank(
        _links(spark, tables_dir), rounds, DAMPING, keep_all, on_round=keep if report else None, checkpoint_every=5
    )
    if out_dir:
        X.write_records(ranks.orderBy("id"), f"{out_dir}/ranks", "(%s, %s)", ["id", "rank"], single_file=True)
        _extremes_frame(spark, tables_dir, seen).write.json(f"{out_dir}/extremes")
    return ranks, seen


def _extremes_frame(spark: SparkSession, tables_dir: str, seen: list) -> DataFrame:
    rows = spark.createDataFrame(seen, "iteration int, kind string, id string, rank double")
    return _with_urls(rows, _urls(spark, tables_dir)).select("iteration", "kind", "id", "rank", "urls")


def pagerank_2(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lossy PageRank after 2 rounds; saves ranks and per-round extremes."""
    return _ranked(spark, tables_dir, SHORT_ROUNDS, out_dir or run_folder(spark, "ranks"), report=True)[0]


def pagerank_20(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lossy PageRank after 20 rounds; saves ranks and per-round extremes."""
    return _ranked(spark, tables_dir, LONG_ROUNDS, out_dir or run_folder(spark, "ranks"), report=True)[0]


def pagerank_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest page after each of 20 lossy rounds, with URLs."""
    _, seen = _ranked(spark, tables_dir, LONG_ROUNDS, None, report=True)
    return _extremes_frame(spark, tables_dir, seen)


def pagerank_keep_all_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest page after each of 20 rounds that keep every page, with URLs."""
    _, seen = _ranked(spark, tables_dir, LONG_ROUNDS, None, report=True, keep_all=True)
    return _extremes_frame(spark, tables_dir, seen)


def link_pair_reader(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Round trip of the link list and the URL list through text lines of two fields.

    Lines go to ``links/`` and ``urls/``, rows that two fields can't hold to
    ``quarantine/``.  A new run folder is used without ``out_dir``.
    """
    folder = out_dir or run_folder(spark, "pair-text")
    lists = {
        "links": T.read_table(spark, tables_dir, "page_links").select(F.col("src").alias("first"), F.col("dst").alias("second")),
        "urls": T.read_table(spark, tables_dir, "page_urls").select(F.col("id").alias("first"), F.col("url").alias("second")),
    }
    unfit, read = [], []
    for source, pairs in lists.items():
        name = F.lit(source).alias("source")
        unfit.append(X.write_pairs(pairs, f"{folder}/{source}").select(name, "first", "second"))
        read.append(X.read_pairs(spark, f"{folder}/{source}", ("first", "second")).select(name, "first", "second"))
    unfit[0].union(unfit[1]).write.parquet(f"{folder}/quarantine")
    return read[0].union(read[1])


def pagerank_all_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20 rounds in which every page keeps a rank of at least 0.15."""
    return G.pagerank(_links(spark, tables_dir), LONG_ROUNDS, DAMPING, keep_all_vertices=True, checkpoint_every=5)


def pagerank_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed point of the keep-all rank update, for every page."""
    return G.pagerank_fixed_point(_links(spark, tables_dir), DAMPING)


def top_ranked_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty highest pages after 20 lossy rounds, with URLs."""
    ranks = G.pagerank(_links(spark, tables_dir), LONG_ROUNDS, DAMPING, checkpoint_every=5)
    top = TX.top_k(ranks, 20, [F.desc(F.round("rank", 6)), F.asc("id")], rank_col="position")
    return _with_urls(top, _urls(spark, tables_dir)).select("position", "id", "rank", "urls")


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables, used by the tests.  Fixed rounds
# are unrolled into one CTE per round.

LINKS_CTE = """
WITH links AS (SELECT DISTINCT src, dst FROM page_links WHERE src IS NOT NULL AND dst IS NOT NULL),
deg AS (SELECT src, count(*) AS d FROM links GROUP BY src),
urls AS (SELECT id, list(url ORDER BY url) AS urls FROM page_urls GROUP BY id)
"""


def _unrolled(rounds: int, keep_all: bool) -> str:
    if keep_all:
        parts = [", pages AS (SELECT src AS id FROM links UNION SELECT dst FROM links)",
                 ", r0 AS (SELECT id, 1.0::DOUBLE AS rank FROM pages)"]
    else:
        parts = [", r0 AS (SELECT src AS id, 1.0::DOUBLE AS rank FROM deg)"]
    for i in range(1, rounds + 1):
        got = (f"SELECT l.dst AS id, sum(r.rank / deg.d) AS s FROM r{i - 1} r "
               f"JOIN links l ON l.src = r.id JOIN deg ON deg.src = l.src GROUP BY l.dst")
        if keep_all:
            parts.append(f", g{i} AS ({got}), r{i} AS (SELECT p.id, 0.15 + 0.85 * coalesce(g.s, 0) AS rank "
                         f"FROM pages p LEFT JOIN g{i} g ON g.id = p.id)")
        else:
            parts.append(f", r{i} AS (SELECT id, 0.15 + 0.85 * s AS rank FROM ({got}))")
    return LINKS_CTE + "\n".join(parts) + "\n"


PAGE_ADJACENCY_SQL = LINKS_CTE + "SELECT src AS id, list(dst ORDER BY dst) AS neighbors, count(*) AS out_degree FROM links GROUP BY src"

RANK_CONTRIBUTIONS_SQL = LINKS_CTE + "SELECT l.dst AS id, sum(1.0 / deg.d) AS contribution FROM links l JOIN deg USING (src) GROUP BY l.dst"

PAGE_URL_LOOKUP_SQL = LINKS_CTE + """, pages AS (
  SELECT src AS id FROM page_links WHERE src IS NOT NULL UNION SELECT dst FROM page_links WHERE dst IS NOT NULL)
SELECT p.id, coalesce(u.urls, []::VARCHAR[]) AS urls FROM pages p LEFT JOIN urls u USING (id)
"""

PAGERANK_2_SQL = _unrolled(SHORT_ROUNDS, False) + "SELECT id, rank FROM r2"

PAGERANK_20_SQL = _unrolled(LONG_ROUNDS, False) + "SELECT id, rank FROM r20"

PAGERANK_ALL_VERTICES_SQL = _unrolled(LONG_ROUNDS, True) + "SELECT id, rank FROM r20"

_EXTREMES = ", ext AS (" + " UNION ALL ".join(
    f"(SELECT {i} AS iteration, 'lowest' AS kind, id, rank FROM r{i} ORDER BY round(rank, 6), id LIMIT 1)"
    f" UNION ALL (SELECT {i}, 'highest', id, rank FROM r{i} ORDER BY round(rank, 6) DESC, id DESC LIMIT 1)"
    for i in range(1, LONG_ROUNDS + 1)
) + """)
SELECT CAST(iteration AS INT) AS iteration, kind, id, rank, coalesce(u.urls, []::VARCHAR[]) AS urls
FROM ext LEFT JOIN urls u USING (id)
"""

PAGERANK_EXTREMES_SQL = _unrolled(LONG_ROUNDS, False) + _EXTREMES

PAGERANK_KEEP_ALL_EXTREMES_SQL = _unrolled(LONG_ROUNDS, True) + _EXTREMES

LINK_PAIR_READER_SQL = r"""
WITH pairs AS (
  SELECT 'links' AS source, src AS first, dst AS second FROM page_links UNION ALL SELECT 'urls', id, url FROM page_urls
)
SELECT source, first, second FROM pairs
WHERE first <> '' AND second <> '' AND NOT regexp_matches(first || second, '[\x09-\x0D ]')
"""

TOP_RANKED_PAGES_SQL = _unrolled(LONG_ROUNDS, False) + """
SELECT CAST(row_number() OVER (ORDER BY round(rank, 6) DESC, id) AS INT) AS position, id, rank,
  coalesce(u.urls, []::VARCHAR[]) AS urls
FROM r20 LEFT JOIN urls u USING (id) ORDER BY round(rank, 6) DESC, id LIMIT 20
"""
