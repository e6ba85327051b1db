"""Friendship-graph jobs over ``friend_lists`` (member, friends).

A tie ``{u, v}`` exists when either member lists the other; lists are
comma-separated ids with stray spaces, repeats, self references and
non-numeric tokens, all of which add nothing.  Ties are the edge table
``(a, b)`` with ``a < b``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph as G
from quarry.sources import tables as T
from quarry.sources import text as X
from quarry.session import cut_lineage, run_folder, save_table

# Number of suggestions kept per member.
SUGGESTIONS = 10


def _ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.friend_ties(T.read_table(spark, tables_dir, "friend_lists"))


def friend_edges(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The undirected tie list, each tie once, saved as parquet."""
    return save_table(_ties(spark, tables_dir), out_dir or run_folder(spark, "friend-ties"))


def friend_triangles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every triangle once as ``a < b < c``, saved as ``(a, b, c)`` lines.

    The ties come from adjacency lines ``v n1,n2,...``, which the friend lists
    are written to first; lists that no line can hold add their ties as they are.
    """
    lines = run_folder(spark, "friend-lines")
    unwritten = X.write_adjacency_lists(T.read_table(spark, tables_dir, "friend_lists"), lines)
    ties = T.list_ties(X.read_adjacency_lists(spark, lines)).union(T.friend_ties(unwritten))
    tris = cut_lineage(G.triangles(ties))
    X.write_records(tris, out_dir or run_folder(spark, "friend-triangles"), "(%d, %d, %d)", ["a", "b", "c"])
    return tris


def adjacency_reader(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Friend lists read back from adjacency lines ``v n1,n2,...``.

    Lines go to ``text/``, lists that no line can hold to ``quarantine/``.
    """
    folder = out_dir or run_folder(spark, "friend-lines")
    lists = T.read_table(spark, tables_dir, "friend_lists")
    X.write_adjacency_lists(lists, f"{folder}/text").write.parquet(f"{folder}/quarantine")
    return X.read_adjacency_lists(spark, f"{folder}/text")


def friend_cores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep each member sits in the firmly knit centre of the graph."""
    return G.core_numbers(_ties(spark, tables_dir))


def triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of triangles."""
    return G.triangle_count(_ties(spark, tables_dir))


def approx_triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of triangles, estimated from a fixed number of friend pairs."""
    return G.estimate_triangles(_ties(spark, tables_dir))


def friend_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members joined through ties that are part of triangles, with their group.

    A group is named by its smallest member.  Two sides of a triangle join
    its three members, so the third side is left out.
    """
    tris = G.triangles(_ties(spark, tables_dir))
    sides = tris.select("a", F.explode(F.array("b", "c")).alias("b"))
    members = G.connected_components(sides).select(F.col("node").alias("member"), F.col("component").alias("group_id"))
    members = cut_lineage(members)
    sizes = members.groupBy("group_id").agg(F.count("*").alias("size"))
    return members.join(sizes, "group_id").select("member", "group_id", "size")


def wedges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a member's friends, open or closed."""
    return G.wedges(_ties(spark, tables_dir))


def wedge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member: friends and friend pairs ``d (d - 1) / 2``."""
    deg = G.degrees(_ties(spark, tables_dir))
    return deg.select("member", "degree", (F.col("degree") * (F.col("degree") - 1) / 2).cast("bigint").alias("wedges"))


def clustering_coefficient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member with two or more friends: triangles over friend pairs."""
    ties = cut_lineage(_ties(spark, tables_dir))
    deg = G.degrees(ties).where(F.col("degree") >= 2)
    per = G.triangles_per_vertex(G.triangles(ties))
    joined = deg.join(per, "member", "left").withColumn("triangles", F.coalesce("triangles", F.lit(0)).cast("bigint"))
    return joined.select(
        "member", "degree", "triangles",
        (F.col("triangles") / (F.col("degree") * (F.col("degree") - 1) / 2)).cast("double").alias("coefficient"),
    )


def friend_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten non-friends per member, most common friends first."""
    found = G.suggest_neighbours(_ties(spark, tables_dir), SUGGESTIONS)
    return found.select("member", F.col("rank").cast("int").alias("rank"), "suggestion", "common")


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw ``friend_lists`` table, used by the tests.

TIES_CTE = r"""
WITH tok AS (
  SELECT member, trim(unnest(string_split(friends, ','))) AS t FROM friend_lists WHERE friends IS NOT NULL
),
ids AS (SELECT member AS u, CAST(t AS BIGINT) AS v FROM tok WHERE regexp_full_match(t, '-?[0-9]{1,18}')),
ties AS (SELECT DISTINCT least(u, v) AS a, greatest(u, v) AS b FROM ids WHERE u <> v),
sym AS (SELECT a AS c, b AS n FROM ties UNION ALL SELECT b, a FROM ties),
tris AS (
  SELECT x.a, x.b, y.b AS c FROM ties x JOIN ties y ON x.a = y.a AND x.b < y.b
  JOIN ties z ON z.a = x.b AND z.b = y.b
)
"""

FRIEND_EDGES_SQL = TIES_CTE + "SELECT a, b FROM ties"

FRIEND_TRIANGLES_SQL = TIES_CTE + "SELECT a, b, c FROM tris"

ADJACENCY_READER_SQL = r"""
SELECT member, list_transform(
  list_filter(list_transform(string_split(friends, ','), lambda t: trim(t, ' ')), lambda t: regexp_full_match(t, '-?[0-9]{1,18}')),
  lambda t: CAST(t AS BIGINT)) AS friends
FROM friend_lists WHERE member IS NOT NULL AND NOT regexp_matches(friends, '[\r\n]')
"""

TRIANGLE_COUNT_SQL = TIES_CTE + "SELECT count(*) AS triangles FROM tris"

FRIEND_GROUPS_SQL = TIES_CTE.replace("WITH tok", "WITH RECURSIVE tok", 1) + """,
sides AS (SELECT a AS u, b AS v FROM tris UNION SELECT b, a FROM tris UNION SELECT b, c FROM tris UNION SELECT c, b FROM tris),
reach AS (SELECT u AS member, u AS other FROM sides UNION SELECT member, v FROM reach JOIN sides ON u = other),
named AS (SELECT member, min(other) AS group_id FROM reach GROUP BY member)
SELECT member, group_id, count(*) OVER (PARTITION BY group_id) AS size FROM named
"""

WEDGES_SQL = TIES_CTE + "SELECT x.c AS center, x.n AS a, y.n AS b FROM sym x JOIN sym y ON x.c = y.c AND x.n < y.n"

WEDGE_COUNTS_SQL = TIES_CTE + "SELECT c AS member, count(*) AS degree, count(*) * (count(*) - 1) // 2 AS wedges FROM sym GROUP BY c"

CLUSTERING_COEFFICIENT_SQL = TIES_CTE + """,
deg AS (SELECT c AS member, count(*) AS degree FROM sym GROUP BY c HAVING count(*) >= 2),
per AS (SELECT m AS member, count(*) AS t FROM (SELECT unnest([a, b, c]) AS m FROM tris) GROUP BY m)
SELECT member, degree, coalesce(t, 0) AS triangles, coalesce(t, 0) / (degree * (degree - 1) / 2) AS coefficient
FROM deg LEFT JOIN per USING (member)
"""

FRIEND_SUGGESTIONS_SQL = TIES_CTE + """,
common AS (
  SELECT x.n AS member, y.n AS suggestion, count(*) AS common
  FROM sym x JOIN sym y ON x.c = y.c AND x.n <> y.n GROUP BY 1, 2
),
fresh AS (SELECT * FROM common WHERE NOT EXISTS (SELECT 1 FROM sym s WHERE s.c = common.member AND s.n = common.suggestion)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY member ORDER BY common DESC, suggestion) AS rank FROM fresh)
SELECT member, CAST(rank AS INT) AS rank, suggestion, common FROM ranked WHERE rank <= 10
"""
