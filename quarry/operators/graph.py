"""Graph operators: neighbour pairs, triangles and PageRank.

Undirected graphs are edge tables ``(a, b)`` with ``a < b``; directed
graphs are ``(src, dst)``.  Neighbour pairs around very high-degree
vertices are formed between blocks of neighbours so that no single task has
to enumerate a celebrity's whole neighbourhood; triangle listing orients
every edge towards the endpoint of higher degree first, which bounds the
wedges that must be checked.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Observation, Row, Window
from pyspark.sql import functions as F

from quarry.operators.text import number_rows
from quarry.session import cut_lineage

# Largest number of neighbours of one vertex that one join block handles.
DEFAULT_BLOCK = 4096


def canonical_edges(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Undirected edges ``(a, b)`` with ``a < b``, self-loops dropped, each once."""
    return (
        edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .distinct()
    )


def symmetric(edges: DataFrame) -> DataFrame:
    """Both directions ``(center, nbr)`` of canonical edges."""
    return edges.select(F.col("a").alias("center"), F.col("b").alias("nbr")).union(
        edges.select(F.col("b").alias("center"), F.col("a").alias("nbr"))
    )


def degrees(edges: DataFrame) -> DataFrame:
    """``(member, degree)`` of every vertex with at least one edge."""
    return symmetric(edges).groupBy(F.col("center").alias("member")).agg(F.count("*").alias("degree"))


def neighbour_pairs(adj: DataFrame, block: int = DEFAULT_BLOCK, listed: bool = False) -> DataFrame:
    """``(center, a, b)`` for every pair ``a < b`` of neighbours of a center.

    ``adj`` holds ``(center, nbr)`` rows without repeats.  A center's neighbours
    are gathered in one list, which is far smaller than its pairs, and cut into
    blocks of ``block`` neighbours.  Every two blocks are a row of their own, so the
    work of a hot center is spread over many tasks.

    With ``listed`` there is one row ``(center, a, others)`` for each neighbour and
    block instead, where ``others`` is the whole block, ``a`` included.  A caller
    that deals pairs by neighbour then moves a list and not a row for each pair.
    """
    known = adj.where(F.col("center").isNotNull() & F.col("nbr").isNotNull())
    near = known.repartition("center").groupBy("center").agg(F.array_sort(F.collect_list("nbr")).alias("nbrs"))
    last = F.ceil(F.size("nbrs") / F.lit(block)).cast("int") - 1

    def cut(number: str) -> Column:
        return F.slice("nbrs", F.col(number) * block + 1, F.lit(block))

    near = near.select("center", "nbrs", F.explode(F.sequence(F.lit(0), last)).alias("i"))
    near = near.select("center", "nbrs", "i", F.explode(F.sequence(F.lit(0) if listed else F.col("i"), last)).alias("j"))
    blocks = near.select("center", "i", "j", cut("i").alias("some"), cut("j").alias("others"))
    if listed:
        return blocks.select("center", F.explode("some").alias("a"), "others")
    firsts = blocks.repartition("center", "i", "j").select("center", F.explode("some").alias("a"), "others")
    return firsts.select("center", "a", F.explode("others").alias("b")).where(F.col("a") < F.col("b"))


def wedges(edges: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Every two-path ``a - center - b`` with ``a < b``, open or closed."""
    return neighbour_pairs(symmetric(edges), block)


#: Neighbour pairs that one task counts at once.
PAIRS_AT_ONCE = 2_000_000


def suggest_neighbours(edges: DataFrame, k: int = 10, hub: int = DEFAULT_BLOCK, at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Up to ``k`` vertices for each that it isn't tied to, by common neighbours.

    ``(member, rank, suggestion, common)``; ties go to the smaller suggestion.
    Neighbour pairs are only formed around vertices of at most ``hub``
    neighbours.  Those with more, the hubs, are counted by comparing the sets of
    hubs that two vertices are tied to.  Vertices with equal sets count alike, so
    each vertex meets just the first of them and not a hub's whole neighbourhood.
    Each member is sent its neighbours' lists of neighbours and counts the pairs
    itself, in as many parts as their number calls for, so that a task's share of
    them doesn't grow with the graph.
    """
    near = symmetric(cut_lineage(canonical_edges(edges)))
    sizes = cut_lineage(near.groupBy("center").agg(F.count("*").alias("degree")))
    hubs = sizes.where(F.col("degree") > hub).select("center")
    fans = None if hubs.isEmpty() else near.join(hubs, "center", "left_semi")
    if fans is None:
        lists = neighbour_pairs(near, listed=True).select(F.col("a").alias("member"), "center", "others")
        shared = F.lit(0)
    else:
        sets = _hub_sets(fans).withColumnRenamed("member", "nbr")
        around = near.join(hubs, "center", "left_anti").join(sets, "nbr", "left").select("center", F.struct("nbr", "hubs").alias("nbr"))

        def in_common(other: Column) -> Column:
            both = F.col("a.hubs").isNotNull() & other["hubs"].isNotNull()
            return F.when(both, F.size(F.array_intersect("a.hubs", other["hubs"]))).otherwise(0)

        lists = neighbour_pairs(around, listed=True).select(
            F.col("a.nbr").alias("member"), "center", F.col("others.nbr").alias("others"), F.transform("others", in_common).alias("shared")
        )
        # A hub sends its fans no list, just that they are tied to it.
        none = F.array()
        tied = fans.select(F.col("nbr").alias("member"), "center", none.cast("array<bigint>").alias("others"), none.cast("array<int>").alias("shared"))
        lists = _with_hubs(lists, near, fans, k).unionByName(tied)
        shared = F.coalesce(F.get("shared", F.col("place") - 1), F.lit(0))
    d = F.col("degree")
    formed = sizes.where(d <= hub).agg(F.sum(d * (d - 1))).first()[0] or 0
    parts = max(int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(formed / at_once))
    # The center comes first: it is tied to the member and so no suggestion.
    listed = F.posexplode(F.concat(F.array("center"), "others")).alias("place", "suggestion")
    pairs = lists.repartition(parts, "member").select("*", listed).where(F.col("member") != F.col("suggestion"))
    met = (F.col("place") > 0) & F.col("center").isNotNull()
    counts = pairs.groupBy("member", "suggestion").agg(
        (F.count_if(met) + F.max(shared)).alias("common"), (F.min("place") == 0).alias("tied")
    )
    best = Window.partitionBy("member").orderBy(F.desc("common"), F.asc("suggestion"))
    ranked = counts.where(~F.col("tied")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("member", "rank", "suggestion", "common")


def _hub_sets(fans: DataFrame) -> DataFrame:
    """``(member, hubs)`` of every vertex tied to a hub; ``fans(center, nbr)`` has the hubs' ties."""
    return fans.groupBy(F.col("nbr").alias("member")).agg(F.array_sort(F.collect_list("center")).alias("hubs"))


def _with_hubs(lists: DataFrame, near: DataFrame, fans: DataFrame, k: int) -> DataFrame:
    """``lists``, and all pairs that can be among the first ``k`` for the hubs alone that they share.

    The latter are lists of one, with the number of their hubs in ``shared`` and no ``center``.
    """
    sets = _hub_sets(fans)
    # A set is named by its smallest member; members are numbered set by set.
    names = sets.groupBy("hubs").agg(F.min("member").alias("set"), F.count("*").alias("size"))
    members = cut_lineage(number_rows(sets.join(names, "hubs"), [F.asc("set"), F.asc("member")]))
    firsts = members.groupBy("set", "size").agg(F.min("position").alias("start"))
    by_hub = names.select("set", F.explode("hubs").alias("hub"))
    alike = by_hub.join(by_hub.select(F.col("set").alias("other"), "hub"), "hub").groupBy("set", "other").agg(F.count("*").cast("int").alias("shared"))

    # Ties are no suggestions, so a vertex looks as much further into a set as it has ties there.
    known = near.join(members.select(F.col("member").alias("nbr"), F.col("set").alias("other")), "nbr")
    known = known.groupBy(F.col("center").alias("member"), "other").agg(F.count("*").alias("known"))
    meets = members.select("member", "set").join(alike, "set").join(known, ["member", "other"], "left")
    meets = meets.join(firsts.withColumnRenamed("set", "other"), "other")
    last = F.col("start") + F.least(F.col("size") - 1, F.lit(k) + F.coalesce("known", F.lit(0)))
    meets = meets.select("member", "shared", F.explode(F.sequence("start", last)).alias("position"))
    found = meets.join(members.select("position", F.col("member").alias("suggestion")), "position")
    found = found.where(F.col("member") != F.col("suggestion")).select("member", F.array("suggestion").alias("others"), F.array("shared").alias("shared"))
    return lists.unionByName(found, allowMissingColumns=True)


def oriented_edges(edges: DataFrame) -> DataFrame:
    """Edges ``(center, nbr)`` pointing from the lower to the higher ``(degree, id)``.

    Every vertex then has at most ``sqrt(2m)`` out-neighbours, which bounds
    the wedges per vertex during triangle listing.
    """
    deg = degrees(edges)
    da = deg.select(F.col("member").alias("a"), F.col("degree").alias("da"))
    db = deg.select(F.col("member").alias("b"), F.col("degree").alias("db"))
    e = edges.join(da, "a").join(db, "b")
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    return e.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("center"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("nbr"),
    )


def triangles(edges: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Every triangle once, as ``(a, b, c)`` with ``a < b < c``.

    Wedges are formed only between out-neighbours of the degree-oriented
    graph, then kept when their closing edge exists (a semi-join).
    """
    e = cut_lineage(canonical_edges(edges))
    candidates = neighbour_pairs(oriented_edges(e), block)
    closing = e.select(F.col("a").alias("x"), F.col("b").alias("y"))
    closed = candidates.join(closing, (F.col("a") == F.col("x")) & (F.col("b") == F.col("y")), "left_semi")
    ordered = F.array_sort(F.array("center", "a", "b"))
    return closed.select(ordered[0].alias("a"), ordered[1].alias("b"), ordered[2].alias("c"))


def triangle_count(edges: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """One row ``(triangles)``: the number of triangles."""
    return triangles(edges, block).agg(F.count("*").cast("bigint").alias("triangles"))


#: Neighbour pairs that a triangle estimate checks at first, and how many of them have
#: to be tied: the standard error is then about 1.6 percent at most.
SAMPLED_PAIRS, TIED_PAIRS = 200_000, 4_000


def estimate_triangles(edges: DataFrame, samples: int = SAMPLED_PAIRS, tied: int = TIED_PAIRS) -> DataFrame:
    """One row ``(triangles)``: an estimate from a sample of neighbour pairs.

    In the degree-oriented graph every triangle is one pair of out-neighbours
    that are tied.  Each vertex has its pairs numbered and cut into equal
    stretches, in proportion to its share of all pairs; one pair of each
    stretch is checked and stands for the whole.  With fewer than ``tied``
    tied pairs the sample says too little, and a larger one is drawn.  Once it
    would hold all pairs, every pair is checked and the count is exact.
    """
    e = cut_lineage(canonical_edges(edges))
    near = oriented_edges(e).groupBy("center").agg(F.array_sort(F.collect_list("nbr")).alias("near"))
    d = F.size("near").cast("bigint")
    near = cut_lineage(near.where(d > 1).withColumn("pairs", F.expr("size(near) * (size(near) - 1L) div 2")))
    total = near.agg(F.sum("pairs")).first()[0] or 0
    while True:
        share = min(1.0, samples / total) if total else 1.0
        found, estimate = _tied_pairs(near, e, share).agg(F.count("*"), F.sum("weight")).first()
        if share == 1.0 or found >= tied:
            return e.sparkSession.createDataFrame([(round(estimate or 0),)], "triangles bigint")
        # As many as the tied pairs so far call for, and some more.
        samples *= min(100, max(2, 1.2 * tied / max(found, 1)))


def _tied_pairs(near: DataFrame, edges: DataFrame, share: float) -> DataFrame:
    """The tied ones of a share of all pairs of neighbours, with how many pairs each stands for."""
    checked = near.withColumn("n", F.ceil(F.col("pairs") * F.lit(share)))
    checked = checked.select("*", (F.col("pairs") / F.col("n")).alias("weight"), F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i"))
    inside = F.pmod(F.xxhash64("center", "i"), F.lit(1 << 20)) / F.lit(1 << 20)
    number = F.least(F.floor((F.col("i") + inside) * F.col("weight")), F.col("pairs") - 1)
    checked = checked.select("near", "weight", number.alias("number"))
    checked = checked.withColumn("high", F.floor((1 + F.sqrt(1 + 8 * F.col("number"))) / 2))
    low = F.col("number") - F.expr("high * (high - 1) div 2")
    pairs = checked.select(F.get("near", low.cast("int")).alias("a"), F.get("near", F.col("high").cast("int")).alias("b"), "weight")
    return pairs.join(edges, ["a", "b"], "left_semi")


def core_numbers(edges: DataFrame) -> DataFrame:
    """``(member, degree, core)``: the largest k such that a vertex belongs to a set in
    which everyone has k neighbours or more.

    Every vertex starts with its degree as an upper bound.  In each round it takes
    the largest k that k of its neighbours' bounds reach, until nothing changes.
    A vertex keeps how many neighbours reach each level up to its own bound, so
    only vertices whose bound fell tell their neighbours, and a round without
    many falls is cheap.
    """
    near = _dealt(symmetric(canonical_edges(edges)), "center")
    # Few bytes a vertex, but some work: as many tasks as for the ties.
    partitions = near.rdd.getNumPartitions()
    bounds = cut_lineage(_first_bounds(near).repartition(partitions, "center"))
    while True:
        fallen = bounds.where(F.col("core") < F.col("before")).select("center", "before", "core")
        told = near.join(fallen, "center").groupBy(F.col("nbr").alias("center"), "before", "core").agg(F.count("*").alias("n"))
        told = told.repartition(partitions, "center").groupBy("center").agg(F.collect_list(F.struct("before", "core", "n")).alias("falls"))

        def left(n: Column, below: Column) -> Column:
            lost = F.filter("falls", lambda f: (f["core"] <= below) & (f["before"] > below))
            return n - F.aggregate(lost, F.lit(0).cast("bigint"), lambda total, f: total + f["n"])

        after = bounds.join(told, "center", "left").select(
            "center", "degree", F.col("core").alias("before"),
            F.when(F.col("falls").isNull(), F.col("reached")).otherwise(F.transform("reached", left)).alias("reached"),
        )
        core = F.size(F.filter("reached", lambda n, below: n > below))
        after = after.withColumn("core", core.cast("bigint")).withColumn("reached", F.slice("reached", 1, F.col("core").cast("int")))
        changes = Observation()
        bounds = cut_lineage(after.observe(changes, F.count_if(F.col("core") < F.col("before")).alias("fell")))
        if not changes.get["fell"]:
            near.unpersist()
            return bounds.select(F.col("center").alias("member"), "degree", "core")


def _first_bounds(near: DataFrame) -> DataFrame:
    """``(center, degree, before, core, reached)`` after a first round from the degrees.

    ``reached`` has the number of neighbours that reach 1, 2 and so on up to ``core``.
    Neighbours are counted by degree first, so a celebrity brings few rows.
    """
    degree = near.groupBy("center").agg(F.count("*").alias("degree"))
    counts = near.join(degree, "center").groupBy(F.col("nbr").alias("center"), F.col("degree").alias("reach")).agg(F.count("*").alias("n"))
    downwards = Window.partitionBy("center").orderBy(F.desc("reach"))
    counts = counts.withColumn("n", F.sum("n").over(downwards))
    levels = counts.groupBy("center").agg(
        F.max(F.least("n", "reach")).alias("core"), F.collect_list(F.struct("reach", "n")).alias("levels")
    )

    def reaching(level: Column) -> Column:
        return F.array_max(F.transform(F.filter("levels", lambda at: at["reach"] >= level), lambda at: at["n"]))

    reached = F.transform(F.sequence(F.lit(1).cast("bigint"), F.col("core")), reaching)
    return degree.join(levels, "center").select("center", "degree", F.col("degree").alias("before"), "core", reached.alias("reached"))


def triangles_per_vertex(tris: DataFrame) -> DataFrame:
    """``(member, triangles)``: how many triangles contain each vertex."""
    return (
        tris.select(F.explode(F.array("a", "b", "c")).alias("member"))
        .groupBy("member")
        .agg(F.count("*").alias("triangles"))
    )


def lookup_labels(df: DataFrame, labels: DataFrame, key: str = "id", label: str = "url", out: str = "urls") -> DataFrame:
    """Attach every label of each row's ``key``, sorted; an empty list when none.

    Labels are grouped once per key (a key has few labels) and left-joined.
    """
    grouped = labels.groupBy(key).agg(F.sort_array(F.collect_list(label)).alias(out))
    empty = F.array().cast(grouped.schema[out].dataType)
    return df.join(grouped, key, "left").withColumn(out, F.coalesce(F.col(out), empty))


# ---------------------------------------------------------------- PageRank

def adjacency_lists(links: DataFrame) -> DataFrame:
    """``(id, neighbors, out_degree)`` from distinct directed links."""
    return links.groupBy(F.col("src").alias("id")).agg(
        F.sort_array(F.collect_set("dst")).alias("neighbors"), F.count("*").alias("out_degree")
    )


def weighted_links(links: DataFrame) -> DataFrame:
    """``(src, dst, out_degree)``: every link with its source's out-degree."""
    out = links.groupBy("src").agg(F.count("*").alias("out_degree"))
    return links.join(out, "src").select("src", "dst", "out_degree")


def persisted_links(links: DataFrame) -> DataFrame:
    """:func:`weighted_links` for a loop: kept dealt by source, as its join needs them."""
    partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = weighted_links(links.repartition(partitions, "src")).persist()
    # Plans know how a kept table is dealt only once it is there.
    kept.count()
    return kept


def contributions(weighted: DataFrame, ranks: DataFrame) -> DataFrame:
    """``(id, received)``: rank spread evenly over out-links, summed by target."""
    sent = weighted.join(ranks, weighted["src"] == ranks["id"]).select(
        F.col("dst").alias("id"), (F.col("rank") / F.col("out_degree")).alias("part")
    )
    return sent.groupBy("id").agg(F.sum("part").alias("received"))


def pagerank_step(weighted: DataFrame, ranks: DataFrame, damping: float, vertices: DataFrame | None) -> DataFrame:
    """One round of ``(1 - d) + d * received``.

    Without ``vertices`` only pages receiving something keep a rank (the
    lossy rule); with ``vertices`` every page gets a rank.
    """
    sent = weighted.join(ranks, weighted["src"] == ranks["id"]).select(
        F.col("dst").alias("id"), (F.col("rank") / F.col("out_degree")).alias("part")
    )
    if vertices is not None:
        # every page takes part with a zero share, so one aggregate gives all ranks
        sent = sent.unionByName(vertices.select("id", F.lit(0.0).alias("part")))
    got = sent.groupBy("id").agg(F.sum("part").alias("received"))
    return got.select("id", (F.lit(1.0 - damping) + F.lit(damping) * F.col("received")).alias("rank"))


def _cut(df: DataFrame) -> DataFrame:
    return cut_lineage(df)


def pagerank(
    links: DataFrame,
    rounds: int,
    damping: float = 0.85,
    keep_all_vertices: bool = False,
    on_round: Callable[[int, tuple, tuple], None] | None = None,
    checkpoint_every: int = 1,
) -> DataFrame:
    """Unnormalised PageRank for a fixed number of rounds.

    The default is the lossy rule: only pages with out-links start (at 1.0)
    and a page receiving nothing in a round loses its rank.  With
    ``keep_all_vertices`` every page starts at 1.0 and keeps at least
    ``1 - damping``.  The link table is dealt by source and persisted once, so
    a round shuffles ranks and contributions only; the rank vector is
    checkpointed every ``checkpoint_every`` rounds so the plan does not grow
    with the number of rounds.  ``on_round(i, lowest, highest)`` gets the
    extremes after round ``i`` as :func:`extremes` gives them, gathered
    while the ranks are written; it isn't called when no page has a rank.
    """
    weighted = persisted_links(links)
    if keep_all_vertices:
        vertices = links.select(F.col("src").alias("id")).union(links.select(F.col("dst").alias("id"))).distinct()
        vertices = vertices.persist()
        ranks = vertices.select("id", F.lit(1.0).alias("rank"))
    else:
        vertices = None
        ranks = links.select(F.col("src").alias("id")).distinct().select("id", F.lit(1.0).alias("rank"))
    for i in range(1, rounds + 1):
        ranks = pagerank_step(weighted, ranks, damping, vertices)
        if on_round is not None:
            seen = Observation()
            ranks = _cut(ranks.observe(seen, *_extreme_keys()))
            if seen.get.get("lo") is not None:
                on_round(i, *_ends(seen.get))
        elif i % checkpoint_every == 0 or i == rounds:
            ranks = _cut(ranks)
    weighted.unpersist()
    if vertices is not None:
        vertices.unpersist()
    return ranks


#: Earlier rounds that the next ranks are mixed from.
MIXED_ROUNDS = 4


def pagerank_fixed_point(links: DataFrame, damping: float = 0.85, rel_tol: float = 1e-8) -> DataFrame:
    """Ranks solving ``r = (1 - d) + d * M r`` for every page.

    Each round applies the update and starts from a mix of the last rounds'
    ranks, weighted such that their changes cancel out best (Anderson
    acceleration); that takes far fewer rounds than repeating the update.  Ranks
    that no page's update changes by more than ``rel_tol * (1 - d)`` are within
    ``rel_tol`` of the solution, relative to each page's rank.  Should mixing not
    get there, the update is repeated as often as is always enough.
    """
    vertices = links.select(F.col("src").alias("id")).union(links.select(F.col("dst").alias("id"))).distinct()
    none = F.array().cast("array<double>")
    state = cut_lineage(vertices.select("id", F.array(F.lit(1.0)).alias("ranks"), none.alias("changes")))
    # All ranks start at 1 and sum to at most one a page: the first error is at most 2 a page.
    enough = math.ceil(math.log(2 * max(1, state.count()) / (rel_tol * (1 - damping))) / -math.log(damping))
    weighted = _dealt(weighted_links(links), "src")
    weights, products = [1.0], np.zeros((0, 0))
    for _ in range(enough):
        # An array stays out of the compiled code, which is then the same in every round.
        mixed = F.aggregate(F.zip_with("ranks", F.lit(weights), lambda r, w: r * w), F.lit(0.0), lambda total, r: total + r)
        start = state.withColumn("rank", mixed)
        got = contributions(weighted, start.select("id", "rank"))
        rank = F.lit(1.0 - damping) + F.lit(damping) * F.coalesce("received", F.lit(0.0))
        after = start.join(got, "id", "left").withColumn("change", rank - F.col("rank"))
        kept = MIXED_ROUNDS - 1 if len(products) else 0
        after = after.select(
            "id",
            F.concat(F.array(rank), F.slice("ranks", 1, kept)).alias("ranks"),
            F.concat(F.array("change"), F.slice("changes", 1, kept)).alias("changes"),
        )
        seen = Observation()
        sums = [F.sum(F.get("changes", F.lit(0)) * F.get("changes", F.lit(i))).alias(f"by_{i}") for i in range(MIXED_ROUNDS)]
        state = cut_lineage(after.observe(seen, F.max(F.abs(F.get("changes", F.lit(0)))).alias("largest"), *sums))
        if (seen.get["largest"] or 0.0) <= rel_tol * (1 - damping):
            weighted.unpersist()
            return state.select("id", F.get("ranks", F.lit(0)).alias("rank"))
        products = _with_newest(products, [seen.get[f"by_{i}"] for i in range(MIXED_ROUNDS)])
        weights = _cancelling(products)
    weighted.unpersist()
    return pagerank(links, enough, damping, keep_all_vertices=True, checkpoint_every=10)


def _with_newest(products: np.ndarray, newest: list[float | None]) -> np.ndarray:
    """The products of the kept rounds' changes with each other, newest round first."""
    size = min(len(products) + 1, MIXED_ROUNDS)
    out = np.empty((size, size))
    out[1:, 1:] = products[: size - 1, : size - 1]
    out[0, :] = out[:, 0] = newest[:size]
    return out


def _cancelling(products: np.ndarray) -> list[float]:
    """Weights with sum 1 for which the weighted sum of the changes is smallest."""
    scale = 1 / np.sqrt(np.diag(products))
    solved = scale * (np.linalg.pinv(products * np.outer(scale, scale), rcond=1e-12, hermitian=True) @ scale)
    return [float(w) for w in solved / solved.sum()]


def extremes(ranks: DataFrame, digits: int = 6) -> tuple[tuple[str, float] | None, tuple[str, float] | None]:
    """Lowest and highest ``(id, rank)``; ranks compared after rounding.

    A tie goes to the smallest id for the lowest page and to the largest id
    for the highest page.  Returns two small driver-side tuples.
    """
    row = ranks.agg(*_extreme_keys(digits)).first()
    return (None, None) if row["lo"] is None else _ends(row)


def _extreme_keys(digits: int = 6) -> list[Column]:
    key = F.struct(F.round("rank", digits).alias("r"), F.col("id").alias("id"), F.col("rank").alias("rank"))
    return [F.min(key).alias("lo"), F.max(key).alias("hi")]


def _ends(found: Row | dict) -> tuple[tuple, tuple]:
    return tuple((found[end]["id"], found[end]["rank"]) for end in ("lo", "hi"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of each node of an undirected graph: (node, component), where a
    component is named by its smallest node. `edges` has two columns of one type.

    Large-star and small-star steps hang every node's neighbours on the smallest
    node in reach until only stars are left, in a number of rounds that grows with
    the logarithm of the longest path. Self-links and null ends are ignored.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))
    )
    links, seen = cut_lineage(links.distinct()), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct()
            )
        seen = state
        both = links.union(links.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").select(F.explode(F.array(F.struct("u", "low"), F.struct(F.col("v").alias("u"), "low"))))
        links = cut_lineage(small.select("col.u", F.col("col.low").alias("v")).where("u != v").distinct())


def hubs_and_authorities(links: DataFrame, rounds: int = 20) -> DataFrame:
    """``(id, hub, authority)`` of every page after ``rounds`` rounds, the largest of each being 1.

    In a round a page's authority becomes the sum of the hub scores of the pages
    that link to it, and its hub score the sum of the authorities it links to.
    ``links(src, dst)`` has each link once.  Scores only count relative to each
    other, so they are scaled every few rounds, long before they can overflow.
    Links are kept dealt by either end, so that a round shuffles only scores.
    """
    links = cut_lineage(links.select("src", "dst"))
    outward, inward = _dealt(links, "src"), _dealt(links, "dst")
    hubs = links.select(F.col("src").alias("id"), F.lit(1.0).alias("hub")).distinct()
    for number in range(1, rounds + 1):
        into = outward.join(hubs, F.col("src") == F.col("id")).groupBy("dst").agg(F.sum("hub").alias("authority"))
        last = number == rounds
        if last:
            into = _scaled(into, "authority")
        hubs = inward.join(into, "dst").groupBy(F.col("src").alias("id")).agg(F.sum("authority").alias("hub"))
        hubs = _scaled(hubs, "hub") if last or number % 4 == 0 else cut_lineage(hubs)
    outward.unpersist()
    inward.unpersist()
    both = hubs.join(into.withColumnRenamed("dst", "id"), "id", "full")
    return both.select("id", F.coalesce("hub", F.lit(0.0)).alias("hub"), F.coalesce("authority", F.lit(0.0)).alias("authority"))


def _dealt(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` kept for a loop that joins them by ``key``: dealt and sorted by it once."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = rows.repartition(partitions, key).sortWithinPartitions(key).persist()
    # Plans know how a kept table is dealt only once it is there.
    kept.count()
    return kept


def _scaled(scores: DataFrame, column: str) -> DataFrame:
    """The scores divided by the largest one."""
    largest = Observation()
    kept = cut_lineage(scores.observe(largest, F.max(column).alias("largest")))
    return kept.withColumn(column, F.col(column) / F.lit(largest.get["largest"] or 1.0))
