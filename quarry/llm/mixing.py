"""Mix sources of documents to target sizes, repeating documents where a source is
too small.

Documents are summed by membership pattern (the set of sources they belong to). A
minimum-cost flow sends each pattern's words to the sources' targets; every
further copy of a document costs more than the one before, so repetition is
spread and kept low. Documents are then picked in a seeded order until each flow
is met.

Sources that share no documents, not even by way of others, don't affect each other's
flows. Each such cluster is a flow problem of its own, and tasks solve them side by
side, so there can be any number of sources.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.graph import connected_components
from quarry.operators.text import number_rows
from quarry.session import cut_lineage

#: The seeded order is a number of ORDER_BITS bits. Sums along it are made for stretches
#: with equal first STRETCH_BITS bits, and then inside each stretch.
ORDER_BITS, STRETCH_BITS = 40, 12
#: Patterns whose flows one task works out.
PATTERNS_A_TASK = 500
#: A table of one row per source or pattern is sent to all tasks up to this size.
SMALL_BYTES = 32 << 20


def small(table: DataFrame, name: str) -> DataFrame:
    """`table`, marked to be sent to all tasks if it is small; `name` is its column of any length."""
    size = table.agg(F.sum(F.coalesce(F.octet_length(name), F.lit(0)) + 64)).first()[0] or 0
    return F.broadcast(table) if size <= SMALL_BYTES else table


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most_copies: float = 2
) -> DataFrame:
    """`sizes` (source, size) with number and target: `share` times the total size is
    split among the sources by weight. Sources in code-point order, null last, are
    numbered from 1 and take the weights in turn. None gets more than `most_copies` times
    its size; what it can't take goes to the others."""
    numbered = number_rows(sizes.select("source", "size"), [F.asc_nulls_last("source")], "number")
    turn = (F.pmod(F.col("number") - 1, F.lit(len(weights))) + 1).cast("int")
    rows = cut_lineage(numbered.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)))
    most = F.col("size") * F.lit(float(most_copies))
    per_weight, full = 0.0, None
    while True:  # sources fill up, and leave more to the others
        is_full = F.col("weight") * F.lit(per_weight) > most
        total, taken, open_weight, now_full = rows.agg(
            F.sum("size"), F.sum(F.when(is_full, most)), F.sum(F.when(~is_full, F.col("weight"))), F.count_if(is_full)
        ).first()
        if now_full == full or not open_weight:
            break
        per_weight, full = (share * total - (taken or 0.0)) / open_weight, now_full
    target = most if not open_weight else F.least(F.col("weight") * F.lit(per_weight), most)
    return rows.select("source", "size", "number", target.alias("target"))


def route(
    supply: Mapping[tuple, int], targets: Mapping[Hashable, float], most_copies: int
) -> dict[tuple, dict[Hashable, int]]:
    """Words that each pattern gives each of its sources: as near to all targets as
    the supply allows, at the least cost, where copy number r of a word costs r."""
    arcs: list[list] = []  # from, to, room, cost; arc i ^ 1 is the way back
    leaving: dict[object, list[int]] = defaultdict(list)

    def link(a: object, b: object, room: int, cost: int) -> None:
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            leaving[x].append(len(arcs))
            arcs.append([x, y, r, c])

    for pattern, size in supply.items():
        for copy in range(1, most_copies + 1):
            link("start", ("pattern", pattern), size, copy)
        for source in pattern:
            link(("pattern", pattern), ("source", source), size * most_copies, 0)
    for source, target in targets.items():
        link(("source", source), "end", round(target), 0)

    while True:  # send as much as fits along the cheapest way, until none is left
        cost, via, queue = {"start": 0}, {}, ["start"]
        for node in queue:
            for i in leaving[node]:
                _, to, room, step = arcs[i]
                if room > 0 and cost[node] + step < cost.get(to, float("inf")):
                    cost[to], via[to] = cost[node] + step, i
                    queue.append(to)
        if "end" not in via:
            break
        way, node = [], "end"
        while node != "start":
            way.append(via[node])
            node = arcs[via[node]][0]
        amount = min(arcs[i][2] for i in way)
        for i in way:
            arcs[i][2] -= amount
            arcs[i ^ 1][2] += amount

    flows: dict = defaultdict(dict)
    for i in range(0, len(arcs), 2):
        a, b = arcs[i][:2]
        if b != "end" and a != "start" and arcs[i ^ 1][2]:
            flows[a[1]][b[1]] = arcs[i ^ 1][2]
    return flows


def mix(
    docs: DataFrame,
    sources: Column,
    size: Column,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Choose how often the mix takes each document.

    `sources` is the array of sources that a row belongs to, `size` its size; the
    targets are those of `source_targets`, with a row's size counted in each of its
    sources. Adds `taken_for` to the rows of `docs`: one source for each copy taken,
    so its length is the number of copies, 0 to `most_copies`. Sums differ from the
    flows by less than one document for each of them.

    The order depends on doc_id and `seed` alone: reruns agree, and rows with equal
    (or null) ids are taken alike. A row with no source is never taken. All columns
    of `docs` stay; one named taken_for is replaced.
    """
    members = F.array_sort(F.array_distinct(sources))
    order = F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit(seed)), 64 - ORDER_BITS)
    own = [F.to_json(members).alias("pattern"), order.alias("place")]
    sized = cut_lineage(
        docs.select(*own, members.alias("sources"), size.cast("long").alias("size"))
        .groupBy("pattern", "place")
        .agg(F.sum("size").alias("size"), F.first("sources").alias("sources"))
    )
    pieces = cut_lineage(_flows(sized, weights, share, most_copies))
    order_by_piece = (
        _summed_in_order(sized).join(small(pieces, "pattern"), "pattern")
        .where((F.col("low") <= F.col("middle")) & (F.col("middle") < F.col("high")))
        .groupBy("pattern", "piece", "source").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    )
    pick = F.struct("first", "last", "source")
    plan = cut_lineage(order_by_piece.groupBy("pattern").agg(F.sort_array(F.collect_list(pick)).alias("picks")))

    kept = [c for c in docs.columns if c != "taken_for"]
    marked = docs.select(F.struct(*kept).alias("doc"), *own).join(small(plan, "pattern"), "pattern", "left")
    taken = F.filter("picks", lambda pick: F.col("place").between(pick["first"], pick["last"]))
    chosen = F.coalesce(F.transform(taken, lambda pick: pick["source"]), F.array().cast("array<string>"))
    return marked.select("doc.*", chosen.alias("taken_for"))


def _flows(sized: DataFrame, weights: Sequence[float], share: float, most_copies: int) -> DataFrame:
    """(pattern, piece, low, high, source): laid end to end, a pattern's flows run through its
    documents once or more. Each piece of a flow lies between two sums of words, counted
    in halves."""
    supply = sized.where(F.size("sources") > 0).groupBy("pattern").agg(F.sum("size").alias("supply"), F.first("sources").alias("sources"))
    members = cut_lineage(supply.select("pattern", "supply", F.explode("sources").alias("source")))
    targets = source_targets(members.groupBy("source").agg(F.sum("supply").alias("size")), weights, share, most_copies)
    targets = targets.select(F.col("source").alias("name"), "number", "target")
    members = cut_lineage(
        members.join(small(targets, "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
        .withColumn("cluster", F.min("number").over(Window.partitionBy("pattern")))
    )
    shared = members.where("number != cluster").select("number", "cluster")
    if not shared.isEmpty():
        clusters = connected_components(shared).withColumnRenamed("component", "joined")
        members = members.join(clusters, members["number"] == clusters["node"], "left").withColumn(
            "cluster", F.coalesce("joined", "cluster")
        )
    parts = members.count() // PATTERNS_A_TASK + 1

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        pieces: list[tuple[str, int, int, int, str | None]] = []
        for _, cluster in rows.groupby("cluster"):
            names = dict(zip(cluster["number"], cluster["source"], strict=True))
            patterns = {tuple(sorted(of["number"])): name for name, of in cluster.groupby("pattern")}
            wholes = dict(zip(cluster["pattern"], cluster["supply"].astype(int), strict=True))
            flows = route(
                {numbers: wholes[name] for numbers, name in patterns.items()},
                dict(zip(cluster["number"], cluster["target"], strict=True)), most_copies,
            )
            for numbers, by_source in flows.items():
                at, whole = 0, wholes[patterns[numbers]]
                for number, amount in by_source.items():
                    while amount:
                        step = min(amount, whole - at)
                        # Documents without words at the very end belong to the last piece.
                        pieces.append((patterns[numbers], len(pieces), 2 * at, 2 * (at + step) + (at + step == whole), names[number]))
                        at, amount = (at + step) % whole, amount - step
        return pd.DataFrame(pieces, columns=["pattern", "piece", "low", "high", "source"])

    dealt = members.select("pattern", "supply", "source", "number", "target", "cluster").groupBy(F.pmod(F.xxhash64("cluster"), F.lit(parts)))
    return dealt.applyInPandas(solve, "pattern string, piece long, low long, high long, source string")


def _summed_in_order(sized: DataFrame) -> DataFrame:
    """(pattern, place, middle): the words of a pattern's documents up to the middle of
    each place in the seeded order, counted in halves."""
    rows = sized.select("pattern", "place", "size", F.shiftright("place", ORDER_BITS - STRETCH_BITS).alias("stretch"))
    earlier = Window.partitionBy("pattern").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = rows.groupBy("pattern", "stretch").agg(F.sum("size").alias("words")).select(
        "pattern", "stretch", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before")
    )
    inside = Window.partitionBy("pattern", "stretch").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(stretches, ["pattern", "stretch"])
    return summed.select("pattern", "place", (2 * (F.col("before") + F.col("inside")) + F.col("size")).alias("middle"))
