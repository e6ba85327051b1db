"""Web-log operators: keyword counts over raw or parsed log lines.

All four counts of the error report come from one aggregate with
``count_if``, so the log is scanned once instead of once per keyword.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

# The base keyword and the three keywords counted inside the base lines.
BASE_KEYWORD = "error"
SUB_KEYWORDS = ("Mozilla", "compatible", "iPhone")


def keyword_counts(lines: DataFrame, base: str = BASE_KEYWORD, keywords: Sequence[str] = SUB_KEYWORDS,
                   line: str = "line") -> DataFrame:
    """``(keyword, count)``: lines with ``base``, then base lines with each keyword.

    The keyword counts are independent filters of the same base set, not
    a drill-down; matching is case-sensitive substring search.
    """
    base_lines = lines.where(F.col(line).isNotNull() & F.col(line).contains(base))
    aggs = [F.count("*").alias("k0")] + [
        F.count_if(F.col(line).contains(k)).alias(f"k{i + 1}") for i, k in enumerate(keywords)
    ]
    wide = base_lines.agg(*aggs)
    labels = [base, *keywords]
    pairs = ", ".join(f"'{lab}', k{i}" for i, lab in enumerate(labels))
    return wide.select(F.expr(f"stack({len(labels)}, {pairs}) AS (keyword, count)")).select(
        "keyword", F.col("count").cast("bigint").alias("count")
    )


def sessions(events: DataFrame, silence: int = 30 * 60) -> DataFrame:
    """Visits of each client, cut where more than ``silence`` seconds pass between requests.

    ``events`` has ``(client, event_time, has_error)``.  Requests in one time
    slot of that length always belong to one visit, so they are summed by
    slot first.  A client then has at most one row for each slot, however
    many requests it sent, and only slots are put in order.
    """
    slot = F.floor(F.unix_micros("event_time") / F.lit(silence * 1_000_000))
    slots = events.groupBy("client", slot.alias("slot")).agg(
        F.min("event_time").alias("started_at"), F.max("event_time").alias("ended_at"),
        F.count("*").alias("requests"), F.count_if("has_error").alias("error_requests"),
    )
    in_order = Window.partitionBy("client").orderBy("slot")
    gap = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    opens = F.when(gap <= silence * 1_000_000, F.lit(0)).otherwise(F.lit(1))
    numbered = slots.withColumn("opens", opens).withColumn("session", F.sum("opens").over(in_order))
    return numbered.groupBy("client", "session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("requests").alias("requests"), F.sum("error_requests").alias("error_requests"),
    )


def transitions(events: DataFrame, order: Sequence[str], silence: int = 30 * 60) -> DataFrame:
    """How often each path follows another within a visit: ``(from_path, to_path, steps, share)``.

    ``events`` has ``(client, event_time, path)`` and the columns of ``order``,
    which put requests of the same time in order.  Visits are cut as in
    :func:`sessions`.  Requests are put in order within time slots; from slot to
    slot only the last and the first one meet, so no task sorts all requests of
    a busy client.
    """
    slot = F.floor(F.unix_micros("event_time") / F.lit(silence * 1_000_000))
    slotted = cut_lineage(events.select("client", slot.alias("slot"), F.struct("event_time", *order, "path").alias("request")))
    in_slot = Window.partitionBy("client", "slot").orderBy("request")
    within = slotted.select(F.lag("request").over(in_slot).alias("before"), F.col("request").alias("after"))
    ends = slotted.groupBy("client", "slot").agg(F.min("request").alias("first"), F.max("request").alias("last"))
    by_slot = Window.partitionBy("client").orderBy("slot")
    between = ends.select(F.lag("last").over(by_slot).alias("before"), F.col("first").alias("after"))
    gap = F.unix_micros("after.event_time") - F.unix_micros("before.event_time")
    steps = within.where(F.col("before").isNotNull()).union(between.where(gap <= silence * 1_000_000))
    counts = steps.groupBy(F.col("before.path").alias("from_path"), F.col("after.path").alias("to_path")).agg(F.count("*").alias("steps"))
    share = F.col("steps") / F.sum("steps").over(Window.partitionBy("from_path"))
    return counts.select("from_path", "to_path", "steps", share.alias("share"))
