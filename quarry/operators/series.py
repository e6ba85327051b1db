"""Series operators on indexed tables ``(key..., idx, value)``.

Positions are data, not row order: adding two series is a join on the
index and reversing one maps ``idx`` to ``n - 1 - idx`` with ``n`` from a
grouped count, so neither needs a sort or a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_series(left: DataFrame, right: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(*keys, idx, value)`` with ``value = left + right`` at each index.

    Both inputs are ``(*keys, idx, value)``.  A full outer join keeps every
    index present on either side; the sum is null where a side is missing
    or null.  Values keep their type, so float series add in 32-bit
    arithmetic.
    """
    on = [*keys, "idx"]
    a = left.select(*on, F.col("value").alias("_l"))
    b = right.select(*on, F.col("value").alias("_r"))
    return a.join(b, on, "full_outer").select(*on, (F.col("_l") + F.col("_r")).alias("value"))


def vector_add(samples: DataFrame, left: str, right: str, key: str = "sensor", channel: str = "channel") -> DataFrame:
    """Add two channels of one samples table, per ``key`` and index."""
    a = samples.where(F.col(channel) == left).select(key, "idx", "value")
    b = samples.where(F.col(channel) == right).select(key, "idx", "value")
    return add_series(a, b, [key])


def reverse_series(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every series in reverse: the value at ``idx`` moves to ``n - 1 - idx``.

    ``n`` per series comes from a grouped count (combined map-side), joined
    back on the series key; a very long series is split by AQE's skew-join
    handling rather than sent to one task.
    """
    sizes = samples.groupBy(*keys).agg(F.count("*").alias("_n"))
    return samples.join(sizes, list(keys)).select(
        *keys, (F.col("_n") - 1 - F.col("idx")).alias("idx"), "value"
    )
