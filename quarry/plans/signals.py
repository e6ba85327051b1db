"""Series jobs over ``signal_samples`` (sensor, channel, idx, value).

Each (sensor, channel) is a dense series ``idx = 0..n-1``.  Element-wise
arithmetic is an equi-join on the index instead of positional arrays, so
series of any length stay distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import series as S
from quarry.sources import tables as T


def signal_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``x + y`` per sensor and index in 32-bit floats; null where either is missing."""
    samples = T.read_table(spark, tables_dir, "signal_samples")
    return S.vector_add(samples, "x", "y")


def signal_reverse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor channel in reverse sample order."""
    samples = T.read_table(spark, tables_dir, "signal_samples")
    return S.reverse_series(samples, ("sensor", "channel"))


SIGNAL_SUM_SQL = """
WITH x AS (SELECT sensor, idx, value FROM signal_samples WHERE channel = 'x'),
y AS (SELECT sensor, idx, value FROM signal_samples WHERE channel = 'y')
SELECT coalesce(x.sensor, y.sensor) AS sensor, coalesce(x.idx, y.idx) AS idx, CAST(x.value + y.value AS FLOAT) AS value
FROM x FULL OUTER JOIN y ON x.sensor = y.sensor AND x.idx = y.idx
"""

SIGNAL_REVERSE_SQL = """
WITH n AS (SELECT sensor, channel, count(*) AS n FROM signal_samples GROUP BY 1, 2)
SELECT s.sensor, s.channel, n.n - 1 - s.idx AS idx, s.value FROM signal_samples s JOIN n USING (sensor, channel)
"""
