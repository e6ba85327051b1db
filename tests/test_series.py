"""Series operators: element-wise addition and reversal."""

import numpy as np

from quarry.operators import series as S


def test_add_series_pads_with_null(spark):
    a = spark.createDataFrame([(0, 1.5), (1, 2.0), (2, None)], "idx long, value float")
    b = spark.createDataFrame([(0, 0.25), (1, 1.0)], "idx long, value float")
    got = {r.idx: r.value for r in S.add_series(a, b).collect()}
    assert got == {0: 1.75, 1: 3.0, 2: None}


def test_float32_sum(spark):
    x, y = np.float32(0.1), np.float32(0.2)
    rows = [("s", "x", 0, float(x)), ("s", "y", 0, float(y))]
    df = spark.createDataFrame(rows, "sensor string, channel string, idx long, value float")
    assert S.vector_add(df, "x", "y").first()["value"] == float(np.float32(x + y))


def test_reverse_twice_is_identity(spark):
    rows = [("s1", "x", i, float(i)) for i in range(7)] + [("s2", "y", i, None if i == 1 else float(-i)) for i in range(3)]
    df = spark.createDataFrame(rows, "sensor string, channel string, idx long, value float")
    once = S.reverse_series(df, ("sensor", "channel"))
    assert {(r.sensor, r.idx): r.value for r in once.collect()}[("s1", 0)] == 6.0
    twice = S.reverse_series(once, ("sensor", "channel"))
    assert sorted(tuple(r) for r in twice.collect()) == sorted(rows, key=lambda r: (r[0], r[1], r[2]))
