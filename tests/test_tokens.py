"""Tokenizer rules on small hand-made lines."""

import pytest
from pyspark.sql import functions as F

from quarry.functions import tokens as TK


def _tok(spark, text, mode):
    df = spark.createDataFrame([(text,)], "line string")
    return df.select(TK.tokens(F.col("line"), mode).alias("t")).first()["t"]


@pytest.mark.parametrize(
    "mode,text,expected",
    [
        ("space", "a  b ", ["a", "", "b", ""]),
        ("space", "", [""]),
        ("lower", "The the, -- the", ["the", "the,", "the"]),
        ("lower", "  Spark\tSPARK  ", ["spark\tspark"]),
        ("lower", " été -- ", ["été"]),
        ("alnum", "It's a -- café, a cafe", ["Its", "a", "caf", "a", "cafe"]),
        ("alnum", "  \t ", []),
        ("boundary", "Hello, it's a - b", ["Hello", ",", "it", "'", "s", "a", "-", "b"]),
        ("boundary", "a , ; b", ["a", ", ;", "b"]),
        ("boundary", " (x) ", [" (", "x", ") "]),
        ("boundary", "été über", ["été", "über"]),
        ("boundary", "   ", ["   "]),
        ("boundary", "snake_case x2", ["snake_case", "x2"]),
    ],
)
def test_token_rules(spark, mode, text, expected):
    assert _tok(spark, text, mode) == expected


def test_null_line_gives_no_tokens(spark):
    df = spark.createDataFrame([(None,)], "line string")
    for mode in TK.MODES:
        assert df.select(TK.tokens(F.col("line"), mode).alias("t")).first()["t"] == []


def test_unknown_mode(spark):
    with pytest.raises(ValueError):
        TK.tokens(F.col("line"), "nope")


@pytest.mark.parametrize(
    "text,expected",
    [
        ("It's a -- café, a cafe", [("Its", "a"), ("a", "caf"), ("caf", "a"), ("a", "cafe")]),
        ("", []),
        ("one", []),
        ("a -- b", [("a", "b")]),
    ],
)
def test_bigrams_skip_emptied_pieces(spark, text, expected):
    from quarry.operators.text import bigrams

    df = spark.createDataFrame([(text,)], "line string")
    assert [(r.w1, r.w2) for r in bigrams(df).collect()] == expected
