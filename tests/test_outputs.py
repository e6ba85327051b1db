"""Jobs save what they return: every saved file reads back as the result."""

import pytest
from pyspark.sql import functions as F

from quarry.plans import baskets, corpus, films, friends, learning, links, weblogs
from quarry.sources import text as X


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize(
    "job, saved",
    [
        (baskets.basket_parse, "items"),
        (weblogs.access_log_parse, "parsed"),
        (friends.friend_edges, ""),
        (films.ratings_current, "current"),
    ],
)
def test_saved_tables_equal_results(spark, tables_small, scratch, job, saved):
    result = job(spark, tables_small, f"{scratch}/out")
    assert _rows(spark.read.parquet(f"{scratch}/out/{saved}")) == _rows(result)


@pytest.mark.parametrize(
    "job, saved, line",
    [
        (baskets.frequent_pairs, "", "format_string('(%d %d)\t%d', a, b, count)"),
        (baskets.son_frequent_pairs, "frequent", "format_string('(%d %d)\t%d', a, b, count)"),
        (corpus.word_counts_ranked, "", "format_string('%d\t%s\t%d', position, word, count)"),
        (corpus.bigram_counts, "", "format_string('%s,%s\t%d', w1, w2, count)"),
        (corpus.shared_keyword_words, "", "format_string('(%s, (%d, %d))', word, left_count, right_count)"),
        (corpus.lines_with_all_keywords, "", "line"),
        (friends.friend_triangles, "", "format_string('(%d, %d, %d)', a, b, c)"),
        (links.pagerank_2, "ranks", "format_string('(%s, %s)', id, rank)"),
    ],
)
def test_saved_lines_equal_results(spark, tables_small, scratch, job, saved, line):
    result = job(spark, tables_small, f"{scratch}/out")
    assert _rows(spark.read.text(f"{scratch}/out/{saved}")) == _rows(result.select(F.expr(line).alias("value")))


def test_saved_index_reads_back(spark, tables_small, scratch):
    index = corpus.inverted_index(spark, tables_small, f"{scratch}/out")
    back = X.read_key_values(spark, f"{scratch}/out")
    assert _rows(back) == _rows(index.select(F.col("word").alias("key"), F.array_join("postings", ",").alias("value")))


def test_rejected_points_are_saved(spark, tables_small, scratch):
    checked = learning.training_points_validate(spark, tables_small, f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == checked.where("not valid").count()


def test_fields_with_tabs_breaks_and_backslashes_read_back(spark, scratch):
    odd = ["a\tb", "a\r", "\n", "\\", "\\t", "\\\\n\t\\", "", "plain"]
    rows = spark.createDataFrame([(k, k[::-1]) for k in odd], "key string, value string")
    X.write_key_values(rows, f"{scratch}/out", "key", "value")
    assert _rows(X.read_key_values(spark, f"{scratch}/out")) == _rows(rows)


def test_lines_need_exactly_two_fields(spark, scratch):
    X.write_lines(spark.createDataFrame([("a\tb\tc",)], "line string"), f"{scratch}/out")
    with pytest.raises(Exception, match="malformed"):
        X.read_key_values(spark, f"{scratch}/out").collect()
