"""Streaming jobs: results equal the batch jobs, and restarts neither lose
nor double-count."""

import os

import pytest

from quarry.plans import corpus, films, weblogs
from quarry.streaming import jobs as S


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def split_tables(spark, tables_small, scratch):
    """A tables folder whose tables are folders of part files, first half only."""
    folder = f"{scratch}/tables"
    halves = {}
    spark.read.parquet(f"{tables_small}/films.parquet").write.parquet(f"{folder}/films.parquet")
    for name in ("corpus_lines", "access_log", "ratings", "baskets"):
        df = spark.read.parquet(f"{tables_small}/{name}.parquet")
        first, second = df.randomSplit([0.5, 0.5], seed=1)
        first.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
        halves[name] = second
    return folder, halves


def _add_second_half(halves, folder, name):
    halves[name].coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_word_counts_resume_after_new_files(spark, tables_small, split_tables, scratch):
    folder, halves = split_tables
    state = f"{scratch}/state-words"
    S.stream_word_counts(spark, folder, state)
    _add_second_half(halves, folder, "corpus_lines")
    got = _rows(S.stream_word_counts(spark, folder, state))
    assert got == _rows(corpus.word_count_lower(spark, tables_small))
    assert _rows(S.stream_word_counts(spark, folder, state)) == got


def test_log_counts_count_repeats_once(spark, tables_small, split_tables, scratch):
    folder, halves = split_tables
    state = f"{scratch}/state-logs"
    S.stream_log_error_counts(spark, folder, state)
    _add_second_half(halves, folder, "access_log")
    # the first half arrives again: every row of it is a repeated delivery
    spark.read.parquet(f"{tables_small}/access_log.parquet").coalesce(1).write.mode("append").parquet(
        f"{folder}/access_log.parquet"
    )
    assert _rows(S.stream_log_error_counts(spark, folder, state)) == _rows(weblogs.log_error_report(spark, tables_small))


def test_ratings_upsert_equals_current_table(spark, tables_small, split_tables, scratch):
    folder, halves = split_tables
    state = f"{scratch}/state-ratings"
    S.stream_ratings_upsert(spark, folder, state)
    _add_second_half(halves, folder, "ratings")
    got = _rows(S.stream_ratings_upsert(spark, folder, state))
    assert got == _rows(films.ratings_current(spark, tables_small))
    assert len(os.listdir(f"{state}/table")) >= 2


def test_item_supports_dedupes_baskets(spark, tables_small, split_tables, scratch):
    from quarry.plans import baskets

    folder, halves = split_tables
    state = f"{scratch}/state-items"
    S.stream_item_supports(spark, folder, state)
    _add_second_half(halves, folder, "baskets")
    spark.read.parquet(f"{tables_small}/baskets.parquet").coalesce(1).write.mode("append").parquet(
        f"{folder}/baskets.parquet"
    )
    got = _rows(S.stream_item_supports(spark, folder, state))
    assert got == _rows(baskets.item_supports(spark, tables_small).select("item", "count"))
