"""Word counts, indexes and ranked reports on small corpora."""

from collections import Counter

from pyspark.sql import functions as F

from quarry.operators import text as TX


def test_inverted_index_keeps_repeats_in_file_order(spark):
    docs = spark.createDataFrame(
        [("file01", "red fox sees red"), ("file02", "blue fox and blue")], "doc string, line string"
    )
    got = {r.word: r.postings for r in TX.inverted_index(docs).collect()}
    assert got == {
        "and": ["file02"],
        "blue": ["file02", "file02"],
        "fox": ["file01", "file02"],
        "red": ["file01", "file01"],
        "sees": ["file01"],
    }
    distinct = {r.word: (r.files, r.n_files) for r in TX.inverted_index(docs, distinct=True).collect()}
    assert distinct["blue"] == (["file02"], 1)
    assert distinct["fox"] == (["file01", "file02"], 2)


def test_postings_length_equals_token_count(spark):
    docs = spark.createDataFrame(
        [("b", "x y, x"), ("a", "x (y)"), ("a", None), ("c", "")], "doc string, line string"
    )
    counts = {r.word: r["count"] for r in TX.word_count(docs, "boundary").collect()}
    index = {r.word: r.postings for r in TX.inverted_index(docs).collect()}
    assert {w: len(p) for w, p in index.items()} == counts
    assert index["x"] == ["a", "b", "b"]


def test_word_count_matches_python(spark):
    lines = ["the cat", "The  the", None, "  x -- y  "]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    expect = Counter()
    for line in lines:
        if line is None:
            continue
        expect.update(w for w in line.strip().lower().split(" ") if any(c.isalnum() for c in w))
    got = {r.word: r["count"] for r in TX.word_count(df, "lower").collect()}
    assert got == dict(expect)


def test_number_rows_is_a_total_order(spark):
    rows = [(f"w{i:03d}", (i * 7) % 13) for i in range(200)]
    df = spark.createDataFrame(rows, "word string, count long").repartition(5)
    got = TX.number_rows(df, [F.desc("count"), F.asc("word")]).orderBy("position").collect()
    expect = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [(r.word, r["count"]) for r in got] == expect
    assert [r.position for r in got] == list(range(1, 201))


def test_top_k_ranks_and_ties(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "word string, count long")
    got = TX.top_k(df, 3, [F.desc("count"), F.asc("word")]).orderBy("rank").collect()
    assert [(r["rank"], r.word) for r in got] == [(1, "c"), (2, "a"), (3, "b")]


def test_shared_words_inner_join(spark):
    left = spark.createDataFrame([("Spark is fast",), ("no keyword",), ("Spark  Spark",)], "line string")
    right = spark.createDataFrame([("use Spark",), ("spark lower",)], "line string")
    got = {r.word: (r.left_count, r.right_count) for r in TX.shared_word_counts(left, right, "Spark").collect()}
    assert got == {"Spark": (3, 1)}


def test_heavy_words_with_more_words_than_counters(spark, monkeypatch):
    from quarry.operators import text as TX

    monkeypatch.setattr(TX, "SKETCHES", 2)
    monkeypatch.setattr(TX, "SKETCH_COUNTERS", 2048)
    # 50 words with 400 occurrences each among 60,000 words that occur once.
    words = spark.range(80_000).selectExpr("if(id % 4 = 0, concat('w', id div 4 % 50), concat('once', id)) AS word")
    found = {r.word: r["count"] for r in TX.heavy_words(words.repartition(6), 0.004).collect()}
    assert set(found) == {f"w{i}" for i in range(50)}
    assert all(400 <= n <= 400 + 80_000 * 0.001 for n in found.values())
