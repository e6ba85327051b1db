"""Readers and writers: parsing rules and round trips through text files."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from quarry.functions import parsing as P
from quarry.sources import tables as T
from quarry.sources import text as X


def test_basket_parse_rules(spark):
    rows = [
        (1, "S1", "3 1\t2  3 "),
        (1, "S1", "3 1\t2  3 "),
        (2, "S1", ""),
        (3, "S2", None),
        (4, "S2", "5 x7"),
        (5, "S2", "12.0"),
        (6, "S2", "٣"),
        (7, "S3", "   "),
        (8, "S3", "42"),
    ]
    raw = spark.createDataFrame(
        [(i, s, datetime.datetime(2026, 3, 1), t) for i, s, t in rows],
        "basket_id long, store string, bought_at timestamp, items string",
    )
    valid, bad = T.parse_baskets(raw)
    assert {r.basket_id: r["items"] for r in valid.collect()} == {1: [1, 2, 3], 8: [42]}
    assert {r.basket_id: r.reason for r in bad.collect()} == {
        2: "blank", 3: "null", 4: "bad_token", 5: "bad_token", 6: "bad_token", 7: "blank"
    }


def test_friend_ties(spark):
    raw = spark.createDataFrame(
        [(1, "2, 3,,x, 1,2"), (1, "2, 3,,x, 1,2"), (3, "4,"), (5, None), (6, "")], "member long, friends string"
    )
    assert {(r.a, r.b) for r in T.friend_ties(raw).collect()} == {(1, 2), (1, 3), (3, 4)}


# Log lines below are made up for the test.
GOOD = '10.0.0.1 - - [01/Mar/2026:10:00:00 +0200] "GET /a/error?x=1 HTTP/1.1" 200 512 "-" "Mozilla/5.0 (iPhone)"'
NOT_MODIFIED = '::1 - - [28/Feb/2026:23:30:00 -0500] "GET / HTTP/1.1" 304 - "http://r/" "curl/8"'
TRUNCATED = '10.0.0.2 - - [01/Mar/2026:10:00:00 +0000] "GET /x HTT'


def test_access_log_parse(spark):
    t = datetime.datetime(2026, 3, 1, 9)
    raw = spark.createDataFrame(
        [("w1", t, GOOD), ("w1", t, GOOD), ("w2", t, NOT_MODIFIED), ("w2", t, TRUNCATED), ("w3", t, None), ("w3", t, "")],
        "server string, received_at timestamp, line string",
    )
    valid, bad = T.parse_access_log(raw)
    got = {r.client: r for r in valid.collect()}
    assert set(got) == {"10.0.0.1", "::1"}
    assert got["10.0.0.1"].event_time == datetime.datetime(2026, 3, 1, 8, 0)
    assert got["10.0.0.1"].target == "/a/error?x=1" and got["10.0.0.1"].bytes == 512
    assert got["::1"].bytes is None and got["::1"].referrer == "http://r/"
    assert got["::1"].event_time == datetime.datetime(2026, 3, 1, 4, 30)
    assert sorted(r.reason for r in bad.collect()) == ["empty", "null", "unparsable"]
    day = valid.select(P.utc_day(F.col("event_time")).alias("d")).distinct().collect()
    assert [r.d for r in day] == [datetime.date(2026, 3, 1)]


def test_ratings_current_keeps_latest_valid(spark):
    def t(h):
        return datetime.datetime(2026, 3, 1, h)

    ratings = spark.createDataFrame(
        [(1, 10, 4.0, t(1)), (1, 10, 2.0, t(2)), (1, 10, None, t(3)), (1, 10, 9.0, t(4)), (1, 99, 5.0, t(1)),
         (2, 10, 3.0, t(1)), (2, 10, 3.0, t(1))],
        "user_id long, film_id long, rating double, rated_at timestamp",
    )
    films = spark.createDataFrame([(10, "A (1999)", "Drama")], "film_id long, title string, genres string")
    current, bad = T.current_ratings(ratings, films)
    assert {(r.user_id, r.film_id): r.rating for r in current.collect()} == {(1, 10): 2.0, (2, 10): 3.0}
    assert sorted(r.reason for r in bad.collect()) == ["null_rating", "out_of_range", "unknown_film"]


def test_point_validation_order(spark):
    rows = [
        (1, None, [1.0] * 10), (2, 2.0, [1.0] * 10), (3, 1.0, [1.0] * 9), (4, 0.0, [1.0] * 9 + [float("nan")]),
        (5, 1.0, [1.0] * 10), (5, 1.0, [1.0] * 10),
    ]
    df = spark.createDataFrame(rows, "point_id long, label double, features array<double>")
    got = {r.point_id: r.reason for r in T.validate_points(df).collect()}
    assert got == {1: "null_label", 2: "bad_label", 3: "bad_length", 4: "non_finite", 5: None}


def test_key_value_round_trip(spark, scratch):
    df = spark.createDataFrame([("b", 2), ("a", 1)], "k string, v long")
    X.write_key_values(df, f"{scratch}/kv", "k", "v")
    back = X.read_key_values(spark, f"{scratch}/kv", "bigint")
    assert sorted((r.key, r.value) for r in back.collect()) == [("a", 1), ("b", 2)]
    assert any(n.startswith("_") for n in os.listdir(f"{scratch}/kv"))


def test_lines_with_file_and_adjacency(spark, scratch):
    os.makedirs(f"{scratch}/docs")
    with open(f"{scratch}/docs/file01", "w") as fh:
        fh.write("Hello World\nBye\n")
    got = sorted((r.doc, r.line) for r in X.read_lines_with_file(spark, f"{scratch}/docs").collect())
    assert got == [("file01", "Bye"), ("file01", "Hello World")]
    edges = spark.createDataFrame([(1, 3), (1, 2), (2, 3)], "src long, dst long")
    X.write_adjacency(edges, f"{scratch}/adj")
    back = sorted((r.src, r.dst) for r in X.read_adjacency(spark, f"{scratch}/adj").collect())
    assert back == [(1, 2), (1, 3), (2, 3)]


def test_points_and_pairs_round_trip(spark, scratch):
    pts = spark.createDataFrame([(1.0, [0.5, -2.0]), (0.0, [3.0, 4.25])], "label double, features array<double>")
    X.write_labeled_points(pts, f"{scratch}/pts")
    back = sorted((r.label, tuple(r.features)) for r in X.read_labeled_points(spark, f"{scratch}/pts").collect())
    assert back == [(0.0, (3.0, 4.25)), (1.0, (0.5, -2.0))]
    with open(f"{scratch}/pairs.txt", "w") as fh:
        fh.write("1 2\n\n3\t4 extra\n")
    got = sorted((r.src, r.dst) for r in X.read_pairs(spark, f"{scratch}/pairs.txt").collect())
    assert got == [("1", "2"), ("3", "4")]


def test_rating_text_round_trip(spark, scratch):
    ts = datetime.datetime(2026, 3, 1, 12, 0, 5, 999000)
    df = spark.createDataFrame([(1, 2, 4.5, ts), (3, 4, None, ts)], "user_id long, film_id long, rating double, rated_at timestamp")
    X.write_ratings(df, f"{scratch}/r")
    good, bad = X.read_ratings(spark, f"{scratch}/r")
    got = sorted(tuple(r) for r in good.collect())
    assert got == [(1, 2, 4.5, ts.replace(microsecond=0)), (3, 4, None, ts.replace(microsecond=0))]
    with open(f"{scratch}/r/extra.txt", "w") as fh:
        fh.write("1::2::x::3\n1::2::3\n")
    good, bad = X.read_ratings(spark, f"{scratch}/r")
    assert bad.count() == 2 and good.count() == 2


def test_long_codes_and_line_ends(spark):
    """Made-up rows: codes of 19 digits and more, and lines that end in a line break."""
    items = ["9223372036854775807 0000000000000000000007", "1 2\n", "1 2\r", "99999999999999999999"]
    raw = spark.createDataFrame([(i, "s", None, t) for i, t in enumerate(items)], "basket_id long, store string, bought_at timestamp, items string")
    valid, bad = T.parse_baskets(raw)
    assert {r.basket_id: r["items"] for r in valid.collect()} == {0: [7, 2**63 - 1]}
    assert {r.basket_id: r.reason for r in bad.collect()} == {1: "bad_token", 2: "bad_token", 3: "out_of_range"}
    line = '10.0.0.1 - - [02/Mar/2026:10:00:00 +0000] "GET /a HTTP/1.1" 200 {} "-" "x"'
    lines = [line.format(5), line.format(5) + "\n", line.format("9" * 25)]
    logs = spark.createDataFrame([(str(i), None, t) for i, t in enumerate(lines)], "server string, received_at timestamp, line string")
    valid, bad = T.parse_access_log(logs)
    assert [(r.server, r.bytes) for r in valid.collect()] == [("0", 5)]
    assert {r.server: r.reason for r in bad.collect()} == {"1": "unparsable", "2": "bytes_out_of_range"}


def test_lines_that_text_cannot_hold_are_returned(spark, scratch):
    # Made-up lines with odd characters.
    fine = ["", "  padded\t", "quote\" back\\slash", "\x00\x1c é", "same", "same"]
    rows = [(x,) for x in [*fine, None, "a\rb", "a\n"]]
    unfit = X.write_plain_lines(spark.createDataFrame(rows, "line string"), f"{scratch}/lines")
    assert sorted(r.line for r in X.read_lines(spark, f"{scratch}/lines").collect()) == sorted(fine)
    assert sorted((r.reason, r.line) for r in unfit.collect() if r.line) == [("line_break", "a\n"), ("line_break", "a\rb")]
    assert unfit.count() == 3


def test_basket_lines_keep_order_and_repeats(spark, scratch):
    X.write_plain_lines(spark.createDataFrame([("3 1\t 3 ",), ("",), ("1 x",)], "line string"), f"{scratch}/baskets")
    parsed, rejected = X.read_basket_lines(spark, f"{scratch}/baskets")
    assert [r["items"] for r in parsed.collect()] == [[3, 1, 3]]
    assert [tuple(r) for r in rejected.collect()] == [("1 x", "bad_token")]


def test_text_that_begins_with_a_byte_order_mark_comes_back(spark, scratch):
    rows = spark.createDataFrame([("\ufeffa b",), ("\ufeff\ufeffc",), ("d",)], "line string").repartition(3)
    X.write_lines(rows, f"{scratch}/lines")
    assert sorted(r.line for r in X.read_lines(spark, f"{scratch}/lines").collect()) == ["d", "\ufeffa b", "\ufeff\ufeffc"]
    X.write_pairs(spark.createDataFrame([("\ufeffa", "b")], "x string, y string"), f"{scratch}/pairs")
    assert [tuple(r) for r in X.read_pairs(spark, f"{scratch}/pairs").collect()] == [("\ufeffa", "b")]


def test_named_files_hold_lines_in_order(spark, scratch):
    rows = [
        ("a.txt", 2, "second"), ("a.txt", 1, "\ufefffirst"), ("a.txt", 3, ""), ("a.txt", 3, ""), ("a.txt", 4, " ends in CR\r"),
        ("a.txt", 5, None), ("a.txt", 6, "two\nlines"), ("a.txt", 7, "in\rside"), ("007", 1, "x"),
        ("_hidden", 1, "x"), ("a/b", 1, "x"), (None, 1, "x"), ("notes.gz", 1, "x"),
    ]
    unwritten = X.write_named_files(spark.createDataFrame(rows, "doc string, line_no int, line string"), f"{scratch}/files")
    assert sorted(r.reason for r in unwritten.collect()) == ["file_name"] * 4 + ["line_break"] * 2 + ["null"]
    with open(f"{scratch}/files/a.txt", "rb") as file:
        assert file.read().decode() == "\ufeff\ufefffirst\nsecond\n\n\n ends in CR\r\n"
    back = sorted(tuple(r) for r in X.read_lines_with_file(spark, f"{scratch}/files").collect())
    assert back == [("007", "x"), ("a.txt", ""), ("a.txt", ""), ("a.txt", " ends in CR"), ("a.txt", "second"), ("a.txt", "\ufefffirst")]


def test_named_files_are_written_where_their_lines_are(spark, scratch, monkeypatch):
    monkeypatch.setattr(X, "_name_files", lambda *_: pytest.fail("files are named one by one"))
    rows = spark.range(500).selectExpr("concat('doc-', id % 50) AS doc", "id AS line_no", "concat('line ', id) AS line")
    assert X.write_named_files(rows, f"{scratch}/files").count() == 0
    assert sorted(os.listdir(f"{scratch}/files")) == sorted(f"doc-{i}" for i in range(50))
    with open(f"{scratch}/files/doc-7") as file:
        assert file.read().split("\n") == [*(f"line {i}" for i in range(7, 500, 50)), ""]
    with pytest.raises(FileExistsError):
        X.write_named_files(rows, f"{scratch}/files")


def test_files_are_named_on_file_systems_that_only_spark_opens(spark, scratch, monkeypatch):
    monkeypatch.setattr(X, "_qualified", lambda *_: "unknown://host/files")
    rows = spark.createDataFrame([("a", 2, "y"), ("a", 1, "\ufeffx"), ("b", 1, "z")], "doc string, line_no int, line string")
    X.write_named_files(rows, f"{scratch}/files")
    back = sorted(tuple(r) for r in X.read_lines_with_file(spark, f"{scratch}/files").collect())
    assert back == [("a", "y"), ("a", "\ufeffx"), ("b", "z")]


def test_adjacency_lists_keep_order_and_repeats(spark, scratch):
    rows = [(1, "2, 3,,x,2,1"), (2, ""), (3, None), (None, "4"), (4, "5\n6")]
    unwritten = X.write_adjacency_lists(spark.createDataFrame(rows, "member long, friends string"), f"{scratch}/lists")
    assert unwritten.count() == 3
    back = {r.member: r.friends for r in X.read_adjacency_lists(spark, f"{scratch}/lists").collect()}
    assert back == {1: [2, 3, 2, 1], 2: []}
