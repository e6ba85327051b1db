"""Learning operators against closed forms and brute force."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import ml as M


@pytest.fixture(scope="module")
def four_points(spark):
    rows = [(1.0, [1.0, 2.0]), (1.0, [2.0, 0.5]), (0.0, [-1.0, -1.0]), (0.0, [-2.0, 0.5])]
    return spark.createDataFrame(rows, "label double, features array<double>")


@pytest.mark.parametrize(
    "steps,expected",
    [(1, [0.75, 0.375]), (2, [0.950440, 0.475224]), (5, [1.214898, 0.607577]), (100, [1.961693, 0.984052])],
)
def test_gradient_steps(four_points, steps, expected):
    assert M.logistic_gradient_descent(four_points, 2, steps) == pytest.approx(expected, abs=1e-6)


def test_newton_reaches_the_minimiser(spark):
    rnd = random.Random(5)
    rows = []
    for _ in range(300):
        x = [rnd.gauss(0, 1) * s for s in (1, 3, 0.5)]
        y = 1.0 if x[0] - 0.4 * x[1] + rnd.gauss(0, 1) > 0 else 0.0
        rows.append((y, x))
    df = spark.createDataFrame(rows, "label double, features array<double>")
    w = np.array(M.logistic_l2(df, 3, 0.005))
    x = np.array([r[1] for r in rows])
    y = np.array([r[0] for r in rows])
    p = 1 / (1 + np.exp(-(x @ w)))
    grad = (p - y) @ x / len(rows) + 2 * 0.005 * w
    assert np.max(np.abs(grad)) < 1e-10


def test_scores(four_points):
    got = M.score(four_points, [0.75, 0.375]).orderBy("label").collect()
    for r in got:
        z = 0.75 * r.features[0] + 0.375 * r.features[1]
        assert r.probability == pytest.approx(1 / (1 + math.exp(-z)))
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)


def test_lloyd_fixed_point_law(spark):
    rnd = random.Random(11)
    centres = [(0, 0), (10, 10), (-10, 8)]
    rows = [(f"t{i}", [c[0] + rnd.gauss(0, 1), c[1] + rnd.gauss(0, 1)]) for i, c in enumerate(centres * 30)]
    df = spark.createDataFrame(rows, "ticker string, features array<double>")
    start = [list(rows[0][1]), list(rows[1][1]), list(rows[2][1])]
    final = M.lloyd_until_stable(df, start)
    assigned = df.select("ticker", "features", M.nearest(F.col("features"), final).alias("cluster")).collect()
    pts = {r.ticker: (np.array(r.features), r.cluster) for r in assigned}
    means = {c: np.mean([p for p, k in pts.values() if k == c], axis=0) for c in {k for _, k in pts.values()}}
    for p, k in pts.values():
        own = np.sum((p - means[k]) ** 2)
        assert all(own <= np.sum((p - m) ** 2) * (1 + 1e-9) for m in means.values())


def test_centres_do_not_depend_on_how_points_are_dealt(spark):
    rnd = random.Random(3)
    rows = [(i, [rnd.gauss(0, 1) * 10 ** rnd.randint(-3, 5), rnd.random() / 3]) for i in range(3000)]
    df = spark.createDataFrame(rows, "place int, features array<double>")
    start = [rows[i][1] for i in range(7)]
    found = [M.lloyd_until_stable(df.repartition(n).sortWithinPartitions(F.rand(n)), start) for n in (1, 3, 8)]
    assert found[0] == found[1] == found[2]
    x = np.array([r[1] for r in rows])
    nearest = np.argmin(((x[:, None] - np.array(found[0])) ** 2).sum(axis=2), axis=1)
    for c in set(nearest.tolist()):
        exact = [math.fsum(x[nearest == c, j]) / (nearest == c).sum() for j in range(2)]
        assert found[0][c] == pytest.approx(exact, rel=1e-14)


def test_nearest_ties_go_to_lower_index(spark):
    df = spark.createDataFrame([([0.0, 0.0],)], "features array<double>")
    assert df.select(M.nearest(F.col("features"), [[1.0, 0.0], [-1.0, 0.0]]).alias("c")).first()["c"] == 0


def test_cluster_extremes(spark):
    rows = [("a", 0), ("b", 0), ("c", 1), ("d", 2), ("e", 2), ("f", 3)]
    df = spark.createDataFrame(rows, "ticker string, cluster int")
    got = {(r.kind, r.ticker) for r in M.cluster_extremes(df).collect()}
    assert got == {("high", "a"), ("high", "b"), ("low", "c")}


@pytest.fixture(scope="module")
def rated(spark):
    """Users with 60-bit ids who like even or odd films; user 0 rated all eight rated films."""
    big = 2**60
    rows = [(big + u, big + f, 5.0 if (u + f) % 2 else 1.0) for u in range(12) for f in range(8) if u == 0 or (u * 3 + f) % 4]
    return spark.createDataFrame(rows, "user_id bigint, film_id bigint, rating double"), big


def test_recommendations_are_complete(spark, rated):
    ratings, big = rated
    catalog = spark.createDataFrame([(big + f,) for f in range(11)], "film_id bigint")  # the last three are unrated
    model = M.fit_als(ratings, rank=2)
    got = M.recommend_unseen(model, ratings, ratings, catalog, 4).collect()
    seen = {(r.user_id, r.film_id) for r in ratings.collect()}
    assert not seen & {(r.user_id, r.film_id) for r in got}
    for u in range(12):
        own = sorted((r for r in got if r.user_id == big + u), key=lambda r: r["rank"])
        left = 11 - sum(user == big + u for user, _ in seen)
        assert [r["rank"] for r in own] == list(range(1, min(4, left) + 1))
        assert len({r.film_id for r in own}) == len(own)
        scores = [r.score for r in own]
        assert scores == sorted(scores, reverse=True)


@pytest.mark.parametrize("at_once", [50_000, 150])
def test_pruned_search_gives_the_lists_of_full_scoring(spark, monkeypatch, at_once):
    rng = np.random.default_rng(2)
    factors = rng.normal(size=(400, 5)) * rng.zipf(1.7, 400).clip(max=50)[:, None]
    factors[300:320] = factors[299]  # equal films are ranked by id
    people = rng.normal(size=(60, 5))
    monkeypatch.setattr(M, "FILMS_AT_ONCE", at_once)
    tables = [
        spark.createDataFrame([(i, v) for i, v in enumerate(rows.tolist())], f"{key} bigint, factors array<double>")
        for key, rows in (("user_id", people), ("film_id", factors))
    ]
    seen = [(u, int(f)) for u in range(59) for f in rng.choice(400, u * 6, replace=False)]
    model = M.RatingModel(3.0, *tables, [0.0] * 5, [0.0] * 5)
    found = M.recommend_unseen(model, tables[0], spark.createDataFrame(seen, "user_id bigint, film_id bigint"), tables[1], 50)
    scores = sum(people[:, None, j] * factors[None, :, j] for j in range(5))
    expected = []
    for u in range(60):
        own = sorted((-scores[u, f], f) for f in set(range(400)) - {f for user, f in seen if user == u})
        expected += [(u, r, f, 3.0 - s) for r, (s, f) in enumerate(own[:50], 1)]
    assert sorted(map(tuple, found.collect())) == expected


def test_pruned_search_leaves_most_films_unscored():
    rng = np.random.default_rng(4)
    factors = rng.normal(size=(20_000, 5)) * rng.zipf(1.7, 20_000).clip(max=1000)[:, None]
    factors = factors[np.argsort(-(factors**2).sum(axis=1))]
    people = [rng.normal(size=(100, 5)).tolist(), [[]] * 100, [[]] * 100, [[]] * 100]
    _, is_open, scored = M.best_films(people, np.arange(20_000), factors, 10)
    assert scored < 100 * 20_000 / 20 and not any(is_open)


def test_predictions_cover_unknown_users_and_films(spark, rated):
    ratings, big = rated
    model = M.fit_als(ratings, rank=2)
    asked = [(big, big + 1), (big, big), (7, big), (big, 7), (7, 7)]
    got = {(r.user_id, r.film_id): r.score for r in M.predict_ratings(model, spark.createDataFrame(asked, "user_id bigint, film_id bigint")).collect()}
    assert set(got) == set(asked) and all(math.isfinite(s) for s in got.values())
    assert got[big, big + 1] > got[big, big]
    nothing = M.fit_als(ratings.limit(0))
    assert [r.score for r in M.predict_ratings(nothing, ratings.limit(1)).collect()] == [0.0]
