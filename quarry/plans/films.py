"""Film-rating jobs over ``ratings``, ``films`` and ``profile_ratings``.

A rating event is valid when its rating is present and within 1..5 and
its film is in the catalog; the current-ratings table keeps each user's
latest valid event per film.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import itemsets as I
from quarry.operators import ml as M
from quarry.sources import tables as T
from quarry.sources import text as X
from quarry.session import cut_lineage, run_folder, save_table

# A film is "liked" at 4 stars or more, and a liked pair needs 12 users.
LIKED_AT = 4.0
MIN_USERS = 12
PROFILE_TOP = 50
USER_TOP = 10
# One rating in so many is held out to measure predictions.
FOLDS = 5


def _current(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return T.current_ratings(T.read_table(spark, tables_dir, "ratings"), T.read_table(spark, tables_dir, "films"))


def ratings_current(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest valid rating per user and film.

    The table is written to ``current/`` and the invalid
    events with their reason to ``quarantine/``.
    """
    current, quarantine = _current(spark, tables_dir)
    folder = out_dir or run_folder(spark, "current-ratings")
    quarantine.write.parquet(f"{folder}/quarantine")
    return save_table(current, f"{folder}/current")


def film_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalog film: current raters and their mean rating, with its title."""
    current, _ = _current(spark, tables_dir)
    stats = current.groupBy("film_id").agg(F.count("*").alias("raters"), F.avg("rating").alias("mean_rating"))
    films = T.read_table(spark, tables_dir, "films")
    return films.join(stats, "film_id", "left").select(
        "film_id", "title", F.coalesce("raters", F.lit(0)).cast("bigint").alias("raters"), "mean_rating"
    )


def liked_film_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film pairs liked (4 stars or more) by at least 12 of the same users."""
    current, _ = _current(spark, tables_dir)
    baskets = (
        current.where(F.col("rating") >= LIKED_AT)
        .groupBy(F.col("user_id").alias("basket_id"))
        .agg(F.array_sort(F.collect_list("film_id")).alias("items"))
    )
    pairs = I.apriori_pairs(baskets, MIN_USERS)
    return pairs.select(F.col("a").alias("film_a"), F.col("b").alias("film_b"), F.col("count").alias("users"))


def rating_reader(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Round trip of every rating row through ``user::film::rating::epoch`` text.

    Lines without four valid fields are written to ``quarantine/``.
    """
    folder = out_dir or run_folder(spark, "rating-text")
    X.write_ratings(T.read_table(spark, tables_dir, "ratings"), f"{folder}/text")
    parsed, quarantine = X.read_ratings(spark, f"{folder}/text")
    quarantine.write.parquet(f"{folder}/quarantine")
    return parsed


def _titled(recs: DataFrame, films: DataFrame) -> DataFrame:
    return recs.join(films.select("film_id", "title"), "film_id").select("user_id", "rank", "film_id", "title", "score")


def profile_recommendations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top-50 unseen films for each profile user from an ALS model.

    The model is trained on the current ratings plus the profile users' own
    ratings.  Each user's list is saved as ``rank: title``
    lines under ``user=<id>/``.
    """
    current, _ = _current(spark, tables_dir)
    films = T.read_table(spark, tables_dir, "films")
    profile = T.read_table(spark, tables_dir, "profile_ratings").join(films.select("film_id"), "film_id", "left_semi")
    train = current.select("user_id", "film_id", "rating").unionByName(profile.select("user_id", "film_id", "rating"))
    recs = M.recommend_unseen(M.fit_als(train), profile, profile, films, PROFILE_TOP)
    result = cut_lineage(_titled(recs, films))
    lines = result.select("user_id", "rank", F.format_string("%d: %s", "rank", "title").alias("line"))
    lines.repartition("user_id").sortWithinPartitions("user_id", "rank").select("user_id", "line").write.partitionBy(
        "user_id"
    ).text(out_dir or run_folder(spark, "profile-lists"))
    return result


def user_top10_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten unseen films for every user with a current rating."""
    current, _ = _current(spark, tables_dir)
    current = cut_lineage(current)
    films = T.read_table(spark, tables_dir, "films")
    return _titled(M.recommend_unseen(M.fit_als(current), current, current, films, USER_TOP), films)


def rating_holdout_predictions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predicted ratings that the model did not learn from: one in five, chosen by user and film id.

    Covers the users of ``ratings`` and the profile users.  The
    root-mean-square errors of the predictions and of the plain training
    mean are written to ``report/``, for all users and for the profile users.
    A new run folder is used without ``out_dir``.
    """
    films, profile = (T.read_table(spark, tables_dir, t) for t in ("films", "profile_ratings"))
    events = T.read_table(spark, tables_dir, "ratings").unionByName(profile)
    current = cut_lineage(T.current_ratings(events, films)[0].select("user_id", "film_id", "rating"))
    held_out = F.pmod("user_id", F.lit(FOLDS)) == F.pmod("film_id", F.lit(FOLDS))
    model = M.fit_als(current.where(~held_out))
    predicted = cut_lineage(M.predict_ratings(model, current.where(held_out)))

    def error(guess: Column) -> Column:
        return F.sqrt(F.avg((F.col("rating") - guess) ** 2))

    measures = [F.count("*").alias("ratings"), error(F.col("score")).alias("rmse"), error(F.lit(model.mean)).alias("mean_rmse")]
    own = predicted.join(profile.select("user_id").distinct(), "user_id", "left_semi")
    report = [rows.agg(*measures).select(F.lit(users).alias("users"), "*") for users, rows in (("all", predicted), ("profile", own))]
    report[0].union(report[1]).coalesce(1).write.json(f"{out_dir or run_folder(spark, 'rating-errors')}/report")
    return predicted


# ------------------------------------------------------------ reference SQL

CURRENT_RATINGS_CTE = """
WITH valid AS (
  SELECT r.* FROM ratings r SEMI JOIN films f ON f.film_id = r.film_id
  WHERE r.rating IS NOT NULL AND r.rating >= 1 AND r.rating <= 5 AND NOT isnan(r.rating)
),
cur AS (SELECT user_id, film_id, arg_max(rating, rated_at) AS rating, max(rated_at) AS rated_at
        FROM valid GROUP BY user_id, film_id)
"""

RATINGS_CURRENT_SQL = CURRENT_RATINGS_CTE + "SELECT user_id, film_id, rating, rated_at FROM cur"

FILM_RATING_SUMMARY_SQL = CURRENT_RATINGS_CTE + """
SELECT f.film_id, f.title, count(c.user_id) AS raters, avg(c.rating) AS mean_rating
FROM films f LEFT JOIN cur c ON c.film_id = f.film_id GROUP BY f.film_id, f.title
"""

LIKED_FILM_PAIRS_SQL = CURRENT_RATINGS_CTE + """,
liked AS (SELECT user_id, film_id FROM cur WHERE rating >= 4)
SELECT x.film_id AS film_a, y.film_id AS film_b, count(*) AS users
FROM liked x JOIN liked y ON x.user_id = y.user_id AND x.film_id < y.film_id
GROUP BY 1, 2 HAVING count(*) >= 12
"""

RATING_READER_SQL = """
SELECT user_id, film_id, rating, to_timestamp(floor(epoch(rated_at))) AS rated_at FROM ratings
"""
