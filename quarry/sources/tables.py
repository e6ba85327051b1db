"""Readers that turn the raw input tables into clean, typed DataFrames.

Each reader returns the clean rows and, where rows can be rejected, a
quarantine DataFrame with a reason column, so a job can keep both.
Deduplication of repeated deliveries happens here, once, with a single
shuffle on the row key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import parsing as P
from quarry.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


# ---------------------------------------------------------------- baskets

def parse_baskets(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw till baskets into valid item sets and a quarantine.

    Valid rows: ``basket_id, store, bought_at, items array<bigint>`` with
    items ascending and distinct, one row per basket_id.  Rows sharing a
    basket_id are whole copies, so repeats are removed with ``distinct()``
    on the raw row before parsing: a hash aggregate whose partial step
    already drops copies inside each input partition.  Quarantine:
    ``basket_id, store, items, reason`` with reason null, blank or
    bad_token.
    """
    rows = raw.select("basket_id", "store", "bought_at", "items").distinct()
    tagged = rows.withColumn("reason", P.basket_problem(F.col("items")))
    valid = tagged.where(F.col("reason").isNull()).select(
        "basket_id", "store", "bought_at", P.basket_item_set(F.col("items")).alias("items")
    )
    quarantine = tagged.where(F.col("reason").isNotNull()).select("basket_id", "store", "items", "reason")
    return valid, quarantine


def basket_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid baskets of the ``baskets`` table as distinct item sets."""
    return parse_baskets(read_table(spark, tables_dir, "baskets"))[0]


def basket_items(baskets: DataFrame) -> DataFrame:
    """Long form ``(basket_id, item)`` of item-set baskets."""
    return baskets.select("basket_id", F.explode("items").alias("item"))


# ------------------------------------------------------------ access logs

def parse_access_log(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse combined-format lines into typed fields.

    Rows repeated whole are kept once.  Valid rows get ``client,
    event_time, method, target, protocol, status, bytes, referrer, agent``
    next to ``server`` and ``received_at``; null, empty and unparsable
    lines go to the quarantine with their reason.
    """
    line = F.col("line")
    distinct_rows = raw.select("server", "received_at", "line").distinct()
    event_time = P.log_event_time(line)
    tagged = distinct_rows.withColumn(
        "reason",
        F.when(line.isNull(), F.lit("null"))
        .when(line == "", F.lit("empty"))
        .when(~line.rlike(P.COMBINED_LOG), F.lit("unparsable"))
        .when(event_time.isNull(), F.lit("bad_time"))
        .when(~P.log_bytes_fit(line), F.lit("bytes_out_of_range")),
    )
    valid = tagged.where(F.col("reason").isNull()).select(
        "server",
        "received_at",
        P.log_field(line, "client").alias("client"),
        event_time.alias("event_time"),
        P.log_field(line, "method").alias("method"),
        P.log_field(line, "target").alias("target"),
        P.log_field(line, "protocol").alias("protocol"),
        P.log_field(line, "status").try_cast("int").alias("status"),
        P.log_bytes(line).alias("bytes"),
        F.when(P.log_field(line, "referrer") == "-", F.lit(None))
        .otherwise(P.log_field(line, "referrer"))
        .alias("referrer"),
        P.log_field(line, "agent").alias("agent"),
        "line",
    )
    quarantine = tagged.where(F.col("reason").isNotNull()).select(
        "server", "received_at", "line", "reason"
    )
    return valid, quarantine


def _log_columns(line: Column) -> dict[str, Column]:
    """Columns derivable from one raw log line, by name."""
    event_time = P.log_event_time(line)
    status = P.log_field(line, "status").try_cast("int")
    target = P.log_field(line, "target")
    cols = {
        "client": P.log_field(line, "client"),
        "event_time": event_time,
        "day": P.utc_day(event_time),
        "method": P.log_field(line, "method"),
        "target": target,
        "path": F.substring_index(target, "?", 1),
        "protocol": P.log_field(line, "protocol"),
        "status": status,
        "bytes": P.log_bytes(line),
        "referrer": F.when(P.log_field(line, "referrer") == "-", F.lit(None)).otherwise(P.log_field(line, "referrer")),
        "agent": P.log_field(line, "agent"),
    }
    for word in ("error", "Mozilla", "compatible", "iPhone"):
        cols[f"has_{word.lower()}"] = line.contains(word)
    return cols


def log_records(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct valid log rows reduced to the named derived columns.

    A row delivered twice is identified by ``(server, received_at,
    sha256(line))``; the derived columns are computed before the shuffle
    and ride along as extra grouping keys (they are functions of the line,
    so they never split a group).  The shuffle therefore carries a 32-byte
    digest and the few fields a job needs instead of the whole line.
    """
    line = F.col("line")
    derived = _log_columns(line)
    valid = raw.where(
        line.isNotNull() & line.rlike(P.COMBINED_LOG) & P.log_event_time(line).isNotNull() & P.log_bytes_fit(line)
    )
    keyed = valid.select(
        "server", "received_at", F.unhex(F.sha2(line, 256)).alias("digest"),
        *[derived[c].alias(c) for c in columns],
    )
    return keyed.distinct().select(*columns)


# ----------------------------------------------------------- friend lists

def friend_ties(friend_lists: DataFrame) -> DataFrame:
    """Undirected ties ``(a, b)`` with ``a < b``, each once.

    A tie exists when either member lists the other; self references,
    repeated ids, repeated rows and null lists add nothing.
    """
    return list_ties(friend_lists.select("member", P.friend_ids(F.col("friends")).alias("friends")))


def list_ties(lists: DataFrame) -> DataFrame:
    """The ties of ``lists(member, friends)`` whose friends are ids already."""
    pairs = lists.select(F.col("member").alias("u"), F.explode("friends").alias("v")).where(F.col("u") != F.col("v"))
    return pairs.select(
        F.least("u", "v").alias("a"), F.greatest("u", "v").alias("b")
    ).distinct()


# ----------------------------------------------------------------- links

def page_links(raw: DataFrame) -> DataFrame:
    """Distinct directed links ``(src, dst)``; null ends dropped, self-links kept."""
    return raw.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst").distinct()


# ------------------------------------------------------- training points

def point_problem(label: Column, features: Column, n_features: int) -> Column:
    """First failing check of a labelled point, or null when it is valid."""
    return (
        F.when(label.isNull(), F.lit("null_label"))
        .when(~label.isin(0.0, 1.0), F.lit("bad_label"))
        .when(features.isNull() | (F.size(features) != n_features), F.lit("bad_length"))
        .when(
            F.exists(
                features,
                lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))),
            ),
            F.lit("non_finite"),
        )
    )


def validate_points(raw: DataFrame, n_features: int = 10) -> DataFrame:
    """``point_id, label, features, valid, reason`` for each distinct point.

    Rows sharing a point_id are whole copies, so ``distinct()`` removes
    repeats.
    """
    reason = point_problem(F.col("label"), F.col("features"), n_features)
    return (
        raw.select("point_id", "label", "features").distinct()
        .withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
    )


def valid_points(spark: SparkSession, tables_dir: str, n_features: int = 10) -> DataFrame:
    """Valid training points ``(point_id, label, features)``, each once."""
    return (
        validate_points(read_table(spark, tables_dir, "training_points"), n_features)
        .where("valid")
        .select("point_id", "label", "features")
    )


# -------------------------------------------------------- ticker features

def valid_tickers(raw: DataFrame, n_features: int = 6) -> DataFrame:
    """Tickers whose features are exactly ``n_features`` finite values, each once."""
    ok = F.col("features").isNotNull() & (F.size("features") == n_features) & F.forall(
        "features", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    )
    return raw.where(ok).select("ticker", "features").distinct()


# ---------------------------------------------------------------- ratings

def rating_problem(rating: Column, film_known: Column) -> Column:
    """Why a rating event is rejected, or null when it is valid."""
    return (
        F.when(rating.isNull(), F.lit("null_rating"))
        .when((rating < 1) | (rating > 5) | F.isnan(rating), F.lit("out_of_range"))
        .when(~film_known, F.lit("unknown_film"))
    )


def classify_ratings(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Rating events with a ``reason`` column (null for valid events).

    The film check is a left join against the catalog's ids; AQE turns it
    into a broadcast join only when the measured catalog is small.
    """
    catalog = films.select(F.col("film_id").alias("_film"), F.lit(True).alias("_known")).distinct()
    joined = ratings.join(catalog, ratings["film_id"] == catalog["_film"], "left")
    return joined.select(
        *[ratings[c] for c in ratings.columns],
        rating_problem(F.col("rating"), F.coalesce(F.col("_known"), F.lit(False))).alias("reason"),
    )


def latest_per_key(events: DataFrame) -> DataFrame:
    """Keep the latest ``rated_at`` per ``(user_id, film_id)``.

    An aggregate with ``max_by`` rather than a window: partial aggregation
    runs before the shuffle, so a user with many events does not make one
    hot sort partition.
    """
    return events.groupBy("user_id", "film_id").agg(
        F.max_by("rating", "rated_at").alias("rating"), F.max("rated_at").alias("rated_at")
    )


def current_ratings(ratings: DataFrame, films: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The current-ratings table and the quarantine of invalid events."""
    classified = classify_ratings(ratings, films)
    valid = classified.where(F.col("reason").isNull()).select(
        "user_id", "film_id", "rating", "rated_at"
    )
    quarantine = classified.where(F.col("reason").isNotNull())
    return latest_per_key(valid), quarantine
