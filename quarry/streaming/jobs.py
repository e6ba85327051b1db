"""Streaming jobs: running counts and the ratings upsert.

Each job reads its table folder as a file stream, keeps its progress in a
checkpoint folder and writes every micro-batch into a new folder
below ``batch_id=<n>``.  A batch replayed after a failure writes the same
totals for the same number, so readers see no difference.  Passing the
same ``state_dir`` again resumes where the last run stopped; a new folder
under the session's checkpoint root is used when none is given.

Each job runs until everything present has been consumed
(``trigger(availableNow=True)``) and returns the resulting table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.tokens import lower_tokens
from quarry.operators import logs as L
from quarry.plans import baskets as _baskets
from quarry.plans import corpus as _corpus
from quarry.plans import films as _films
from quarry.plans import weblogs as _weblogs
from quarry.session import run_folder, table_path
from quarry.sources import tables as T
from quarry.functions import parsing as P


# Input of one micro-batch, however many files hold it.
BATCH_BYTES = 16 << 30


def table_stream(spark: SparkSession, tables_dir: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A file stream over the table ``<tables_dir>/<name>.parquet``.

    The schema is declared from the table itself.  When the table is a
    folder of part files, files added to it later arrive as new batches;
    a single local file is streamed through a name filter on its folder.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def _batch_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{out}/batch_id={batch_id}/attempt=a{uuid.uuid4().hex}")
    return write


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _read_batches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(out)
    except Exception as err:  # no batch has been written yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema + ", batch_id int")
        raise


def _latest_counts(spark: SparkSession, out: str, key: str) -> DataFrame:
    """Current counts from update-mode batches: the last value per key."""
    rows = _read_batches(spark, out, f"{key} string, count bigint")
    return rows.groupBy(key).agg(F.max_by("count", "batch_id").cast("bigint").alias("count"))


def stream_word_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running lower-cased word counts over a stream of corpus lines.

    A stateful ``groupBy().count()`` in update mode emits, per batch, the
    new totals of the words that batch touched; the counts table is the
    latest total of every word.
    """
    state = state_dir or run_folder(spark, "stream-word-counts")
    lines = table_stream(spark, tables_dir, "corpus_lines")
    counts = lines.select(F.explode(lower_tokens(F.col("line"))).alias("word")).groupBy("word").count()
    _run(counts.writeStream.outputMode("update").foreachBatch(_batch_writer(f"{state}/counts")), f"{state}/checkpoint")
    return _latest_counts(spark, f"{state}/counts", "word")


def stream_log_error_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The four error keyword counts over a stream of log rows.

    Only error lines are kept, and a row delivered again (same server,
    received_at and line) is dropped by streaming deduplication however
    late it comes; the state holds the arrival key and a SHA-256 digest of
    the line rather than the line itself.
    """
    state = state_dir or run_folder(spark, "stream-log-errors")
    rows = table_stream(spark, tables_dir, "access_log")
    errors = (
        rows.where(F.col("line").isNotNull() & F.col("line").contains(L.BASE_KEYWORD))
        .withColumn("digest", F.sha2("line", 256))
        .dropDuplicates(["server", "received_at", "digest"])
    )
    totals = errors.agg(
        F.count("*").alias("k0"),
        *[F.count_if(F.col("line").contains(k)).alias(f"k{i + 1}") for i, k in enumerate(L.SUB_KEYWORDS)],
    )
    _run(totals.writeStream.outputMode("complete").foreachBatch(_batch_writer(f"{state}/totals")), f"{state}/checkpoint")
    got = _read_batches(spark, f"{state}/totals", "k0 bigint, k1 bigint, k2 bigint, k3 bigint")
    last = got.agg(*[F.max_by(f"k{i}", "batch_id").alias(f"k{i}") for i in range(4)])
    labels = [L.BASE_KEYWORD, *L.SUB_KEYWORDS]
    pairs = ", ".join(f"'{lab}', coalesce(k{i}, 0)" for i, lab in enumerate(labels))
    return last.select(F.expr(f"stack(4, {pairs}) AS (keyword, count)")).select(
        "keyword", F.col("count").cast("bigint").alias("count")
    )


def stream_item_supports(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per-product basket counts over a stream of till baskets.

    Baskets are deduplicated on ``basket_id`` in the stream's state, so a
    basket delivered again never counts twice.  Invalid baskets go to a
    quarantine written by a second query with the file sink's exactly-once
    log.
    """
    state = state_dir or run_folder(spark, "stream-item-supports")
    raw = table_stream(spark, tables_dir, "baskets").withColumn("reason", P.basket_problem(F.col("items")))
    bad = raw.where(F.col("reason").isNotNull()).select("basket_id", "store", "items", "reason")
    _run(bad.writeStream.format("parquet").option("path", f"{state}/quarantine"), f"{state}/checkpoint-quarantine")
    valid = (
        raw.where(F.col("reason").isNull())
        .select("basket_id", P.basket_item_set(F.col("items")).alias("items"))
        .dropDuplicates(["basket_id"])
    )
    counts = valid.select(F.explode("items").alias("item")).groupBy("item").count()
    _run(counts.writeStream.outputMode("update").foreachBatch(_batch_writer(f"{state}/counts")), f"{state}/checkpoint")
    rows = _read_batches(spark, f"{state}/counts", "item bigint, count bigint")
    return rows.groupBy("item").agg(F.max_by("count", "batch_id").cast("bigint").alias("count"))


def stream_ratings_upsert(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge a stream of rating events into the current-ratings table.

    Every batch validates its events against the film catalog and adds the
    latest one per (user, film) to the table's files.  Reading the table takes
    the latest of all batches, so earlier, repeated or replayed events change
    nothing.
    """
    state = state_dir or run_folder(spark, "stream-ratings")
    films = T.read_table(spark, tables_dir, "films")
    save = _batch_writer(f"{state}/table")

    def merge(batch: DataFrame, batch_id: int) -> None:
        valid = T.classify_ratings(batch, films).where(F.col("reason").isNull())
        save(T.latest_per_key(valid), batch_id)

    events = table_stream(spark, tables_dir, "ratings")
    _run(events.writeStream.foreachBatch(merge), f"{state}/checkpoint")
    schema = "user_id bigint, film_id bigint, rating double, rated_at timestamp"
    return T.latest_per_key(_read_batches(spark, f"{state}/table", schema))


# ------------------------------------------------------------ reference SQL
# Once the whole table has been consumed, each stream equals a batch
# result; these are the DuckDB statements of those batch results.

STREAM_WORD_COUNTS_SQL = _corpus.WORD_COUNT_LOWER_SQL
STREAM_LOG_ERROR_COUNTS_SQL = _weblogs.LOG_ERROR_REPORT_SQL
STREAM_ITEM_SUPPORTS_SQL = _baskets.VALID_BASKET_ITEMS_CTE + "SELECT item, count(*) AS count FROM items GROUP BY item"
STREAM_RATINGS_UPSERT_SQL = _films.RATINGS_CURRENT_SQL
