"""Plain-text sources and sinks.

The formats are the ones batch jobs exchange on a Hadoop-compatible file
system: one record per line, ``key<TAB>value`` result files, adjacency
lines ``v n1,n2,...``, whitespace-separated pairs, ``label f1 f2 ...``
points and ``user::film::rating::epoch`` ratings.  Readers declare their
schema and never infer it; writers write one file per partition unless a
single file is asked for.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import parsing as P

# ------------------------------------------------------------------ lines

# Readers drop this character at the start of a file, where it marks the encoding.
BYTE_ORDER_MARK = "\ufeff"


def _marked(value: Column, first: Column) -> Column:
    """A file's lines, such that a byte-order mark that begins the first one is text."""
    return F.when(first & value.startswith(BYTE_ORDER_MARK), F.concat(F.lit(BYTE_ORDER_MARK), value)).otherwise(value)


def _save_text(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Save the one column of ``lines`` as text, one file per partition or a single one."""
    if single_file:
        lines = lines.coalesce(1)
    # The lower 33 bits of these numbers count the rows of a partition.
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    lines.select(_marked(F.col(lines.columns[0]), first).alias("value")).write.text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row ``(line)`` per line of a file or of every file in a folder."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_lines_with_file(spark: SparkSession, path: str) -> DataFrame:
    """``(doc, line)`` where ``doc`` is the base name of the line's file."""
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("doc"), F.col("value").alias("line")
    )


def write_lines(df: DataFrame, path: str, column: str = "line", single_file: bool = False) -> None:
    """Save one string column unchanged, one text file per partition."""
    _save_text(df.select(F.col(column).cast("string")), path, single_file)


def write_plain_lines(df: DataFrame, path: str, column: str = "line") -> DataFrame:
    """Save a string column as text lines and return the rows that no line can hold.

    Those are nulls and texts with a line break: ``(line, reason)``.  All
    other texts read back unchanged.
    """
    text = F.col(column)
    reason = F.when(text.isNull(), F.lit("null")).when(text.rlike(r"[\r\n]"), F.lit("line_break"))
    tagged = df.select(text.alias("line"), reason.alias("reason"))
    write_lines(tagged.where(F.col("reason").isNull()), path)
    return tagged.where(F.col("reason").isNotNull())


# Names that a file can have as they are, and endings that would make Spark unpack it.
FILE_NAME = r"^[A-Za-z0-9-][A-Za-z0-9_.-]{0,199}\z"
PACKED_NAME = r"(?i)\.(gz|bz2|deflate|lz4|snappy|zst|zstd)\z"
# Lines of a named file that are written at once.
LINES_AT_ONCE = 10_000


def write_named_files(lines: DataFrame, path: str) -> DataFrame:
    """Save ``lines(doc, line_no, line)`` as one text file for each doc, named like it.

    Lines are in ``line_no`` order.  Returns the rows that don't fit: ``(doc,
    line, reason)`` of null lines, lines with a line break inside and docs whose
    names can't be a file's.  A carriage return that ends a line becomes part of
    the line break.
    """
    doc, line = F.coalesce("doc", F.lit("")), F.col("line")
    reason = (
        F.when(~doc.rlike(FILE_NAME) | doc.rlike(PACKED_NAME), F.lit("file_name"))
        .when(line.isNull(), F.lit("null"))
        .when(line.rlike(r"\n|\r(?!\z)"), F.lit("line_break"))
    )
    tagged = lines.select("doc", "line_no", "line", reason.alias("reason"))
    kept = tagged.where(F.col("reason").isNull()).select(doc.alias("name"), "line_no", "line")
    uri = _qualified(lines.sparkSession, path)
    try:
        files, folder = FileSystem.from_uri(uri)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):  # a file system that only Spark can open
        _write_and_name(kept, path)
    else:
        if files.get_file_info(folder).type != FileType.NotFound:
            raise FileExistsError(f"{path} exists already")
        files.create_dir(folder, recursive=True)
        # Each doc's lines come to one task, in order, and the tasks name the files.
        in_order = kept.select("name", "line_no", F.col("line").cast("binary")).repartition("name").sortWithinPartitions("name", "line_no")
        in_order.select("name", "line").mapInArrow(partial(_save_files, uri), "files long").agg(F.sum("files")).collect()
    return tagged.where(F.col("reason").isNotNull()).select("doc", "line", "reason")


def _qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as a URI."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toUri().toString()
    return re.sub(r"^file:/+", "file:///", uri)


def _save_files(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write a file for each name in ``(name, line)`` rows that are in order; yields their number.

    A file gets its name when it is whole, so a task that runs twice leaves no half of one.
    """
    files, folder = FileSystem.from_uri(uri)
    mark, saved = BYTE_ORDER_MARK.encode(), 0
    rows = ((name, line) for batch in batches for name, line in zip(*(column.to_pylist() for column in batch.columns)))
    for name, lines in groupby(rows, itemgetter(0)):
        unfinished = f"{folder}/.{uuid.uuid4().hex}"
        with files.open_output_stream(unfinished) as out:
            first = next(lines)[1]
            out.write((mark if first.startswith(mark) else b"") + first + b"\n")
            while some := list(islice(lines, LINES_AT_ONCE)):
                out.write(b"".join(line + b"\n" for _, line in some))
        files.move(unfinished, f"{folder}/{name}")
        saved += 1
    yield pa.RecordBatch.from_arrays([pa.array([saved], pa.int64())], names=["files"])


def _write_and_name(lines: DataFrame, path: str) -> None:
    """Let Spark write ``lines(name, line_no, line)`` to a folder for each name, then name the files."""
    in_file = Window.partitionBy("name").orderBy("line_no")
    # The window leaves each doc's lines in one task and in order.
    numbered = lines.withColumn("first", F.row_number().over(in_file) == 1)
    out = numbered.select("name", _marked(F.col("line"), F.col("first")).alias("value"))
    out.write.option("maxRecordsPerFile", 0).partitionBy("name").text(f"{path}/_written")
    _name_files(lines.sparkSession, f"{path}/_written", path)


def _name_files(spark: SparkSession, written: str, path: str) -> None:
    """Give the one file in each folder ``name=<name>`` of ``written`` its name, in ``path``."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    found = hadoop.Path(f"{written}/name=*/part-*")
    files = found.getFileSystem(spark._jsc.hadoopConfiguration())
    for status in files.globStatus(found) or []:
        name = status.getPath().getParent().getName().removeprefix("name=")
        if not files.rename(status.getPath(), hadoop.Path(f"{path}/{name}")):
            raise OSError(f"cannot name the file {path}/{name}")


# ------------------------------------------------------------- key/values

# How a tab, a line break or a backslash inside a field is written.
ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r"}


def _escaped(field: Column) -> Column:
    field = F.replace(field.cast("string"), F.lit("\\"), F.lit("\\\\"))
    for char, written in ESCAPES.items():
        field = F.replace(field, F.lit(char), F.lit(written))
    return field


def _unescaped(field: Column) -> Column:
    def plain(piece: Column) -> Column:
        for char, written in ESCAPES.items():
            piece = F.replace(piece, F.lit(written), F.lit(char))
        return piece

    # Between doubled backslashes, each single one starts an escape.
    return F.array_join(F.transform(F.split(field, r"\\\\"), plain), "\\")


def write_key_values(
    df: DataFrame, path: str, key: Column | str, value: Column | str,
    order_by: list | None = None, single_file: bool = False,
) -> None:
    """Save ``key<TAB>value`` lines in key order (a range-partitioned sort).

    Tabs, line breaks and backslashes inside a field are escaped.
    """
    key_c = F.col(key) if isinstance(key, str) else key
    value_c = F.col(value) if isinstance(value, str) else value
    line = F.concat_ws("\t", _escaped(key_c), _escaped(value_c)).alias("value")
    _save_text(df.orderBy(*(order_by or [key_c])).select(line), path, single_file)


def read_key_values(spark: SparkSession, path: str, value_type: str = "string") -> DataFrame:
    """Read ``key<TAB>value`` part files back as ``(key, value)``.

    Files whose names start with ``_`` or ``.`` are skipped by Spark's file
    listing; a line without exactly two fields fails the read, as does a value that does not cast to ``value_type``.
    """
    raw = spark.read.text(path)
    parts = F.split(F.col("value"), "\t")
    checked = raw.select(
        F.when(F.size(parts) == 2, _unescaped(parts.getItem(0)))
        .otherwise(F.raise_error(F.concat(F.lit("malformed key/value line: "), F.col("value"))))
        .alias("key"),
        _unescaped(F.get(parts, F.lit(1))).alias("value"),
    )
    return checked.select("key", F.col("value").cast(value_type).alias("value"))


def write_records(df: DataFrame, path: str, template: str, columns: list[str], single_file: bool = False) -> None:
    """Save rows formatted by a ``format_string`` template, one per line."""
    _save_text(df.select(F.format_string(template, *[F.col(c) for c in columns])), path, single_file)


# -------------------------------------------------------------- structured

def read_basket_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Baskets from lines of product codes: ``(items)`` and the quarantine ``(line, reason)``.

    Codes keep their order and repeats.  Blank lines are skipped; lines with
    anything but codes are quarantined.
    """
    tagged = read_lines(spark, path).withColumn("reason", P.basket_problem(F.col("line")))
    parsed = tagged.where(F.col("reason").isNull()).select(P.basket_codes(F.col("line")).alias("items"))
    return parsed, tagged.where(F.col("reason") != "blank")


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Edges ``(src, dst)`` from adjacency lines ``v n1,n2,...``."""
    return read_adjacency_lists(spark, path).select(F.col("member").alias("src"), F.explode("friends").alias("dst"))


def read_adjacency_lists(spark: SparkSession, path: str) -> DataFrame:
    """``(member, friends)`` of each adjacency line ``v n1,n2,...``.

    Ids keep their order and repeats; tokens that aren't integers are ignored.
    """
    line = F.col("line")
    member = F.substring_index(line, " ", 1)
    friends = F.substr(line, F.length(member) + 2)
    return read_lines(spark, path).select(member.try_cast("bigint").alias("member"), P.friend_ids(friends).alias("friends"))


def write_adjacency_lists(lists: DataFrame, path: str) -> DataFrame:
    """Save ``lists(member, friends)``, friends being text, as lines ``v n1,n2,...``.

    Returns the rows that no line can hold: those with a null or a line break.
    """
    fits = F.coalesce(F.col("member").isNotNull() & ~F.col("friends").rlike(r"[\r\n]"), F.lit(False))
    write_lines(lists.where(fits).select(F.concat_ws(" ", "member", "friends").alias("line")), path)
    return lists.where(~fits).select("member", "friends")


def write_adjacency(edges: DataFrame, path: str) -> None:
    """Save ``src n1,n2,...`` lines, neighbours ascending."""
    grouped = edges.groupBy("src").agg(F.array_join(F.array_sort(F.collect_set("dst")), ",").alias("n"))
    grouped.select(F.concat_ws(" ", F.col("src").cast("string"), "n").alias("value")).write.text(path)


def write_pairs(pairs: DataFrame, path: str) -> DataFrame:
    """Save two string columns as ``first second`` lines; return the rows that don't fit.

    Those have a field that is null, empty or holds ASCII white space.
    """
    a, b = (F.col(c) for c in pairs.columns)
    fits = F.coalesce((a != "") & (b != "") & ~a.rlike(r"\s") & ~b.rlike(r"\s"), F.lit(False))
    write_lines(pairs.where(fits).select(F.concat_ws(" ", a, b).alias("line")), path)
    return pairs.where(~fits)


def read_pairs(spark: SparkSession, path: str, names: tuple[str, str] = ("src", "dst")) -> DataFrame:
    """The first two whitespace-separated fields of every non-blank line."""
    raw = spark.read.text(path).where(F.trim("value") != "")
    f = F.split(F.trim("value"), r"\s+", -1)
    return raw.select(f.getItem(0).alias(names[0]), F.get(f, 1).alias(names[1]))


def read_labeled_points(spark: SparkSession, path: str) -> DataFrame:
    """``(label, features)`` from lines ``label f1 f2 ...``."""
    raw = spark.read.text(path).where(F.trim("value") != "")
    nums = F.transform(F.split(F.trim("value"), r"\s+", -1), lambda t: t.cast("double"))
    return raw.select(nums.getItem(0).alias("label"), F.slice(nums, 2, F.size(nums) - 1).alias("features"))


def write_labeled_points(points: DataFrame, path: str) -> DataFrame:
    """Save points as ``label f1 f2 ...`` lines; return the points with a null in them."""
    fits = F.col("label").isNotNull() & F.coalesce(F.forall("features", lambda x: x.isNotNull()), F.lit(False))
    line = F.concat_ws(" ", F.col("label").cast("string"), F.array_join(F.transform("features", lambda x: x.cast("string")), " "))
    points.where(fits).select(line.alias("value")).write.text(path)
    return points.where(~fits)


# ---------------------------------------------------------------- ratings

RATING_SEPARATOR = "::"
# A rating line: user::film::rating::epoch, rating a decimal number or empty.
RATING_LINE = r"^(-?[0-9]+)::(-?[0-9]+)::(-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)?::(-?[0-9]+)$"


def write_ratings(ratings: DataFrame, path: str) -> None:
    """Save ``user::film::rating::epoch`` lines; a null rating is empty."""
    line = F.concat_ws(
        RATING_SEPARATOR,
        F.col("user_id").cast("string"),
        F.col("film_id").cast("string"),
        F.coalesce(F.col("rating").cast("string"), F.lit("")),
        F.unix_seconds("rated_at").cast("string"),
    )
    _save_text(ratings.select(line), path)


def parse_rating_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed ratings and the quarantine of lines without four valid fields."""
    v = F.col("value")
    ok = v.isNotNull() & v.rlike(RATING_LINE)
    good = lines.where(ok).select(
        F.regexp_extract(v, RATING_LINE, 1).cast("bigint").alias("user_id"),
        F.regexp_extract(v, RATING_LINE, 2).cast("bigint").alias("film_id"),
        F.when(F.regexp_extract(v, RATING_LINE, 3) == "", F.lit(None))
        .otherwise(F.regexp_extract(v, RATING_LINE, 3))
        .cast("double")
        .alias("rating"),
        F.timestamp_seconds(F.regexp_extract(v, RATING_LINE, 4).cast("bigint")).alias("rated_at"),
    )
    bad = lines.where(~ok | v.isNull()).select(v.alias("line"), F.lit("malformed").alias("reason"))
    return good, bad


def read_ratings(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read ``user::film::rating::epoch`` text: ``(ratings, quarantine)``."""
    return parse_rating_lines(spark.read.text(path))
