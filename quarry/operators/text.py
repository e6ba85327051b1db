"""Text operators: token tables, word and bigram counts, inverted indexes.

Tokens come from :mod:`quarry.functions.tokens`; every count is a
``groupBy().count()``, so partial counts are combined on the map side and
a very common word never travels through the shuffle as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import tokens as TK
from quarry.session import cut_lineage


def token_table(lines: DataFrame, mode: str, keep: Sequence[str] = (), line: str = "line") -> DataFrame:
    """``(*keep, pos, word)``: one row per token, ``pos`` 0-based in its line."""
    return lines.select(*keep, F.posexplode(TK.tokens(F.col(line), mode)).alias("pos", "word"))


def words(lines: DataFrame, mode: str, keep: Sequence[str] = (), line: str = "line") -> DataFrame:
    """``(*keep, word)``: one row per token."""
    return lines.select(*keep, F.explode(TK.tokens(F.col(line), mode)).alias("word"))


def word_count(lines: DataFrame, mode: str, line: str = "line") -> DataFrame:
    """``(word, count)`` under one tokenizer mode."""
    return words(lines, mode, line=line).groupBy("word").count()


def bigrams(lines: DataFrame, keep: Sequence[str] = (), line: str = "line") -> DataFrame:
    """``(*keep, w1, w2)``: consecutive alnum-cleaned words within a line."""
    toks = TK.alnum_tokens(F.col(line))
    return lines.select(*keep, F.inline(TK.adjacent_pairs(toks)))


def bigram_count(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(w1, w2, count)`` over all lines."""
    return bigrams(lines, line=line).groupBy("w1", "w2").count()


def word_doc_counts(lines: DataFrame, mode: str = "boundary", doc: str = "doc", line: str = "line") -> DataFrame:
    """``(word, doc, count)``: occurrences of each word in each document."""
    return words(lines, mode, keep=(doc,), line=line).groupBy("word", doc).count()


def inverted_index(lines: DataFrame, distinct: bool = False, doc: str = "doc", line: str = "line") -> DataFrame:
    """Word-to-documents index under the boundary rule.

    Occurrences are first counted per ``(word, doc)`` so the shuffle carries
    one row per distinct pair; the posting list is then rebuilt in document
    order.  By default a document appears once per occurrence
    (``(word, postings)``); with ``distinct`` once per word
    (``(word, files, n_files)``).  For words too common to hold in one row
    use :func:`word_doc_counts`.
    """
    wd = word_doc_counts(lines, "boundary", doc=doc, line=line)
    grouped = wd.groupBy("word").agg(F.sort_array(F.collect_list(F.struct(F.col(doc).alias("d"), F.col("count").alias("n")))).alias("p"))
    if distinct:
        files = F.transform("p", lambda x: x["d"])
        return grouped.select("word", files.alias("files"), F.size(files).cast("bigint").alias("n_files"))
    postings = F.flatten(F.transform("p", lambda x: F.array_repeat(x["d"], x["n"].cast("int"))))
    return grouped.select("word", postings.alias("postings"))


def filter_contains(lines: DataFrame, needles: Sequence[str], line: str = "line") -> DataFrame:
    """Non-null lines containing every needle, case-sensitive substrings."""
    cond: Column = F.col(line).isNotNull()
    for n in needles:
        cond = cond & F.col(line).contains(n)
    return lines.where(cond)


def shared_word_counts(left: DataFrame, right: DataFrame, needle: str, mode: str = "space", line: str = "line") -> DataFrame:
    """``(word, left_count, right_count)`` for words on both sides.

    Each side keeps the lines containing ``needle``, counts its words and
    the two counts are inner-joined on the word.
    """
    lc = word_count(filter_contains(left, [needle], line), mode, line).withColumnRenamed("count", "left_count")
    rc = word_count(filter_contains(right, [needle], line), mode, line).withColumnRenamed("count", "right_count")
    return lc.join(rc, "word").select("word", "left_count", "right_count")


def key_terms(lines: DataFrame, k: int = 10, doc: str = "doc", line: str = "line") -> DataFrame:
    """The ``k`` words that set each document apart: ``(doc, rank, word, count, score)``.

    A word is a lower-cased boundary token with a letter or digit.  Its score
    is its count in the document times ``ln(documents / documents with it)``;
    ties (to 6 decimals) go to the smaller word.  Counts by document are
    made first, so a common word weighs one row per document; runtime skew
    handling splits it when the document frequencies are joined.
    """
    total = lines.select(doc).distinct().count()
    words = F.filter(TK.tokens(F.col(line), "boundary"), lambda w: w.rlike(r"[\p{L}\p{Nd}]"))
    counts = cut_lineage(
        lines.select(doc, F.explode(F.transform(words, F.lower)).alias("word")).groupBy(doc, "word").agg(F.count("*").alias("count"))
    )
    spread = counts.groupBy("word").agg(F.count("*").alias("docs"))
    scored = counts.join(spread, "word").withColumn("score", F.col("count") * F.log(F.lit(float(total)) / F.col("docs")))
    best = Window.partitionBy(doc).orderBy(F.round("score", 6).desc(), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(doc, "rank", "word", "count", "score")


#: Words are dealt to so many sketches, each of which keeps so many counters.
SKETCHES, SKETCH_COUNTERS = 64, 1 << 15


def heavy_words(words: DataFrame, share: float) -> DataFrame:
    """``(word, count)`` of the words that make up at least ``share`` of ``words(word)``, nearly.

    Counts come from heavy-hitter sketches, which tasks fill with what they
    read and Spark merges, so memory does not grow with the vocabulary.  A
    count may be too high, by a ten-thousandth of its sketch's words at most,
    but never too low.
    """
    most = F.call_function("approx_top_k", "word", F.lit(int(2 / share) + 1), F.lit(SKETCH_COUNTERS))
    sketches = words.groupBy(F.pmod(F.xxhash64("word"), F.lit(SKETCHES)).alias("sketch")).agg(
        most.alias("heavy"), F.count("*").alias("words")
    )
    # The total first: a sum over the rows that explode makes would count words many times.
    totals = sketches.withColumn("total", F.sum("words").over(Window.partitionBy()))
    found = totals.select("total", F.explode("heavy").alias("heavy"))
    return found.where(F.col("heavy.count") >= F.col("total") * F.lit(share)).select(
        F.col("heavy.item").alias("word"), F.col("heavy.count").alias("count")
    )


def sort_by_key(df: DataFrame, keys: Sequence[str], ascending: bool | Sequence[bool] = True) -> DataFrame:
    """Total order on a composite key (a range-partitioned sort)."""
    return df.orderBy(*keys, ascending=ascending)


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans a distributed top-k (each partition keeps
    its best ``k``); the rank is then numbered over those ``k`` rows only.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w).cast("int"))


def number_rows(df: DataFrame, order: Sequence[Column], col: str = "position") -> DataFrame:
    """Number all rows ``1..n`` in a total ``order`` without a one-partition window.

    The rows are range-partitioned and sorted, then checkpointed so that
    partition numbers and in-partition order are fixed.  Each row's number
    is its partition's offset (from one small count per partition) plus its
    index inside the partition, which ``monotonically_increasing_id``
    encodes in its low 33 bits.
    """
    fixed = cut_lineage(df.orderBy(*order))
    tagged = fixed.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    counts = sorted((r[0], r[1]) for r in tagged.groupBy("_pid").count().collect())
    before, running = [], 0
    for pid, n in counts:
        before.append((pid, running))
        running += n
    offsets = df.sparkSession.createDataFrame(before, "_pid int, _offset bigint")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    return numbered.select(*df.columns, (F.col("_offset") + local + 1).cast("bigint").alias(col))
