"""Text jobs over the ``corpus_lines`` table (doc, collection, line_no, line).

Four tokenizers are in use (see :mod:`quarry.functions.tokens`); each job
names the one it counts with.  Every job takes ``(spark, tables_dir)``
and returns a DataFrame; jobs that also save text write it to ``out_dir``, or to a new run folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.tokens import lower_tokens
from quarry.operators import text as TX
from quarry.sources import tables as T
from quarry.sources import text as X
from quarry.session import cut_lineage, run_folder

# The keyword of the shared-words job and the collections it compares.
SHARED_KEYWORD = "Spark"
SHARED_LEFT, SHARED_RIGHT = "handbook", "forum"
# Keywords of the drill-down job: a line must contain all of them.
DRILL_KEYWORDS = ("Spark", "data")
# Share of all word occurrences above which a word is a heavy hitter.
HEAVY_SHARE = 0.001


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, "corpus_lines")


def word_count_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts under the single-space split, empty pieces included."""
    return TX.word_count(_lines(spark, tables_dir).where(F.col("line").isNotNull()), "space")


def word_count_lower(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of lower-cased words holding a letter or digit."""
    return TX.word_count(_lines(spark, tables_dir), "lower")


def word_count_lower_by_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-rule word counts per collection."""
    lines = _lines(spark, tables_dir)
    return TX.words(lines, "lower", keep=("collection",)).groupBy("collection", "word").count()


def word_count_alnum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of ASCII-alphanumeric cleaned words."""
    return TX.word_count(_lines(spark, tables_dir), "alnum")


def word_count_boundary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of word-boundary tokens."""
    return TX.word_count(_lines(spark, tables_dir), "boundary")


def top_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent lower-cased word; ties to the smallest word."""
    counts = word_count_lower(spark, tables_dir)
    return counts.orderBy(F.desc("count"), "word").limit(1)


def top_words_20(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent lower-cased words, ranked."""
    ranked = TX.top_k(word_count_lower(spark, tables_dir), 20, [F.desc("count"), F.asc("word")])
    return ranked.select("rank", "word", "count")


def word_counts_ranked(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every lower-cased word with its position in (count desc, word) order."""
    numbered = TX.number_rows(word_count_lower(spark, tables_dir), [F.desc("count"), F.asc("word")])
    result = cut_lineage(numbered.select("position", "word", "count"))
    folder = out_dir or run_folder(spark, "ranked-words")
    X.write_records(result.orderBy("position"), folder, "%d\t%s\t%d", ["position", "word", "count"])
    return result


def bigram_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts of adjacent cleaned words within a line; saves ``w1,w2<TAB>count``."""
    counts = cut_lineage(TX.bigram_count(_lines(spark, tables_dir)))
    folder = out_dir or run_folder(spark, "bigram-counts")
    X.write_key_values(counts, folder, F.concat_ws(",", "w1", "w2"), "count", order_by=["w1", "w2"])
    return counts


def top_bigram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent bigram, read back from the saved count files.

    The counts are written as key/value part files, read back (names
    starting with ``_`` skipped, two fields required) and the top one is
    taken; ties go to the smallest ``w1`` then ``w2``.
    """
    folder = run_folder(spark, "bigram-counts")
    X.write_key_values(TX.bigram_count(_lines(spark, tables_dir)), folder, F.concat_ws(",", "w1", "w2"), "count", order_by=["w1", "w2"])
    back = X.read_key_values(spark, folder, "bigint")
    key = F.split("key", ",", 2)
    parsed = back.select(key[0].alias("w1"), key[1].alias("w2"), F.col("value").alias("count"))
    return parsed.orderBy(F.desc("count"), "w1", "w2").limit(1)


def top_bigrams_20(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent bigrams, ranked."""
    ranked = TX.top_k(TX.bigram_count(_lines(spark, tables_dir)), 20, [F.desc("count"), F.asc("w1"), F.asc("w2")])
    return ranked.select("rank", "w1", "w2", "count")


def inverted_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word to files, one file name per occurrence; saves ``word<TAB>files``.

    The index is built from text files, one for each doc, whose lines are tagged
    with their file's name; rows that no file can hold are indexed as they are.
    """
    files = run_folder(spark, "corpus-files")
    lines = _lines(spark, tables_dir)
    # A carriage return at the end of a line is part of a token, but not of a file's line.
    whole = F.coalesce(~F.endswith("line", F.lit("\r")), F.lit(True))
    unwritten = X.write_named_files(lines.where(whole), files).select("doc", "line")
    tagged = X.read_lines_with_file(spark, files).union(unwritten).union(lines.where(~whole).select("doc", "line"))
    index = cut_lineage(TX.inverted_index(tagged))
    folder = out_dir or run_folder(spark, "word-index")
    X.write_key_values(index, folder, "word", F.array_join("postings", ","), order_by=["word"])
    return index


def file_line_reader(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every doc written as a text file of its name, and read back line by line.

    Files go to ``text/``, rows that no file can hold to ``quarantine/``.
    """
    folder = out_dir or run_folder(spark, "corpus-files")
    X.write_named_files(_lines(spark, tables_dir), f"{folder}/text").write.parquet(f"{folder}/quarantine")
    return X.read_lines_with_file(spark, f"{folder}/text")


def inverted_index_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word to the set of files it occurs in."""
    return TX.inverted_index(_lines(spark, tables_dir), distinct=True)


def word_doc_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form index: occurrences of each boundary token per file."""
    return TX.word_doc_counts(_lines(spark, tables_dir)).select("word", "doc", "count")


def doc_key_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each file, the ten words that set it apart from the rest of the corpus."""
    return TX.key_terms(_lines(spark, tables_dir), 10)


def token_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every boundary token with its file, line number and position."""
    return TX.token_table(_lines(spark, tables_dir), "boundary", keep=("doc", "line_no")).select(
        "doc", "line_no", F.col("pos").cast("int").alias("pos"), "word"
    )


def shared_keyword_words(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Words of Spark lines counted per collection, joined on shared words."""
    lines = _lines(spark, tables_dir)
    left = lines.where(F.col("collection") == SHARED_LEFT)
    right = lines.where(F.col("collection") == SHARED_RIGHT)
    joined = cut_lineage(TX.shared_word_counts(left, right, SHARED_KEYWORD, "space"))
    folder = out_dir or run_folder(spark, "shared-words")
    X.write_records(joined, folder, "(%s, (%d, %d))", ["word", "left_count", "right_count"])
    return joined


def lines_with_all_keywords(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines containing both Spark and data, unchanged."""
    kept = TX.filter_contains(_lines(spark, tables_dir), DRILL_KEYWORDS).select("doc", "line_no", "line")
    kept = cut_lineage(kept)
    X.write_lines(kept, out_dir or run_folder(spark, "keyword-lines"))
    return kept


def approx_distinct_words(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of each collection's vocabulary (lower rule)."""
    lines = _lines(spark, tables_dir)
    toks = lines.select("collection", F.explode_outer(lower_tokens(F.col("line"))).alias("word"))
    return toks.groupBy("collection").agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("distinct_words"))


def approx_heavy_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words above 0.1% of all word occurrences, with their counts.

    Counts come from heavy-hitter sketches of one size, whatever the vocabulary.
    """
    return TX.heavy_words(TX.words(_lines(spark, tables_dir), "lower"), HEAVY_SHARE)


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw ``corpus_lines`` table, used by the tests.
# The boundary rule is restated without look-around: a line is a sequence
# of word runs and non-word runs; a non-word run loses the whitespace on
# each side where it meets a word run.

_WS = r"[\t\n\x{0B}\x{1C}-\x{1F}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

LOWER_WORDS_CTE = r"""
WITH w AS (
  SELECT unnest(string_split(lower(regexp_replace(line, '^WS+|WS+$', '', 'g')), ' ')) AS word
  FROM corpus_lines WHERE line IS NOT NULL
),
words AS (SELECT word FROM w WHERE regexp_matches(word, '[\p{L}\p{N}]')),
counts AS (SELECT word, count(*) AS count FROM words GROUP BY word)
""".replace("WS", _WS)

BOUNDARY_TOKENS_CTE = r"""
WITH runs AS (
  SELECT doc, line_no, regexp_extract_all(line, '[\p{L}\p{Nd}_]+|[^\p{L}\p{Nd}_]+') AS r
  FROM corpus_lines WHERE line IS NOT NULL
),
cut AS (
  SELECT doc, line_no, list_filter(list_transform(r, lambda x, i:
    CASE WHEN regexp_full_match(x, '[\p{L}\p{Nd}_]+') OR len(r) = 1 THEN x
         WHEN i = 1 THEN regexp_replace(x, '[ \t\n\x{0B}\f\r]+$', '')
         WHEN i = len(r) THEN regexp_replace(x, '^[ \t\n\x{0B}\f\r]+', '')
         ELSE regexp_replace(regexp_replace(x, '^[ \t\n\x{0B}\f\r]+', ''), '[ \t\n\x{0B}\f\r]+$', '') END),
    lambda y: y <> '') AS t
  FROM runs
),
toks AS (
  SELECT doc, line_no, unnest(t) AS word, unnest(range(0, len(t))) AS pos FROM cut
)
"""

ALNUM_TOKENS_CTE = r"""
WITH cut AS (
  SELECT list_filter(list_transform(regexp_split_to_array(line, '[ \t\n\r\f]+'),
           lambda x: regexp_replace(x, '[^A-Za-z0-9]', '', 'g')), lambda y: y <> '') AS t
  FROM corpus_lines WHERE line IS NOT NULL
),
pairs AS (
  SELECT unnest(list_transform(range(1, len(t)), lambda i: [t[i], t[i + 1]])) AS p FROM cut
),
bigram_counts AS (SELECT p[1] AS w1, p[2] AS w2, count(*) AS count FROM pairs GROUP BY 1, 2)
"""

WORD_COUNT_SPACE_SQL = """
SELECT word, count(*) AS count FROM (
  SELECT unnest(string_split(line, ' ')) AS word FROM corpus_lines WHERE line IS NOT NULL
) GROUP BY word
"""

WORD_COUNT_LOWER_SQL = LOWER_WORDS_CTE + "SELECT word, count FROM counts"

WORD_COUNT_LOWER_BY_COLLECTION_SQL = r"""
WITH w AS (
  SELECT collection, unnest(string_split(lower(regexp_replace(line, '^WS+|WS+$', '', 'g')), ' ')) AS word
  FROM corpus_lines WHERE line IS NOT NULL
)
SELECT collection, word, count(*) AS count FROM w WHERE regexp_matches(word, '[\p{L}\p{N}]') GROUP BY 1, 2
""".replace("WS", _WS)

WORD_COUNT_ALNUM_SQL = ALNUM_TOKENS_CTE + """
SELECT word, count(*) AS count FROM (SELECT unnest(t) AS word FROM cut) GROUP BY word
"""

WORD_COUNT_BOUNDARY_SQL = BOUNDARY_TOKENS_CTE + "SELECT word, count(*) AS count FROM toks GROUP BY word"

TOP_WORD_SQL = LOWER_WORDS_CTE + "SELECT word, count FROM counts ORDER BY count DESC, word LIMIT 1"

TOP_WORDS_20_SQL = LOWER_WORDS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INT) AS rank, word, count
FROM counts ORDER BY count DESC, word LIMIT 20
"""

WORD_COUNTS_RANKED_SQL = LOWER_WORDS_CTE + """
SELECT row_number() OVER (ORDER BY count DESC, word) AS position, word, count FROM counts
"""

BIGRAM_COUNTS_SQL = ALNUM_TOKENS_CTE + "SELECT w1, w2, count FROM bigram_counts"

TOP_BIGRAM_SQL = ALNUM_TOKENS_CTE + "SELECT w1, w2, count FROM bigram_counts ORDER BY count DESC, w1, w2 LIMIT 1"

TOP_BIGRAMS_20_SQL = ALNUM_TOKENS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, w1, w2) AS INT) AS rank, w1, w2, count
FROM bigram_counts ORDER BY count DESC, w1, w2 LIMIT 20
"""

INVERTED_INDEX_SQL = BOUNDARY_TOKENS_CTE + "SELECT word, list(doc ORDER BY doc) AS postings FROM toks GROUP BY word"

FILE_LINE_READER_SQL = r"""
SELECT doc, regexp_replace(line, '\r$', '') AS line FROM corpus_lines
WHERE regexp_full_match(doc, '[A-Za-z0-9-][A-Za-z0-9_.-]{0,199}')
  AND NOT contains(line, chr(10)) AND NOT contains(left(line, -1), chr(13))
"""

INVERTED_INDEX_DISTINCT_SQL = BOUNDARY_TOKENS_CTE + """
SELECT word, list(DISTINCT doc ORDER BY doc) AS files, count(DISTINCT doc) AS n_files FROM toks GROUP BY word
"""

WORD_DOC_COUNTS_SQL = BOUNDARY_TOKENS_CTE + "SELECT word, doc, count(*) AS count FROM toks GROUP BY word, doc"

DOC_KEY_TERMS_SQL = BOUNDARY_TOKENS_CTE.rstrip() + r""",
per_doc AS (
  SELECT doc, lower(word) AS word, count(*) AS count FROM toks WHERE regexp_matches(word, '[\p{L}\p{Nd}]') GROUP BY 1, 2
),
n AS (SELECT count(DISTINCT doc) AS n FROM corpus_lines),
scored AS (SELECT doc, word, count, count * ln(n / count(*) OVER (PARTITION BY word)) AS score FROM per_doc, n),
ranked AS (SELECT *, row_number() OVER (PARTITION BY doc ORDER BY round(score, 6) DESC, word) AS rank FROM scored)
SELECT doc, CAST(rank AS INT) AS rank, word, count, score FROM ranked WHERE rank <= 10
"""

TOKEN_POSITIONS_SQL = BOUNDARY_TOKENS_CTE + "SELECT doc, line_no, CAST(pos AS INT) AS pos, word FROM toks"

SHARED_KEYWORD_WORDS_SQL = """
WITH l AS (
  SELECT unnest(string_split(line, ' ')) AS word FROM corpus_lines
  WHERE collection = 'handbook' AND contains(line, 'Spark')
), r AS (
  SELECT unnest(string_split(line, ' ')) AS word FROM corpus_lines
  WHERE collection = 'forum' AND contains(line, 'Spark')
), lc AS (SELECT word, count(*) AS left_count FROM l GROUP BY word),
rc AS (SELECT word, count(*) AS right_count FROM r GROUP BY word)
SELECT word, left_count, right_count FROM lc JOIN rc USING (word)
"""

LINES_WITH_ALL_KEYWORDS_SQL = """
SELECT doc, line_no, line FROM corpus_lines
WHERE line IS NOT NULL AND contains(line, 'Spark') AND contains(line, 'data')
"""

APPROX_HEAVY_WORDS_SQL = LOWER_WORDS_CTE + """
SELECT word, count FROM counts WHERE count * 1000 >= (SELECT sum(count) FROM counts)
"""
