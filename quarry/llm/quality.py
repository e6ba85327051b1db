"""Judge documents by a table of thresholds on simple text measures.

The table is compiled into one projection of Spark's own functions. Words are runs
of characters other than space and \\t \\n \\v \\f \\r; lines end at \\n.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"

#: Very common words of English, German, French and Spanish, as written inside a sentence.
STOP_WORDS = (
    "the of and to in is that for it as was with on be by this are from at or an not "
    "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch "
    "le la les et de du un une en est que qui dans pour pas sur par au plus avec "
    "el los las y del se por con no su para es al lo como más o una"
).split()


@dataclass(frozen=True)
class Rule:
    """Bounds, both included, on one of the measures of `measures`."""

    measure: str
    least: float | None = None
    most: float | None = None

    def holds(self) -> Column:
        value = F.col(self.measure)
        bounds = [value >= self.least] if self.least is not None else []
        bounds += [value <= self.most] if self.most is not None else []
        return reduce(and_, bounds, F.lit(True))


#: Documents too short to judge, or mostly made of repeated phrases.
BASE_RULES = (Rule("n_words", least=50), Rule("repeat_word_share", most=0.5))

#: What running text keeps to in any of the four languages.
TEXT_RULES = (
    Rule("mean_word_chars", least=2, most=14),
    Rule("symbols_per_word", most=0.25),
    Rule("stop_word_share", least=0.03),
    Rule("dup_line_share", most=0.5),
)


def measures(docs: DataFrame) -> DataFrame:
    """The measures of each row of `docs` (doc_id, text):

    - n_words, word_chars (characters in words), n_stop_words
    - n_symbols: characters among # * $ % & | < >
    - n_lines (lines with a word), n_dup_lines (those equal to an earlier line)
    - n_repeat_words: words in three-word windows that the text has more than once
    - mean_word_chars, symbols_per_word, stop_word_share, dup_line_share,
      repeat_word_share: their ratios, 0 for a text without words

    A null text has no words. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Arrays are only ever passed to functions whole: indexing one inside a lambda
    # could make Spark split the text again for each word.
    split = docs.select("doc_id", text.alias("_text")).select(
        "doc_id",
        "_text",
        F.filter(F.split("_text", WORD_GAP), lambda w: w != "").alias("_words"),
        F.transform(
            F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^ \t-\r]")), lambda line: F.xxhash64(line)
        ).alias("_lines"),
    )
    hashed = split.select("*", F.transform("_words", lambda w: F.xxhash64(w)).alias("_h"))
    keys = F.transform(
        F.slice(
            F.arrays_zip(F.col("_h").alias("a"), _after("_h", 1).alias("b"), _after("_h", 2).alias("c")),
            1,
            F.greatest(F.size("_h") - 2, F.lit(0)),
        ),
        lambda window: F.xxhash64(window),
    )
    # Sorted by key, a repeated window stands beside its equal.
    numbered = F.arrays_zip(F.col("_keys").alias("key"), F.sequence(F.lit(0), F.size("_keys")).alias("at"))
    ranked = (
        hashed.select("*", keys.alias("_keys"))
        .select("*", (F.size(F.array_distinct("_keys")) < F.size("_keys")).alias("_repeats"))
        .select("*", F.when(F.col("_repeats"), F.sort_array(F.slice(numbered, 1, F.size("_keys")))).alias("_ranked"))
    )
    trios = F.arrays_zip(F.col("_ranked").alias("own"), _after("_ranked", 1).alias("next"), _before("_ranked").alias("last"))
    beside = F.filter(
        trios,
        lambda trio: F.coalesce(trio["own"]["key"] == trio["next"]["key"], F.lit(False))
        | F.coalesce(trio["own"]["key"] == trio["last"]["key"], F.lit(False)),
    )
    repeated = ranked.select("*", F.sort_array(F.transform(beside, lambda trio: trio["own"]["at"])).alias("_places"))
    covered = F.zip_with("_places", _after("_places", 1), lambda at, after: F.least(F.lit(3), F.coalesce(after - at, F.lit(3))))
    counted = repeated.select(
        "doc_id",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("_text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.size(F.filter("_words", lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda total, gap: total + gap), F.lit(0)).cast("long").alias("n_repeat_words"),
    )

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    return counted.select(
        "*",
        share("word_chars", "n_words").alias("mean_word_chars"),
        share("n_symbols", "n_words").alias("symbols_per_word"),
        share("n_stop_words", "n_words").alias("stop_word_share"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"),
        share("n_repeat_words", "n_words").alias("repeat_word_share"),
    )


def _after(array: str, skipped: int) -> Column:
    return F.slice(array, 1 + skipped, F.greatest(F.size(array), F.lit(1)))


def _before(array: str) -> Column:
    """The array moved on by one place, its first entry null."""
    entry = F.element_at(array, 1)
    return F.concat(F.array(F.when(F.lit(False), entry)), F.slice(array, 1, F.size(array) - 1))


def judge_quality(
    docs: DataFrame, base: Sequence[Rule] = BASE_RULES, rules: Sequence[Rule] = TEXT_RULES
) -> DataFrame:
    """`measures` of each document, base_failed (it breaks a rule of `base`) and
    kept (it breaks none of either table)."""
    passes = [reduce(and_, (rule.holds() for rule in table), F.lit(True)) for table in (base, rules)]
    return measures(docs).select("*", (~passes[0]).alias("base_failed"), (passes[0] & passes[1]).alias("kept"))


def keep_good(
    docs: DataFrame, base: Sequence[Rule] = BASE_RULES, rules: Sequence[Rule] = TEXT_RULES
) -> DataFrame:
    """The rows of `docs` (with a column text and any others) that break no rule. A null
    text has no words."""
    # The judge hands back what it gets as doc_id: here, the whole row. A plain filter
    # on `kept` would be moved below the projections and measure each text twice.
    judged = judge_quality(docs.select(F.struct(*docs.columns).alias("doc_id"), "text"), base, rules)
    kept = judged.select(F.explode_outer(F.when(F.col("kept"), F.array("doc_id"))).alias("row"))
    return kept.where("row is not null").select("row.*")
