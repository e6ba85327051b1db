"""Find phrases whose words keep together more than chance has it.

A phrase is counted as a pair: the phrase without its last word, and that word. Both
have a number by how frequent they are, and pairs of numbers are cut into square tiles.
In a busy tile every pair has a counter of its own, all filled in one pass; pairs of
quiet tiles, and of words beyond the numbered ones, are sorted and counted as a list of
coordinates. The frequent pairs are then numbered by frequency in turn, to be the first
halves of longer phrases.

Only the most frequent words and phrases have numbers, and a table of bits of one fixed
size says which phrases are too rare to be part of a longer one. It lets some rare ones
through when there are very many frequent ones; their counts are exact all the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import hash_spans, lower_case, mix, run_hashes, text_blocks, word_spans
from quarry.session import run_folder, save_table

NUMBERED = 4096
TILE = 256
#: A tile is busy with one pair for so many counters.
QUIET = 16
#: Pairs that a task holds before it hands on their counts.
HELD = 3_000_000
#: Size of the table of bits, as a power of two.
CELL_BITS = 27

BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
GAPS = BREAKS | np.isin(np.arange(256), list(b" \t"))


def find_phrases(docs: DataFrame, longest: int = 3, at_least: int = 10, absorbed: int = 50, best: int = 2000) -> DataFrame:
    """The `best` phrases of 2 to `longest` words for each language of `docs` (text,
    lang): lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased (A to Z) and cut at `.,;:!?` and line breaks; phrases lie within
    the pieces. `a` is how often the phrase occurs, `at_least` times or more; `l` and `r`
    count its first and second part where it is cut, `n` all words of the language. The
    score is a * a / (l * r) in millionths, of the cut where that is lowest. A phrase goes
    if a longer one around it has at least `absorbed` percent of its occurrences. Equal
    scores are ranked by `a`, then by the phrase's bytes.

    A null text is empty, a null language `und`. Repeated rows count each time. Other
    columns are ignored.
    """
    texts = docs.select(
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
    )
    words = texts.mapInArrow(_count_words, "lang string, word string, w1 long, found long")
    words = _saved(words.groupBy("lang", "word", "w1").agg(F.sum("found").alias("n")), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    words = words.where(F.col("n") >= at_least)

    counts, word_keys = {1: words.select("w1", "n")}, _most_frequent(words, ["w1"])
    numbered = word_keys
    for length in range(2, longest + 1):
        columns = [f"w{i}" for i in range(1, length + 1)]
        frequent = _cells_of(counts[length - 1])
        found = texts.mapInArrow(
            lambda batches, args=(length, numbered, word_keys, frequent): _count_runs(batches, *args),
            ", ".join(f"{c} long" for c in [*columns, "found"]),
        )
        found = found.groupBy(*columns).agg(F.sum("found").alias("n")).where(F.col("n") >= at_least)
        counts[length] = _saved(found, "phrases")
        numbered = _most_frequent(counts[length], columns)

    phrases = reduce(DataFrame.unionByName, [_judged(length, counts, words, absorbed) for length in range(2, longest + 1)])
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"
    )


def _saved(table: DataFrame, name: str) -> DataFrame:
    return save_table(table, run_folder(table.sparkSession, name))


def _judged(length: int, counts: dict[int, DataFrame], words: DataFrame, absorbed: int) -> DataFrame:
    """lang, phrase, a, l, r, score of the phrases of one length that no longer one absorbs."""
    columns = [f"w{i}" for i in range(1, length + 1)]
    rows = counts[length].withColumnRenamed("n", "a")
    for longer in range(length + 1, max(counts) + 1):
        around = reduce(DataFrame.union, [
            counts[longer].select(*[F.col(f"w{i + at}").alias(c) for i, c in enumerate(columns, 1)], "n")
            for at in range(longer - length + 1)
        ]).groupBy(*columns).agg(F.max("n").alias("around"))
        rows = rows.join(around, columns, "left").where(
            F.coalesce(100 * F.col("around") < absorbed * F.col("a"), F.lit(True))
        ).drop("around")
    for i, column in enumerate(columns, 1):
        known = words.select(F.col("w1").alias(column), F.col("word").alias(f"word{i}"), F.col("n").alias(f"n{i}_{i}"), *(["lang"] if i == 1 else []))
        rows = rows.join(known, column)
    for size in range(2, length):
        for first in {1, length - size + 1}:
            part = [F.col(f"w{i}").alias(f"w{first + i - 1}") for i in range(1, size + 1)]
            known = counts[size].select(*part, F.col("n").alias(f"n{first}_{first + size - 1}"))
            rows = rows.join(known, [f"w{i}" for i in range(first, first + size)])

    def cut(k: int) -> Column:
        left, right, a = F.col(f"n1_{k}"), F.col(f"n{k + 1}_{length}"), F.col("a").cast("decimal(18,0)")
        # Whole numbers of up to 38 digits.
        rows_score = F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left.cast("decimal(18,0)") * right.cast("decimal(18,0)"))
        return F.struct(rows_score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r"))

    lowest = F.array_min(F.array(*[cut(k) for k in range(1, length)]))
    phrase = F.concat_ws(" ", *[f"word{i}" for i in range(1, length + 1)])
    return rows.select("lang", phrase.alias("phrase"), "a", lowest.alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score"
    )


@dataclass
class Numbered:
    """The most frequent phrases of one length. `hashes` is sorted; `ranks` has the
    numbers that go with it; row r of `words` has the words of number r."""

    hashes: np.ndarray
    ranks: np.ndarray
    words: np.ndarray

    def rank(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, NUMBERED if it has none."""
        if not len(self.hashes):
            return np.full(len(hashes), NUMBERED)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.ranks[at], NUMBERED)


def _most_frequent(counts: DataFrame, columns: list[str]) -> Numbered:
    top = counts.orderBy(F.desc("n"), *columns).limit(NUMBERED).select(*columns).collect()
    words = np.array([list(row) for row in top], np.int64).reshape(len(top), len(columns)).view(np.uint64)
    hashes = run_hashes(words.ravel(), len(columns))[:: len(columns)]
    order = np.argsort(hashes)
    return Numbered(hashes[order], order, words)


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _cells_of(counts: DataFrame) -> np.ndarray:
    """A table of bits that has the cells of all phrases of `counts`, as 64-bit numbers."""
    columns = [c for c in counts.columns if c != "n"]

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.column_stack([c.to_numpy() for c in batch.columns]).view(np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(_cells(run_hashes(words.ravel(), len(columns))[:: len(columns)]))], names=["cell"])

    bit = F.expr("shiftleft(1L, cast(cell & 63 as int))")
    table = counts.select(*columns).mapInArrow(cells, "cell long").groupBy(F.shiftright("cell", 6).alias("slot")).agg(F.bit_or(bit).alias("bits"))
    found = table.toArrow()
    bits = np.zeros(1 << (CELL_BITS - 6), np.int64)
    bits[found["slot"].to_numpy()] = found["bits"].to_numpy()
    return bits


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(lower-cased block, its languages, starts and ends of words, their row, their keys,
    the piece they are in). A key is a hash of language and word."""
    for batch in batches:
        langs = batch.column(1).dictionary_encode()
        salts = np.array([xxhash.xxh3_64_intdigest(lang.encode()) for lang in langs.dictionary.to_pylist()], np.uint64)
        salts = salts[langs.indices.to_numpy()]
        for block in text_blocks(batch.column(0)):
            lower = lower_case(block)
            starts, ends, first = word_spans(lower, GAPS)
            row = np.repeat(np.arange(block.rows), np.diff(first))
            keys = mix(hash_spans(lower.data, starts, ends) ^ salts[row + block.first])
            piece = np.cumsum(BREAKS[lower.data])[starts] + row
            yield lower, batch.column(1), starts, ends, row, keys, piece


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, langs, starts, ends, row, keys, _ in _read(batches):
        unique, at, counts = np.unique(keys, return_index=True, return_counts=True)
        data = block.data.tobytes()
        words = [data[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [langs.take(pa.array(row[at] + block.first)), pa.array(words, pa.binary()).cast(pa.string()), pa.array(unique.view(np.int64)), pa.array(counts)],
            names=["lang", "word", "w1", "found"],
        )


@dataclass
class Pairs:
    """Phrases of one length that a task has met: pairs of numbers, and as words with a
    hash where a half has no number."""

    numbers: list = field(default_factory=list)
    hashes: list = field(default_factory=list)
    words: list = field(default_factory=list)
    held: int = 0

    def add(self, first: np.ndarray, last: np.ndarray, hashes: np.ndarray, words: np.ndarray) -> None:
        both = (first < NUMBERED) & (last < NUMBERED)
        a, b = first[both], last[both]
        # Pairs of one tile have numbers in a row.
        tile = a // TILE * (NUMBERED // TILE) + b // TILE
        self.numbers.append((tile * TILE * TILE + a % TILE * TILE + b % TILE).astype(np.int32))
        self.hashes.append(hashes[~both])
        self.words.append(words[~both])
        self.held += len(first)

    def counted(self, firsts: Numbered, lasts: Numbered) -> tuple[np.ndarray, np.ndarray]:
        """(words, counts) of the distinct phrases."""
        numbers = np.concatenate(self.numbers)
        tiles = np.bincount(numbers // TILE**2, minlength=(NUMBERED // TILE) ** 2)
        busy = np.flatnonzero(tiles * QUIET >= TILE**2)
        place = np.full(len(tiles), -1)
        place[busy] = np.arange(len(busy))
        at = place[numbers // TILE**2]
        dense = np.bincount(at[at >= 0] * TILE**2 + numbers[at >= 0] % TILE**2, minlength=len(busy) * TILE**2)
        filled = np.flatnonzero(dense)
        quiet, quiet_counts = np.unique(numbers[at < 0], return_counts=True)
        pair = np.append(busy[filled // TILE**2] * TILE**2 + filled % TILE**2, quiet)
        tile, cell = pair // TILE**2, pair % TILE**2
        a = tile // (NUMBERED // TILE) * TILE + cell // TILE
        b = tile % (NUMBERED // TILE) * TILE + cell % TILE
        _, first, counts = np.unique(np.concatenate(self.hashes), return_index=True, return_counts=True)
        words = np.concatenate([np.column_stack([firsts.words[a], lasts.words[b]]), np.concatenate(self.words)[first]])
        return words, np.concatenate([dense[filled], quiet_counts, counts])


def _count_runs(
    batches: Iterator[pa.RecordBatch], length: int, firsts: Numbered, lasts: Numbered, frequent: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """The phrases of `length` words whose parts are frequent, with their counts."""
    met = Pairs()

    def rows() -> pa.RecordBatch:
        words, counts = met.counted(firsts, lasts)
        columns = [pa.array(np.ascontiguousarray(words[:, i]).view(np.int64)) for i in range(length)]
        return pa.RecordBatch.from_arrays([*columns, pa.array(counts)], names=[*(f"w{i + 1}" for i in range(length)), "found"])

    for _, _, _, _, _, keys, piece in _read(batches):
        parts, singles = run_hashes(keys, length - 1), run_hashes(keys, 1)
        if len(parts) < 2:
            continue
        cells = _cells(parts)
        often = frequent[cells >> 6] >> (cells & 63) & 1 == 1
        at = np.flatnonzero(often[:-1] & often[1:] & (piece[: len(parts) - 1] == piece[length - 1 :]))
        words = np.column_stack([keys[at + i] for i in range(length)])
        met.add(firsts.rank(parts[at]), lasts.rank(singles[at + length - 1]), run_hashes(keys, length)[at], words)
        if met.held >= HELD:
            yield rows()
            met = Pairs()
    if met.held:
        yield rows()
