"""Score texts with a bigram language model learnt from the corpus itself.

The model is a weighted automaton. Its states are a root and one state for each
word just read. A state has an arc for each word seen after its own, weighted with
the log probability of the smoothed bigram; a failure arc leads back to the root,
which has an arc for every word. Reading a text once from left to right adds up
its log probability.

Neither vocabulary nor bigrams have to fit anywhere whole. Documents are dealt into
blocks; each block asks for the corpus counts of just the words and bigrams it has,
slices of the count table answer, and each block then builds the part of the
automaton that its own documents walk through.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import Block, hash_spans, mix, text_blocks, word_spans
from quarry.session import run_folder

BLOCK_BYTES = 8 << 20
#: The share of a state's probability that its failure arc gets after n readings of
#: its word is OPEN * n ** -CLOSING: how often new words follow, as held-out text has it.
OPEN, CLOSING = 0.9, 0.06

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_END = np.uint64(0x5851F42D4C957F2D)
SCORES = (
    "doc_id long, learnt boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


@dataclass
class Tokens:
    """A block's texts as tokens, each text closed by an end token. Distinct words and
    bigrams are numbered in the order of their keys, which are grouped by slice."""

    rows: np.ndarray  # the row of each token
    word_keys: np.ndarray
    words: np.ndarray
    pair_keys: np.ndarray
    pairs: np.ndarray


def read_tokens(texts: pa.Array, slices: int) -> Tokens:
    hashes, rows = [], []
    for block in text_blocks(texts):
        lower = Block(block.first, _LOWER[block.data], block.offsets)
        starts, ends, first = word_spans(lower)
        hashes.append(np.insert(hash_spans(lower.data, starts, ends), first[1:], _END))
        rows.append(np.repeat(np.arange(block.rows) + block.first, np.diff(first) + 1))
    words, row = np.concatenate(hashes), np.concatenate(rows)
    # A text begins in the state that an end leads to.
    before = np.append(_END, words[:-1])
    pairs = mix(before * np.uint64(3) + mix(words))
    # Bigram keys are short: of all pairs never seen, one in thousands looks like a seen one.
    pairs = slice_of(pairs, slices) << np.uint64(32) | pairs & np.uint64(0xFFFFFFFF)
    return Tokens(row, *np.unique(words, return_inverse=True), *np.unique(pairs, return_inverse=True))


def slice_of(keys: np.ndarray, slices: int) -> np.ndarray:
    """Slices are ranges of the keys' upper halves."""
    return (keys >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every row of `docs` (doc_id, text) with a model of the rows where `learn`
    holds.

    Words are lower-cased (A to Z) runs without space or \\t \\n \\v \\f \\r; an end token
    closes each text. Per row: n_tokens; n_known, the tokens that were learnt;
    train_tokens, how many tokens were learnt from; base_score, the log10 probability
    of the text by single words with one added to each count; score, that of the
    bigram model. A null text counts as empty: just its end. A null `learn` is false.
    Rows with equal or null ids are scored like any other; other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(
        F.col("doc_id").cast("long"), text.alias("text"), F.coalesce(learn, F.lit(False)).alias("learnt")
    )
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    texts = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))

    asked = texts.groupBy("block").applyInArrow(
        lambda key, rows: _ask(key[0].as_py(), rows, blocks), "slice long, block long, kind int, keys binary, learnt binary"
    )
    folder = run_folder(spark, "corpus-counts")
    asked.groupBy("slice", "kind").applyInArrow(
        _answer, "block long, kind int, slice long, counts binary, tokens long, types long"
    ).write.parquet(folder)
    answers = spark.read.parquet(folder)
    tokens, types = answers.where("kind = 1").agg(F.sum("tokens"), F.sum("types")).first()
    return (
        texts.groupBy("block")
        .cogroup(answers.select("block", "kind", "slice", "counts").groupBy("block"))
        .applyInArrow(lambda rows, counts: _score(rows, counts, blocks, tokens or 0, types or 0), SCORES)
    )


def _ask(block: int, rows: pa.Table, slices: int) -> pa.Table:
    """A block's words (kind 1) and bigrams (kind 2) for each slice, with how often its
    learnt rows have them."""
    tokens = read_tokens(rows["text"], slices)
    learnt = rows["learnt"].to_numpy()[tokens.rows]
    out: list[tuple] = []
    for kind, keys, used in ((1, tokens.word_keys, tokens.words), (2, tokens.pair_keys, tokens.pairs)):
        counts = np.bincount(used[learnt], minlength=len(keys)).astype(np.uint32)
        parts = slice_of(keys, slices) if kind == 1 else keys >> np.uint64(32)
        edges = np.append(np.flatnonzero(np.append(True, parts[1:] != parts[:-1])), len(keys))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            own = keys[a:b] if kind == 1 else keys[a:b].astype(np.uint32)
            out.append((int(parts[a]), block, kind, own.tobytes(), counts[a:b].tobytes()))
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
    columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)]
    return pa.table(columns, names=["slice", "block", "kind", "keys", "learnt"])


def _answer(key: tuple, asked: pa.Table) -> pa.Table:
    """The corpus counts of what each block asked one slice for, in the order asked."""
    slice_number, kind = key[0].as_py(), key[1].as_py()
    keys = [np.frombuffer(x, np.uint64 if kind == 1 else np.uint32) for x in asked["keys"].to_pylist()]
    counts = np.concatenate([np.frombuffer(x, np.uint32) for x in asked["learnt"].to_pylist()])
    _, which = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(which, counts).astype(np.int64)
    found = np.minimum(totals, 2**32 - 1).astype(np.uint32)[which]
    ends = np.cumsum([len(k) for k in keys])
    n = len(keys)
    return pa.table(
        {
            "block": asked["block"],
            "kind": pa.array([kind] * n, pa.int32()),
            "slice": pa.array([slice_number] * n, pa.int64()),
            "counts": pa.array([part.tobytes() for part in np.split(found, ends[:-1])], pa.binary()),
            "tokens": pa.array([int(totals.sum())] + [0] * (n - 1), pa.int64()),
            "types": pa.array([int((totals > 0).sum())] + [0] * (n - 1), pa.int64()),
        }
    )


class Automaton:
    """The states and arcs that a block's texts can use. State w follows word w."""

    def __init__(self, tokens: Tokens, words: np.ndarray, pairs: np.ndarray, total: float):
        """words, pairs: corpus counts. total: what all words' counts, one added to
        each, and one unknown word come to."""
        word = (words + 1.0) / total
        self.root = np.log10(word).tolist()
        seen = np.maximum(words, 1.0)
        closed = np.where(words > 0, OPEN * seen**-CLOSING, 1.0)
        self.failure = np.log10(closed).tolist()

        self.start = int(np.searchsorted(tokens.word_keys, _END))
        self.width = len(words)
        before = np.append(self.start, tokens.words[:-1])
        first = np.zeros(len(pairs), np.int64)
        first[tokens.pairs] = np.arange(len(tokens.pairs))
        first = first[(pairs > 0) & (words[before[first]] > 0)]
        a, b, count = before[first], tokens.words[first], pairs[tokens.pairs[first]]
        share = np.minimum(count / seen[a], 1.0)
        weights = np.log10((1 - closed[a]) * share + closed[a] * word[b])
        self.arcs = dict(zip((a * self.width + b).tolist(), weights.tolist(), strict=True))

    def walk(self, words: list[int]) -> float:
        """The log10 probability of a text's words, its end included."""
        state, score = self.start, 0.0
        arcs, width, failure, root = self.arcs, self.width, self.failure, self.root
        for word in words:
            weight = arcs.get(state * width + word)
            score += failure[state] + root[word] if weight is None else weight
            state = word
        return score


def _score(rows: pa.Table, answers: pa.Table, slices: int, total: int, types: int) -> pa.Table:
    tokens = read_tokens(rows["text"], slices)
    answers = answers.sort_by([("kind", "ascending"), ("slice", "ascending")])
    kinds = answers["kind"].to_numpy()
    counts = [np.frombuffer(x, np.uint32).astype(np.int64) for x in answers["counts"].to_pylist()]
    words, pairs = (np.concatenate([c for c, k in zip(counts, kinds, strict=True) if k == kind]) for kind in (1, 2))
    automaton = Automaton(tokens, words, pairs, total + types + 1.0)

    n = rows.num_rows
    edges = np.searchsorted(tokens.rows, np.arange(n + 1)).tolist()
    numbers = tokens.words.tolist()
    known = words[tokens.words]
    base = np.bincount(tokens.rows, np.log10(known + 1.0) - log10(total + types + 1.0), n)
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "learnt": rows["learnt"],
            "n_tokens": pa.array(np.diff(edges), pa.int64()),
            "n_known": pa.array(np.bincount(tokens.rows[known > 0], minlength=n), pa.int64()),
            "train_tokens": pa.array([total] * n, pa.int64()),
            "base_score": pa.array(base),
            "score": pa.array([automaton.walk(numbers[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]),
        }
    )
