"""Score texts for toxicity, learning from confirmed toxic texts and unlabelled ones.

Non-negative positive-unlabelled learning: an unlabelled text may be toxic too, so
the risk of calling it clean is corrected by the share of toxic texts in the
corpus. Where that correction turns the clean side's risk negative, the model has
begun to learn single texts by heart, and the step is undone instead.

A text is the set of its words, lower-cased and without punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import Block, hash_spans, text_blocks, word_spans

FEATURE_BITS = 30
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Everything in ASCII but letters and digits separates words.
_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def word_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """(words, rows): the distinct words of each row, as numbers, by row."""
    lower = Block(block.first, _LOWER[block.data], block.offsets)
    starts, ends, first = word_spans(lower, _GAPS)
    words = hash_spans(lower.data, starts, ends) >> np.uint64(64 - FEATURE_BITS)
    rows = np.repeat(np.arange(block.rows, dtype=np.uint64), np.diff(first))
    both = np.unique(rows << np.uint64(FEATURE_BITS) | words)
    return (both & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64), (both >> np.uint64(FEATURE_BITS)).astype(np.int64)


@dataclass
class ToxicityModel:
    """A linear model on the presence of words."""

    words: np.ndarray  # sorted
    weights: np.ndarray
    bias: float

    def score(self, block: Block) -> np.ndarray:
        """The estimated probability that each row's text is toxic."""
        words, rows = word_sets(block)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[at] == words if len(self.words) else np.zeros(len(words), bool)
        total = np.bincount(rows[known], self.weights[at[known]], block.rows) + self.bias
        return _sigmoid(total)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit(
    toxic: list[np.ndarray],
    unlabelled: list[np.ndarray],
    prior: float,
    rounds: int = 400,
    rate: float = 0.05,
    penalty: float = 1e-4,
) -> ToxicityModel:
    """Train on the word sets of both groups. `prior` is the share of toxic texts
    among the unlabelled ones. Every word that sets the groups apart by more than
    chance gets a weight."""
    words, counts = np.unique(np.concatenate([*toxic, *unlabelled]), return_counts=True)
    in_toxic = np.zeros(len(words))
    for texts in toxic:
        in_toxic[np.searchsorted(words, texts)] += 1
    n, m = len(toxic), len(unlabelled)
    overall = (counts + 1) / (n + m + 2)
    apart = (in_toxic / n - (counts - in_toxic) / m) / np.sqrt(overall * (1 - overall) * (1 / n + 1 / m))
    words = words[np.abs(apart) > 4]

    def matrix(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
        flat = np.concatenate(texts)
        rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        at = np.minimum(np.searchsorted(words, flat), max(len(words) - 1, 0))
        known = words[at] == flat if len(words) else np.zeros(len(flat), bool)
        return at[known], rows[known], len(texts)

    groups = matrix(toxic), matrix(unlabelled)
    weights, bias = np.zeros(len(words)), float(np.log(prior / (1 - prior)))
    moments = np.zeros((2, len(words) + 1))
    for step in range(1, rounds + 1):
        gradients, clean_risk = [], 0.0
        for sign, (at, rows, size) in zip((-prior, 1.0), groups, strict=True):
            logits = np.bincount(rows, weights[at], size) + bias
            chance = _sigmoid(logits)
            # Logistic loss of calling the text clean: log(1 + e^x), with slope `chance`.
            clean_risk += sign * np.logaddexp(0, logits).mean()
            slope = sign * chance / size
            gradients.append(np.append(np.bincount(at, slope[rows], len(words)), slope.sum()))
            if sign < 0:
                slope = prior * (chance - 1) / size
                toxic_gradient = np.append(np.bincount(at, slope[rows], len(words)), slope.sum())
        clean_gradient = gradients[0] + gradients[1]
        gradient = toxic_gradient + clean_gradient if clean_risk >= 0 else -clean_gradient
        gradient[:-1] += penalty * weights
        moments = np.array([0.9, 0.99])[:, None] * moments + np.array([0.1, 0.01])[:, None] * [gradient, gradient**2]
        move = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - float(move[-1])
    return ToxicityModel(words, weights, bias)


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, most_toxic: int = 8_000, most_unlabelled: int = 16_000, seed: int = 0
) -> ToxicityModel:
    """Train on the documents (doc_id, text) that `labels` (doc_id, toxic) confirms as
    toxic, against documents of any kind.

    At most `most_toxic` and `most_unlabelled` documents are used, picked by a seeded
    hash of doc_id; the share of toxic texts comes from all labels. Null ids, labels
    and texts are left out. Without a confirmed toxic text the model has no words and
    gives every text the same low score.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", (F.col("toxic") > 0).alias("toxic"))
    clean, toxic = (known.where(F.col("toxic") == side).count() for side in (False, True))
    prior = min(max((toxic + 0.5) / (clean + toxic + 10), 0.001), 0.5)

    def pick(ids: DataFrame, most: int, is_toxic: bool) -> DataFrame:
        order = F.xxhash64("doc_id", F.lit(seed))
        return ids.select("doc_id", F.lit(is_toxic).alias("is_toxic")).distinct().orderBy(order, "doc_id").limit(most)

    picked = pick(known.where("toxic"), most_toxic, True).union(
        pick(docs.where("doc_id is not null"), most_unlabelled, False)
    )
    examples = docs.where("text is not null").select("doc_id", F.col("text").cast("string")).join(F.broadcast(picked), "doc_id")
    read = examples.select("is_toxic", "text").mapInArrow(_word_set_rows, "is_toxic boolean, words array<int>").toArrow()
    groups = [
        [x.values.to_numpy().astype(np.int64) for x in read.filter(read["is_toxic"] if side else pc.invert(read["is_toxic"]))["words"]]
        for side in (True, False)
    ]
    if not groups[0] or not groups[1]:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(prior / (1 - prior))))
    return fit(groups[0], groups[1], prior)


def _word_set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            words, rows = word_sets(block)
            offsets = pa.array(np.searchsorted(rows, np.arange(block.rows + 1)), pa.int32())
            sets = pa.ListArray.from_arrays(offsets, pa.array(words, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.rows), sets], names=["is_toxic", "words"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of each row of `docs` (doc_id, text). The whole text
    counts and nothing else; a null text is an empty one."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(block) for block in text_blocks(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate([np.zeros(0), *scores]))], names=["doc_id", "score"]
            )

    read = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return read.mapInArrow(score, "doc_id long, score double")
