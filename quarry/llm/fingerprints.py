"""Fingerprints of texts that show how much of them two texts share, in place.

A k-mer (32 bytes) is a closed syncmer if the lowest-hashed of its 8-byte pieces is
its first or its last. That depends on nothing around it, so an edit only changes
the anchors it touches. A fingerprint has all of a text's closed syncmers as anchors,
in text order, so it grows with the text (about one anchor in 12 bytes) and any 55
bytes that two texts share give them a common anchor. Two texts are alike as far as
they share anchors in the same order.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import Block, mix, sliding_minimum, text_blocks

PIECE = 8
KMER = 32
BLOCK_BYTES = 1 << 19
MANY_PAIRS = 16
WIDTH = 4096


def syncmers(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, places, first): 32-bit hashes of a block's closed syncmers and where
    they start; row i owns entries first[i]:first[i + 1]."""
    n = len(block.data) - KMER + 1
    if n <= 0:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(block.rows + 1, np.int64)
    pieces = mix(np.ndarray(len(block.data) - PIECE + 1, "<u8", np.ascontiguousarray(block.data), strides=(1,)).copy())
    last = pieces[KMER - PIECE :]
    low = sliding_minimum(pieces, KMER - PIECE + 1)
    places = np.flatnonzero((low == pieces[:n]) | (low == last))
    row = np.searchsorted(block.offsets, places, "right") - 1
    places = places[places + KMER <= block.offsets[row + 1]]
    hashes = pieces[places]
    for at in range(PIECE, KMER, PIECE):
        hashes = mix(hashes + np.uint64(3) * pieces[places + at])
    return (hashes >> np.uint64(32)).astype(np.uint32), places, np.searchsorted(places, block.offsets)


def fingerprints_of(block: Block) -> list[str]:
    """The fingerprint of each row: all its anchors of 8 hex digits, in text order.
    A text without anchors has one of its own; an empty text has none."""
    hashes, _, first = syncmers(block)
    digits = hashes.astype(">u4").tobytes().hex()
    found = []
    for i in range(block.rows):
        own = digits[8 * first[i] : 8 * first[i + 1]]
        if not own and (text := block.text(i)):
            own = xxhash.xxh32_hexdigest(text)
        found.append(own)
    return found


def add_fingerprints(rows: DataFrame, texts: Mapping[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints. `texts` maps the name of each
    fingerprint column to the text column it is made from; these go, all other
    columns stay in place. Whole texts count; a null text is an empty one."""
    dropped = set(texts.values())
    others = [c for c in rows.columns if c not in dropped and c not in texts]
    read = rows.select(*others, *(F.col(source).cast("string").alias(name) for name, source in texts.items()))

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns[: len(others)]
            for column in batch.columns[len(others) :]:
                blocks = text_blocks(column, BLOCK_BYTES)
                columns.append(pa.array([x for block in blocks for x in fingerprints_of(block)], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return read.mapInArrow(fingerprint, read.schema)


def likeness(a: str, b: str) -> float:
    """How much two fingerprinted texts share, 0 to 1: the share of the longer
    fingerprint's anchors that both have in one order."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    x, y = (np.frombuffer(bytes.fromhex(s), ">u4").astype(np.uint32) for s in (a, b))
    return common_in_order(x, y) / max(len(x), len(y))


def common_in_order(x: np.ndarray, y: np.ndarray) -> int:
    """Length of the longest common subsequence."""
    common = 0
    for _ in range(2):  # what both start with, then, turned around, what both end with
        n = min(len(x), len(y))
        differ = np.flatnonzero(x[:n] != y[:n])
        same = int(differ[0]) if len(differ) else n
        common += same
        x, y = x[same:][::-1], y[same:][::-1]
    left, right = x[np.isin(x, y)].tolist(), y[np.isin(y, x)].tolist()
    places = defaultdict(list)
    for i, value in enumerate(right):
        places[value].append(i)
    if sum(len(places[value]) for value in left) > MANY_PAIRS * (len(left) + len(right)):
        return common + _common_of_repeated(left, right)
    ends: list[int] = []  # ends[i]: the earliest end of a common sequence of i + 1 values
    for value in left:
        for at in reversed(places[value]):
            i = bisect_left(ends, at)
            ends[i : i + 1] = [at]
    return common + len(ends)


def _common_of_repeated(x: list[int], y: list[int]) -> int:
    """The same for values that repeat so often that their pairs are too many to go
    through: a row of the length table is a number with one bit for each value of y,
    0 where the length grows. Bits are added WIDTH at a time, with carries."""
    common = 0
    carries = bytearray(len(x))
    for start in range(0, len(y), WIDTH):
        part = y[start : start + WIDTH]
        masks: dict[int, int] = defaultdict(int)
        for i, value in enumerate(part):
            masks[value] |= 1 << i
        row = every = (1 << len(part)) - 1
        for i, value in enumerate(x):
            met = row & masks.get(value, 0)
            total = row + met + carries[i]
            carries[i] = total >> len(part)
            row = (total & every) | (row - met)
        common += len(part) - row.bit_count()
    return common


def fingerprint_likeness(a: Column, b: Column) -> Column:
    """`likeness` of two fingerprint columns; a null fingerprint is like an empty one."""

    @F.pandas_udf("double")
    def compare(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([likeness(p or "", q or "") for p, q in zip(x, y, strict=True)], dtype=float)

    return compare(a, b)
