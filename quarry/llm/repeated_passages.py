"""Remove passages that an earlier document already has.

A window is `window` consecutive words. A word goes if a window over it has the
same words as one in a document with a smaller id.

Most windows are unique, so a prefilter finds the few worth comparing. Each window
has an anchor: of the word runs half as long inside it, the one with the lowest
hash. A repeated window has a repeated anchor, and some 13 neighbouring windows
share one anchor, so there are few anchors to group. Spark groups them by 48 bits
of their hash; two anchors with the same bits only let a unique window through.
Windows whose anchor stands in two texts are then grouped exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import Block, hash_spans, run_hashes, sliding_maximum, sliding_minimum, text_blocks, word_spans

#: Anchors are grouped by 64 - CELL_SHIFT bits of their hash.
CELL_SHIFT = 16
NO_ID = 2**63 - 1


def remove_repeated_passages(docs: DataFrame, window: int = 50, carry: Sequence[str] = ()) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, text without the repeated
    words, n_words (before), n_removed, and `carried`, a struct of the columns that
    `carry` names (null if it names none).

    White space around the words that stay is kept. A null text counts as empty.
    Documents with equal ids don't take words from each other; a null doc_id
    comes after all others. Texts shorter than `window` words stay as they are.
    Other columns are ignored.
    """
    if window < 2:
        raise ValueError("a window has at least 2 words")
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        (F.struct(*carry) if carry else F.lit(None).cast("struct<none: int>")).alias("carried"),
    ).withColumn("text_key", F.xxhash64("text"))

    # Of equal texts only the first is searched: the others go as a whole.
    firsts = texts.groupBy(F.md5("text").alias("digest"), "text_key").agg(F.min("id").alias("first_id"))
    firsts = firsts.select(F.col("first_id").alias("id"), "text_key", F.lit(True).alias("is_first"))

    anchors = texts.select("id", "text", "text_key").mapInArrow(lambda batches: _anchors(batches, window), "id long, text_key long, cell long")
    grouped = anchors.groupBy("cell").agg(F.min("text_key").alias("low"), F.max("text_key").alias("high"))
    repeated = grouped.where("low < high").select("cell")
    to_search = (
        anchors.join(repeated, "cell")
        .groupBy("id", "text_key")
        .agg(F.collect_set("cell").alias("cells"))
        .join(firsts, ["id", "text_key"])
        .select("id", "text_key", "cells")
    )

    windows = (
        texts.join(to_search, ["id", "text_key"])
        .select("id", "text_key", "text", "cells")
        .mapInArrow(lambda batches: _windows(batches, window), "id long, text_key long, place int, a long, b long")
    )
    earliest = windows.groupBy("a", "b").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    later = (
        windows.join(earliest.where("first_id < last_id").drop("last_id"), ["a", "b"])
        .where("first_id < id")
        .groupBy("id", "text_key")
        .agg(F.collect_set("place").alias("places"))
    )

    marked = texts.join(firsts, ["id", "text_key"], "left").join(later, ["id", "text_key"], "left")
    kind = dict(texts.dtypes)["carried"]
    return marked.select("id", "text", F.col("is_first").isNull().alias("is_copy"), "places", "carried").mapInArrow(
        lambda batches: _cut(batches, window), f"doc_id long, text string, n_words long, n_removed long, carried {kind}"
    )


def _anchored(block: Block, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(words, row, inside, runs, anchors): each word's hash and row; for each place
    where `window` words start, whether they are all in one row, and their anchor;
    the hashes that anchors are chosen from."""
    starts, ends, first = word_spans(block)
    words = hash_spans(block.data, starts, ends)
    row = np.repeat(np.arange(block.rows), np.diff(first))
    runs = run_hashes(words, window // 2)
    anchors = sliding_minimum(runs, window - window // 2 + 1)
    return words, row, row[: len(anchors)] == row[window - 1 :][: len(anchors)], runs, anchors


def _cells(anchors: np.ndarray) -> np.ndarray:
    return (anchors >> np.uint64(CELL_SHIFT)).astype(np.int64)


def _anchors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The hashes (cells) of each document's anchors."""
    for batch in batches:
        ids, keys = batch.column(0).to_numpy(), batch.column(2).to_numpy()
        for block in text_blocks(batch.column(1)):
            _, row, inside, runs, anchors = _anchored(block, window)
            if not len(anchors):
                continue
            # A run is an anchor if it is the minimum of some window around it.
            edge = np.zeros(window - window // 2, np.uint64)
            highest = sliding_maximum(np.concatenate([edge, np.where(inside, anchors, 0), edge]), len(edge) + 1)
            chosen = np.flatnonzero(highest == runs)
            cells, owner = _cells(runs[chosen]), row[chosen]
            new = np.append(True, (cells[1:] != cells[:-1]) | (owner[1:] != owner[:-1]))[: len(cells)]
            owner = owner[new] + block.first
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[owner]), pa.array(keys[owner]), pa.array(cells[new])], names=["id", "text_key", "cell"]
            )


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The windows whose anchors are in repeated cells, with 128 bits of hash."""
    for batch in batches:
        ids, keys, cells = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(3)
        for block in text_blocks(batch.column(2)):
            words, row, inside, _, anchors = _anchored(block, window)
            repeated = np.unique(cells.slice(block.first, block.rows).flatten().to_numpy())
            chosen = np.flatnonzero(inside & np.isin(_cells(anchors), repeated))
            owner = row[chosen]
            place = chosen - np.searchsorted(row, owner)
            a, b = (run_hashes(words, window, seed)[chosen].view(np.int64) for seed in (1, 2))
            owner = owner + block.first
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (ids[owner], keys[owner], place.astype(np.int32), a, b)],
                names=["id", "text_key", "place", "a", "b"],
            )


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Texts without the words that the windows at `places` cover."""
    for batch in batches:
        ids, copies, places = batch.column(0).to_numpy(), batch.column(2).to_pylist(), batch.column(3)
        texts, removed, totals = [], [], []
        for block in text_blocks(batch.column(1)):
            starts, _, first = word_spans(block)
            for i in range(block.rows):
                text, n = block.text(i), int(first[i + 1] - first[i])
                gone = np.zeros(n + 1, np.int32)
                if copies[block.first + i]:
                    gone[0] = n >= window
                elif places[block.first + i].is_valid:
                    at = places[block.first + i].values.to_numpy()
                    np.add.at(gone, at, 1)
                    np.add.at(gone, at + window, -1)
                gone = np.cumsum(gone[:n]) > 0
                count = int(gone.sum())
                if count:
                    text = _without(text, starts[first[i] : first[i + 1]] - block.offsets[i], gone)
                texts.append(text)
                removed.append(count)
                totals.append(n)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids, mask=ids == NO_ID),
                pa.array(texts, pa.binary()).cast(pa.string()),
                pa.array(totals, pa.int64()),
                pa.array(removed, pa.int64()),
                batch.column(4),
            ],
            names=["doc_id", "text", "n_words", "n_removed", "carried"],
        )


def _without(text: bytes, starts: np.ndarray, gone: np.ndarray) -> bytes:
    """The text without some words, each cut up to where the next word starts."""
    change = np.flatnonzero(np.diff(gone, prepend=False))
    edges = [0, *starts[change].tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=False))
