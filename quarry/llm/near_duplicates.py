"""Group documents whose five-word shingles are mostly the same.

DartMinHash: every shingle occurrence is a region one wide, onto which darts fall at
hashed ranks. A text keeps the lowest-ranked dart of each coordinate, so two texts
agree in a coordinate with a chance equal to their weighted Jaccard similarity. A
text only looks at the first few darts it needs, not at each shingle once for each
coordinate.

Texts that agree in a whole band of coordinates share a bucket. Each bucket first
compares its texts with one of them, chosen at random. Most buckets then belong to
one component; only where several are left are texts of different components
compared with each other, in blocks of bounded size.

Signatures settle clear cases. Where they put two texts near the threshold, the
shingles themselves are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import Block, hash_spans, mix, run_hashes, text_blocks, word_spans
from quarry.operators.graph import connected_components
from quarry.session import run_folder

SHINGLE = 5
BANDS, BAND_ROWS = 32, 8
COORDINATES = BANDS * BAND_ROWS
#: Texts of one bucket that are compared with each other in one task, and their bytes.
COMPARED, COMPARED_BYTES = 1024, 64 << 20
#: How far an estimate may be from the truth: four standard deviations at 0.8.
MARGIN = 0.1
BLOCK_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: How many darts fall on a region one wide and one rank high (1 on average, Poisson),
#: by 16 bits of hash.
_CHANCES = np.cumsum([np.exp(-1.0) / np.prod(np.arange(1.0, k + 1)) for k in range(12)])
_DARTS = np.searchsorted(_CHANCES, (np.arange(1 << 16) + 0.5) / (1 << 16), "right").astype(np.int64)
_EMPTY = np.uint64(2**64 - 1)


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """(regions, rows): one number for each shingle occurrence, by row. The second
    occurrence of a shingle is a region of its own. A text of fewer than five words is
    one shingle; a text without words has none."""
    starts, ends, first = word_spans(block)
    words = hash_spans(block.data, starts, ends)
    counts = np.diff(first)
    row = np.repeat(np.arange(block.rows), counts)
    runs = run_hashes(words, SHINGLE)
    whole = row[: len(runs)] == row[SHINGLE - 1 :][: len(runs)]
    found, rows = [runs[whole]], [row[: len(runs)][whole]]
    for length in range(1, SHINGLE):
        short = np.flatnonzero(counts == length)
        found.append(run_hashes(words, length)[first[short]])
        rows.append(short)
    regions, rows = np.concatenate(found), np.concatenate(rows)
    order = np.lexsort((regions, rows))
    regions, rows = regions[order], rows[order]
    new = np.append(True, (regions[1:] != regions[:-1]) | (rows[1:] != rows[:-1]))[: len(rows)]
    place = np.arange(len(rows))
    copy = place - np.maximum.accumulate(np.where(new, place, 0))
    return mix(regions + copy.astype(np.uint64) * _STEP), rows


def signatures(block: Block) -> np.ndarray:
    """A row of COORDINATES darts (32-bit numbers) for each text; all 0 without words."""
    regions, rows = shingles(block)
    weights = np.bincount(rows, minlength=block.rows)
    lowest = np.full(block.rows * COORDINATES, _EMPTY)
    wanted = COORDINATES * (np.log(COORDINATES) + 3)
    todo = weights > 0
    while todo.any():
        # Up to this rank, about `wanted` darts fall on each text.
        limit = wanted / np.maximum(weights, 1)
        chosen = todo[rows]
        _throw(regions[chosen], rows[chosen], limit, lowest)
        todo &= (lowest.reshape(block.rows, COORDINATES) == _EMPTY).any(axis=1)
        wanted *= 2
    lowest[lowest == _EMPTY] = 0
    return (lowest & np.uint64(0xFFFFFFFF)).astype(np.uint32).reshape(block.rows, COORDINATES)


def _throw(regions: np.ndarray, rows: np.ndarray, limit: np.ndarray, lowest: np.ndarray) -> None:
    """Enter the darts on these regions up to each row's rank limit. An entry is the
    dart's rank, then its number."""
    ranks = np.ceil(limit).astype(np.int64)[rows]
    level = _counting(ranks)
    cells = mix(np.repeat(regions, ranks) + (level.astype(np.uint64) + np.uint64(1)) * _STEP)
    darts = _DARTS[cells >> np.uint64(48)]
    owner = np.repeat(np.arange(len(cells)), darts)
    number = mix(cells[owner] ^ (_counting(darts).astype(np.uint64) + np.uint64(1)))
    # A rank has 16 bits after the point.
    rank = (level[owner] << 16) + (number >> np.uint64(48)).astype(np.int64)
    row = np.repeat(rows, ranks)[owner]
    hit = np.flatnonzero(rank <= (limit * 2**16).astype(np.int64)[row])
    number, row = number[hit], row[hit]
    coordinate = (number >> np.uint64(32) & np.uint64(0xFFFF)) * np.uint64(COORDINATES) >> np.uint64(16)
    entry = rank[hit].astype(np.uint64) << np.uint64(32) | number & np.uint64(0xFFFFFFFF)
    np.minimum.at(lowest, row * COORDINATES + coordinate.astype(np.int64), entry)


def _counting(sizes: np.ndarray) -> np.ndarray:
    """0 to size - 1 for each size, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signatures, cut to a byte for each coordinate, and their bands' buckets, for rows
    of doc_id, text and text_key."""
    for batch in batches:
        for block in text_blocks(batch.column(1), BLOCK_BYTES):
            full = signatures(block)
            bands = np.zeros((block.rows, BANDS), np.uint64)
            for i in range(BAND_ROWS):
                bands = mix(bands * np.uint64(3) + full[:, i::BAND_ROWS])
            bands = mix(bands + np.arange(1, BANDS + 1, dtype=np.uint64))
            text = np.zeros(block.rows, np.uint64)
            for i in range(BANDS):
                text = mix(text * np.uint64(3) + bands[:, i])
            sizes = np.arange(block.rows + 1, dtype=np.int32)
            short = (full & 0xFF).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(block.first, block.rows),
                    batch.column(2).slice(block.first, block.rows),
                    pa.array(text.view(np.int64)),
                    pa.ListArray.from_arrays(sizes * BANDS, pa.array(bands.ravel().view(np.int64))),
                    pa.array([row.tobytes() for row in short], pa.binary()),
                    pa.array(np.diff(block.offsets)),
                ],
                names=["doc_id", "text_key", "node", "buckets", "signature", "bytes"],
            )


def similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of signatures of one byte a coordinate."""
    return ((a == b).mean(axis=-1) - 1 / 256) / (1 - 1 / 256)


def exact_similarity(a: bytes, b: bytes) -> float:
    """The share of the shingles of two texts that both have, from `_list_shingles`."""
    both = np.frombuffer(a + b, np.uint32).copy()
    both.sort()
    common = np.count_nonzero(both[1:] == both[:-1])
    return common / max(len(both) - common, 1)


def _list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of texts as 32-bit numbers, back to back, for rows of node and text."""
    for batch in batches:
        for block in text_blocks(batch.column(1), BLOCK_BYTES):
            regions, rows = shingles(block)
            regions = (regions >> np.uint64(32)).astype(np.uint32)
            ends = np.searchsorted(rows, np.arange(block.rows + 1))
            listed = [regions[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            nodes = batch.column(0).slice(block.first, block.rows)
            yield pa.RecordBatch.from_arrays([nodes, pa.array(listed, pa.binary())], names=["node", "shingles"])


def _estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(-1, COORDINATES) for c in batch.columns[2:4])
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(similarity(a, b))], names=["node", "hub", "estimate"])


def _verify(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = pa.array(
            [exact_similarity(a.as_py(), b.as_py()) >= least for a, b in zip(*batch.columns[2:4], strict=True)], pa.bool_()
        )
        yield pa.RecordBatch.from_arrays([c.filter(near) for c in batch.columns[:2]], names=["node", "hub"])


def _compare(rows: pa.Table, least: float) -> pa.Table:
    """Links between the components that two blocks of a bucket hold, just enough of
    them to join all that are similar."""
    nodes = rows["component"].to_numpy()
    sides = rows["side"].to_numpy()
    marks = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint8).reshape(-1, COORDINATES)
    listed = rows["shingles"].to_pylist()
    left = np.flatnonzero(sides == 0)
    right = np.flatnonzero(sides == 1) if (sides == 1).any() else left
    leader = {int(c): int(c) for c in np.unique(nodes)}

    def find(c: int) -> int:
        while leader[c] != c:
            leader[c] = c = leader[leader[c]]
        return c

    links = []
    for i in left:
        others = right[nodes[right] != nodes[i]]
        estimates = similarity(marks[others], marks[i])
        likely = np.flatnonzero(estimates >= least - MARGIN)
        for k in likely[np.argsort(-estimates[likely])].tolist():
            a, b = find(int(nodes[i])), find(int(nodes[others[k]]))
            if a != b and (estimates[k] >= least + MARGIN or exact_similarity(listed[i], listed[others[k]]) >= least):
                leader[max(a, b)] = min(a, b)
                links.append((a, b))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def group_near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, text_class (equal for equal
    texts), group_id (the lowest doc_id of the group) and group_size.

    Two texts belong together if at least `least` of their shingles agree, or if a
    chain of such texts joins them. Candidates are texts that share a bucket: of those at
    0.8, about one pair in 400 shares none. All texts without words, null ones too, are equal. Rows with equal or
    null ids count one by one; a group with only null ids has a null group_id. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")
    read = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_key"))
    read.mapInArrow(
        _sign, "doc_id long, text_key long, node long, buckets array<long>, signature binary, bytes long"
    ).write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    members = (
        signed.select("node", "bytes", F.explode("buckets").alias("bucket"))
        .groupBy("node", "bucket")
        .agg(F.max("bytes").alias("bytes"))
    )
    marks = signed.groupBy("node").agg(F.first("signature").alias("signature"))

    draw = F.struct(F.xxhash64("node", "bucket").alias("draw"), F.col("node").alias("hub"))
    shared = members.groupBy("bucket").agg(
        F.min(draw)["hub"].alias("hub"), F.min("node").alias("low"), F.max("node").alias("high")
    )
    pairs = members.join(shared.where("low < high"), "bucket").where("node != hub").select("node", "hub").distinct()
    compared = pairs.join(marks, "node").join(
        marks.select(F.col("node").alias("hub"), F.col("signature").alias("hub_signature")), "hub"
    )
    compared.select("node", "hub", "signature", "hub_signature").mapInArrow(
        _estimate, "node long, hub long, estimate double"
    ).where(F.col("estimate") >= least - MARGIN).write.parquet(f"{folder}/likely")
    likely = spark.read.parquet(f"{folder}/likely")
    sure = F.col("estimate") >= least + MARGIN

    def shingles_of(nodes: DataFrame, name: str) -> DataFrame:
        """(node, shingles) of these nodes, each from its texts with the lowest key."""
        keys = signed.join(nodes.distinct(), "node", "left_semi").groupBy("node").agg(F.min("text_key").alias("text_key"))
        keys.write.parquet(f"{folder}/{name}")  # so that Spark knows its size when it plans the join
        texts = read.join(spark.read.parquet(f"{folder}/{name}"), "text_key").select("node", "text")
        return texts.mapInArrow(_list_shingles, "node long, shingles binary").groupBy("node").agg(F.first("shingles").alias("shingles"))

    doubtful = likely.where(~sure).select("node", "hub")
    listed = shingles_of(doubtful.select(F.explode(F.array("node", "hub")).alias("node")), "doubtful")
    verified = (
        doubtful.join(listed, "node")
        .join(listed.select(F.col("node").alias("hub"), F.col("shingles").alias("hub_shingles")), "hub")
        .select("node", "hub", "shingles", "hub_shingles")
        .mapInArrow(lambda batches: _verify(batches, least), "node long, hub long")
    )
    components = connected_components(likely.where(sure).select("node", "hub").unionByName(verified))

    placed = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"), F.sum("bytes").alias("bytes")
    )
    blocks = F.ceil(F.greatest(F.col("size") / COMPARED, F.col("bytes") / COMPARED_BYTES)).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # A text meets each block of its bucket once: on the left of later ones and its own.
    meetings = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("own", other).alias("i"), F.greatest("own", other).alias("j"), (F.col("own") > other).cast("int").alias("side")),
    )
    crowded = placed.drop("bytes").join(mixed.where("low < high").select("bucket", blocks.alias("blocks")), "bucket")
    crowded.write.parquet(f"{folder}/crowded")
    crowded = spark.read.parquet(f"{folder}/crowded")
    unsettled = (
        crowded.withColumn("own", own)
        .withColumn("meeting", F.explode(meetings))
        .select("node", "component", "bucket", "meeting.*")
        .join(marks, "node")
        .join(shingles_of(crowded.select("node"), "unsettled"), "node")
    )
    more = unsettled.groupBy("bucket", "i", "j").applyInArrow(lambda rows: _compare(rows, least), "a long, b long")
    joined = connected_components(more.distinct())

    final = (
        signed.select("doc_id", "node")
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .join(joined.select(F.col("node").alias("component"), F.col("component").alias("joined")), "component", "left")
        .select("doc_id", F.col("node").alias("text_class"), F.coalesce("joined", "component").alias("group"))
    )
    groups = final.groupBy("group").agg(F.min("doc_id").alias("group_id"), F.count("*").alias("group_size"))
    return final.join(groups, "group").select("doc_id", "text_class", "group_id", "group_size")
