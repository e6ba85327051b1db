"""Words of whole Arrow string columns as NumPy arrays.

A word is a run of bytes other than space and \\t \\n \\v \\f \\r. Texts are read in
place from Arrow's buffers, a block of a few MB at a time, so memory depends on
the longest text and not on how many rows a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

BLOCK_BYTES = 4 << 20
LONG_WORD = 256

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_LANE_MASK = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SECOND = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Block:
    """Consecutive rows of a batch: `data` holds their UTF-8 bytes back to back,
    row i owning data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column's texts in blocks of about `block_bytes`, at least one text
    each. A null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Block(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def lower_case(block: Block) -> Block:
    """The block with A to Z in lower case."""
    return Block(block.first, LOWER[block.data], block.offsets)


def word_spans(block: Block, is_space: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first): byte spans of all words in text order; row i owns
    words first[i]:first[i + 1]."""
    n = len(block.data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~is_space[block.data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = block.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    opens[edges] = inside[1:-1][edges]
    closes[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, block.offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (one-to-one)."""
    values = values ^ (values >> np.uint64(32))
    values *= _SECOND
    values ^= values >> np.uint64(32)
    values *= _SECOND
    values ^= values >> np.uint64(32)
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; it depends only on the bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashed = lanes[starts] & _LANE_MASK[np.minimum(lengths, 8)]
    hashed = mix(hashed ^ (lengths.astype(np.uint64) * _MULTIPLIER))
    longer = np.flatnonzero(lengths > 8)
    done = 8
    while len(longer) and done < LONG_WORD:
        lane = lanes[starts[longer] + done] & _LANE_MASK[np.minimum(lengths[longer] - done, 8)]
        hashed[longer] = mix((hashed[longer] * _MULTIPLIER) ^ lane)
        done += 8
        longer = longer[lengths[longer] > done]
    for i in longer:
        hashed[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]].tobytes())
    return hashed


def run_hashes(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each run of `length` consecutive values: entry i covers
    hashes[i:i + length]. Empty if there are fewer values."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    # Horner's rule on powers of two of the run length: log2(length) passes.
    base = np.uint64((0x2545F4914F6CDD1D + 2 * seed * 0x632BE59BD9B4E019) % 2**64 | 1)
    result, covered = None, 0
    piece, size, power = mix(hashes + np.uint64(seed)), 1, base
    while True:
        if length & size:
            if result is None:
                result = piece
            else:
                result = result[: len(piece) - covered] * power + piece[covered:][: len(result)]
            covered += size
        if covered == length:
            return mix(result[:n])
        piece = piece[:-size] * power + piece[size:]
        power = np.uint64(int(power) ** 2 % 2**64)
        size *= 2


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each `width` consecutive values."""
    return _sliding(np.minimum, values, width)


def sliding_maximum(values: np.ndarray, width: int) -> np.ndarray:
    """Maximum of each `width` consecutive values."""
    return _sliding(np.maximum, values, width)


def _sliding(pick, values: np.ndarray, width: int) -> np.ndarray:
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:n], values[width - size :][:n])
