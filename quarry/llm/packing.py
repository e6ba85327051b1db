"""Pack tokenized documents into fixed-length training sequences.

Harmonic packing: a piece of capacity / k tokens belongs to class k, and a
sequence of class k holds exactly k such pieces. Documents are cut so that every
piece has such a length (powers of two), so sequences come out full. Each task
fills the sequences of its own documents, with nothing to shuffle or coordinate.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import Block, hash_spans, text_blocks

PIECES = "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
#: How byte-level BPE splits a text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokenizing takes some twenty times a block's size in memory.
TOKENIZE_BYTES = 4 << 20
_PRINTABLE = np.zeros(256, bool)
_PRINTABLE[33:127] = True


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut documents (doc_id, text) into pieces and lay them into sequences of at
    most `capacity` tokens (a power of two).

    A document is its token ids and then `end_id`. One row per piece: `start` is
    its place in the document, `token_ids` its ids as little-endian 32-bit
    integers, `doc_tokens` the document's length, `offset` its place in the
    sequence. All sequences have exactly `capacity` tokens, except for a few of
    each task's last, whose lengths are smaller powers of two.

    A null or empty text is a document of just `end_id`. Rows with a null or
    repeated doc_id are packed like any other. Other columns are ignored.
    `tokenizer_file` must exist on every worker.
    """
    if capacity & (capacity - 1):
        raise ValueError(f"capacity must be a power of two, not {capacity}")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes(load_tokenizer(tokenizer_file))
        bins = Sequences(capacity, TaskContext.get().partitionId() << 40)
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for block in text_blocks(batch.column(1), TOKENIZE_BYTES):
                tokens, first = tokenize(block, codes, end_id)
                controls = control_rows(block, codes.encoding)
                for i in range(block.rows):
                    own = tokens[first[i] : first[i + 1]]
                    if i in controls:
                        spelled = codes.encoding.encode(block.text(i).decode(), allowed_special="all")
                        own = np.array([*spelled, end_id], np.uint32)
                    bins.add(ids[block.first + i], own)
                yield bins.take()
        bins.finish()
        yield bins.take()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(fill, PIECES)


class Sequences:
    """Sequences being filled: one open sequence for each piece length."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = {capacity >> i: [] for i in range(capacity.bit_length())}
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, tokens: np.ndarray) -> None:
        start, total, data = 0, len(tokens), tokens.tobytes()
        while start < total:
            length = min(self.capacity, 1 << ((total - start).bit_length() - 1))
            pieces = self.open[length]
            pieces.append((doc_id, start, length, data[4 * start : 4 * (start + length)], total))
            if len(pieces) * length == self.capacity:
                self.close(pieces)
                pieces.clear()
            start += length

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.rows.append((*piece, self.next_id, offset))
            offset += piece[2]
        self.next_id += 1

    def finish(self) -> None:
        """Lay the remaining pieces, longest first, into sequences whose lengths
        are powers of two: pieces in that order always end exactly there."""
        pieces = [piece for length in sorted(self.open, reverse=True) for piece in self.open[length]]
        left = sum(piece[2] for piece in pieces)
        while left:
            room = min(self.capacity, 1 << (left.bit_length() - 1))
            left -= room
            taken = 0
            while room:
                room -= pieces[taken][2]
                taken += 1
            self.close(pieces[:taken])
            pieces = pieces[taken:]
        for waiting in self.open.values():
            waiting.clear()

    def take(self) -> pa.RecordBatch:
        """The finished rows so far."""
        columns = zip(*self.rows, strict=True) if self.rows else [()] * 7
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = [field.split()[0] for field in PIECES.split(", ")]
        batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)
        self.rows = []
        return batch


def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a `tokenizers` JSON file, as a tiktoken encoding: the
    same ids, several times faster on short pieces."""
    whole = json.loads(Path(path).read_text())
    model, controls = whole["model"], {token["content"]: token["id"] for token in whole.get("added_tokens") or []}
    # These files write byte b as a printable character: itself or one above 255.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    to_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    merged = ["".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged]
    if ids != sorted(ids):
        raise ValueError(f"{path}: merges must be in the order of their ids")
    ranks = {bytes(map(to_byte.__getitem__, token)): model["vocab"][token] for token in [*to_byte, *merged]}
    return tiktoken.Encoding("bpe", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=controls)


def control_rows(block: Block, encoding: tiktoken.Encoding) -> set[int]:
    """The rows whose texts spell out a control token, which has an id of its own."""
    data, rows = block.data.tobytes(), set()
    for token in encoding.special_tokens_set:
        at = data.find(token.encode())
        while at >= 0:
            row = int(np.searchsorted(block.offsets, at, "right")) - 1
            rows.add(row)
            at = data.find(token.encode(), max(at + 1, int(block.offsets[row + 1])))
    return rows


class WordCodes:
    """Token ids of the words seen so far, by the words' hashes. It starts anew
    beyond `most` words, which bounds its memory and changes no result."""

    def __init__(self, encoding: tiktoken.Encoding, most: int = 1_000_000):
        self.encoding, self.most = encoding, most
        self.clear()

    def clear(self) -> None:
        self.known, self.begins, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        encode = self.encoding.encode_ordinary
        coded = [encode(word.decode()) for word in words]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        begins = len(self.flat) + np.cumsum(sizes) - sizes
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(coded), np.uint32, int(sizes.sum()))])
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.begins = np.insert(self.begins, at, begins)
        self.sizes = np.insert(self.sizes, at, sizes)


def tokenize(block: Block, codes: WordCodes, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, first): row i's tokens, then `end_id`, are ids[first[i]:first[i + 1]].

    Byte-level BPE never joins a space and the word after it to what stands
    before, so texts are cut there and each distinct piece is tokenized once.
    """
    data, n = block.data, len(block.data)
    cut = np.zeros(n + 1, bool)
    if n > 2:
        cut[1 : n - 1] = (data[1:-1] == 32) & (_PRINTABLE[data[:-2]] | _PRINTABLE[data[2:]])
    cut[block.offsets] = True
    edges = np.flatnonzero(cut)
    starts, ends = edges[:-1], edges[1:]
    hashes = hash_spans(data, starts, ends)

    order = np.argsort(hashes)
    ranked = hashes[order]
    firsts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])[: len(ranked)])
    distinct, places = ranked[firsts], order[firsts]
    if len(codes.known) > codes.most:
        codes.clear()
    new = ~np.isin(distinct, codes.known, assume_unique=True)
    raw, new_places = data.tobytes(), places[new]
    codes.learn(distinct[new], [raw[a:b] for a, b in zip(starts[new_places].tolist(), ends[new_places].tolist(), strict=True)])

    which = np.empty(len(hashes), np.int64)
    which[order] = np.repeat(np.searchsorted(codes.known, distinct), np.diff(np.append(firsts, len(ranked))))
    row_first = np.searchsorted(starts, block.offsets)
    begins = np.insert(codes.begins[which], row_first[1:], len(codes.flat))
    lengths = np.insert(codes.sizes[which], row_first[1:], 1)
    stops = np.cumsum(lengths)
    flat = np.append(codes.flat, np.uint32(end_id))
    ids = flat[np.arange(stops[-1]) + np.repeat(begins - (stops - lengths), lengths)]
    row_ends = row_first[1:] + np.arange(1, block.rows + 1)
    return ids, np.concatenate([[0], stops[row_ends - 1]])
