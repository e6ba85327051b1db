"""The text jobs over a small folder of tables made up here: every column they report is
worked out again in plain Python."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quarry.llm import queries

WORD = re.compile("[^ \t-\r]+")


def prose(seed: int, n: int, vocabulary: int = 300) -> str:
    rng = np.random.default_rng(seed)
    ends = rng.choice([" ", " ", " ", "\n", ". ", "\t"], n)
    return "".join(f"{'The' if w % 5 == 0 else 'Wört'}{w}{e}" for w, e in zip(np.minimum(rng.zipf(1.3, n), vocabulary), ends, strict=True))


PASSAGE = prose(0, 60, 10**6)
TEXTS = [prose(i, 5 + i * 37 % 400) for i in range(1, 70)] + [
    None, "", " \n ", PASSAGE, prose(71, 30) + "\n" + PASSAGE, PASSAGE, "# a | b\n# a | b\n<x> & $5\n\n", "one two three one two three", "wörd " * 3000,
]
SOURCES = ["web", "books", None, "forum"]
DOCS = [(i * 3 + 1, text, "en", SOURCES[i * i % 4 if i % 7 else 2]) for i, text in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    ids, texts, langs, sources = map(list, zip(*DOCS, strict=True))
    documents = pa.table({
        "doc_id": pa.array(ids, pa.int64()), "text": texts, "lang": langs, "source": sources,
        "n_chars": pa.array([len(t or "") for t in texts], pa.int64()),
    })
    labels = pa.table({"doc_id": pa.array(ids, pa.int64()), "quality": [1] * len(ids), "toxic": [int(i % 4 == 0) for i in ids]})
    pages = pa.table({"page_id": [1, 2], "url": ["a", "b"], "html": [f"<nav>Menu</nav><article><p>Ä &amp;\n b</p><p>{TEXTS[0]}</p></article>", None]})
    for name, table in (("documents", documents), ("labels", labels), ("pages", pages)):
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def by_id(df, key="doc_id"):
    rows = {r[key]: r for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def words(text):
    return WORD.findall(text or "")


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_packed_pieces_hold_every_id_once(spark, tables):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_pieces(spark, tables).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == {i for i, *_ in DOCS}
    for doc_id, text, *_ in DOCS:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids)) and r.length > 0
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048


def test_passages_of_earlier_documents_go(spark, tables):
    first = {}
    for doc_id, text, *_ in DOCS:
        own = words(text)
        for i in range(len(own) - 49):
            first.setdefault(tuple(own[i : i + 50]), doc_id)
    found = by_id(queries.passage_free_documents(spark, tables))
    removed = 0
    for doc_id, text, *_ in DOCS:
        own = words(text)
        gone = set()
        for i in range(len(own) - 49):
            if first[tuple(own[i : i + 50])] < doc_id:
                gone.update(range(i, i + 50))
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        row = found[doc_id]
        assert (row.n_words, row.n_removed, row.kept_sha256) == (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
        removed += len(gone)
    assert removed > 100


def test_language_model_counts_and_base_score(spark, tables):
    def tokens(text):
        return ["".join(c.lower() if c.isascii() else c for c in w) for w in words(text)] + [None]

    counts = Counter(t for doc_id, text, *_ in DOCS if fold(doc_id, 7) != 2 for t in tokens(text))
    total, types = sum(counts.values()), len(counts)
    found = by_id(queries.language_model_scores(spark, tables))
    for doc_id, text, *_ in DOCS:
        row, own = found[doc_id], tokens(text)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (fold(doc_id, 7) == 2, len(own), total)
        assert row.n_known == sum(counts[t] > 0 for t in own)
        base = sum(math.log10((counts[t] + 1) / (total + types + 1)) for t in own)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_page_texts(spark, tables):
    found = by_id(queries.page_texts(spark, tables), "page_id")
    # Menu gone, references decoded, one space for white space.
    assert found[1].text == "Ä & b\n" + " ".join(TEXTS[0].split())
    assert (found[1].url, found[1].n_chars, found[2].text, found[2].n_chars) == ("a", len(found[1].text), "", 0)


def test_document_shards(spark, tables):
    found = by_id(queries.document_shards(spark, tables))
    slots = defaultdict(list)
    for doc_id, text, *_ in DOCS:
        row, data = found[doc_id], (text or "").encode()
        assert (row["size"], row.text_crc32, row.law) == (len(data) + 1, zlib.crc32(data), "key")
        assert 0 <= row.shard < 8 and row.grown_shard in (row.shard, 8)
        slots[row.shard].append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_document_quality(spark, tables):
    found = by_id(queries.document_quality(spark, tables))
    for doc_id, text, *_ in DOCS:
        own, row = words(text), found[doc_id]
        windows = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        often = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        expected = (len(own), sum(map(len, own)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(own) < 50 or 100 * len(repeated) > 50 * len(own))
        assert not (row.base_failed and row.kept)


def test_toxicity_scores(spark, tables):
    found = by_id(queries.toxicity_scores(spark, tables))
    assert set(found) == {i for i, *_ in DOCS}
    for doc_id, row in found.items():
        assert row.held_out == (fold(doc_id, 5) == 0) and 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)


def test_source_mix(spark, tables):
    found = by_id(queries.source_mix(spark, tables))
    sizes, taken, targets = Counter(), Counter(), {}
    for doc_id, text, _, source in DOCS:
        row = found[doc_id]
        assert row["size"] == len(words(text)) and row.taken in (0, row["size"], 2 * row["size"])
        sizes[source] += row["size"]
        taken[source] += row.taken
        targets[source] = row.target
    assert all(found[doc_id].source_size == sizes[source] for doc_id, _, _, source in DOCS)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    # To the nearest document, for each copy.
    assert all(abs(taken[s] - targets[s]) <= 3000 and targets[s] <= 2 * sizes[s] for s in sizes)


def test_near_duplicate_groups(spark, tables):
    found = by_id(queries.near_duplicate_groups(spark, tables))
    copies = [i for i, text, *_ in DOCS if text == PASSAGE]
    assert len(found) == len(DOCS) and len({found[i].group_id for i in copies}) == 1
    assert len({found[i].group_id for i, *_ in DOCS[:69]}) == 69
