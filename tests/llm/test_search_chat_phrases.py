"""Lexical search, chat formatting and phrase mining against brute force on small rows
made up here, odd ones included."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import phrases, search
from quarry.llm.chat import format_conversations, formatted_text, learnt_text, read_turns
from quarry.llm.phrases import find_phrases
from quarry.llm.queries import conversation_digests
from quarry.llm.search import rank_documents


def prose(seed: int, n: int, vocabulary: int = 60) -> str:
    """Words of a skewed vocabulary between punctuation."""
    rng = np.random.default_rng(seed)
    words = np.minimum(rng.zipf(1.4, n), vocabulary)
    ends = rng.choice([" ", " ", " ", " ", ", ", ".\n", "  ", "\t"], n)
    return "".join(f"{'Wort' if w % 7 == 0 else 'é' if w % 5 == 0 else 'w'}{w}{e}" for w, e in zip(words, ends, strict=True))


TEXTS = [(i, prose(i, 5 + i * 7 % 90), "en" if i % 3 else None) for i in range(120)] + [
    (200, None, "en"), (201, "", None), (202, " ,. \n", "de"), (203, "w1 " * 30_000, "en"), (204, "x" * 100_000 + " w2", "de"),
    (205, prose(3, 26), "en"), (205, prose(3, 26), "en"), (None, prose(3, 26), "de"), (206, "日本語 w1 w1-w2 Ünï", "ja"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, lang, "clash", 5) for i, t, lang in TEXTS], "doc_id long, text string, lang string, word string, n int")


# ------------------------------------------------------------------ search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
ITEMS = [(i, prose(i + 500, 3 + i % 20)) for i in range(25)] + [
    (90, None), (91, ""), (92, "unheard"), (93, "W1 w1 w1"), (93, "é5 日本語"), (None, "w3-w4"), (94, TEXTS[3][1]), (94, TEXTS[3][1]),
]


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def ranking_by_hand(k):
    rows = [(i, Counter(terms(t))) for i, t, _ in TEXTS if terms(t)]
    n_docs, length = len(rows), sum(sum(c.values()) for _, c in rows)
    df = Counter(t for _, c in rows for t in c)
    found = []
    for item, text in {row for row in ITEMS}:
        scored = []
        for doc, counts in rows:
            m = 25 + 75 * sum(counts.values()) * n_docs // length
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                for t in terms(text) if t in counts
            )
            if score:
                scored.append((-score, doc is None, doc or 0))
        found += [(item, r, None if no_id else doc, -s) for r, (s, no_id, doc) in enumerate(sorted(scored)[:k], 1)]
    return found


@pytest.mark.parametrize("k", [1, 10, 1000])
def test_search_ranks_like_scoring_every_document(spark, docs, k):
    items = spark.createDataFrame(ITEMS, "item_id int, text string").withColumn("score", F.lit("clash"))
    found = rank_documents(docs.repartition(5), items, k)
    assert dict(found.dtypes) == {"item_id": "int", "rank": "int", "doc_id": "bigint", "score": "bigint"}
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(ranking_by_hand(k), key=repr)


def test_search_in_several_passes_and_without_rows(spark, docs, monkeypatch):
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    monkeypatch.setattr(search, "QUERY_BYTES", 1000)
    assert sorted(map(tuple, rank_documents(docs, items).collect()), key=repr) == sorted(ranking_by_hand(10), key=repr)
    assert rank_documents(docs.limit(0), items).count() == rank_documents(docs, items.limit(0)).count() == 0


def test_few_accumulators_give_the_exact_best():
    rng = np.random.default_rng(5)
    for _ in range(300):
        n, k = int(rng.integers(1, 60)), int(rng.integers(1, 8))
        lists, totals = [], np.zeros(n, int)
        for size in sorted(rng.integers(1, n + 1, rng.integers(0, 7)).tolist()):
            held, gains, weight = np.sort(rng.choice(n, size, replace=False)), rng.integers(1, 5, size), int(rng.integers(0, 9))
            lists.append((held, gains, weight, weight * int(gains.max())))
            totals[held] += weight * gains
        to_reach = int(rng.integers(0, 12))
        found, sums = search.accumulate(lists, n, k, to_reach)
        assert (totals[found] == sums).all()
        best = sorted(((-t, i) for i, t in enumerate(totals) if t >= max(1, to_reach)))[:k]
        assert sorted((-s, i) for i, s in zip(found.tolist(), sums.tolist(), strict=True))[:k] == best


# ------------------------------------------------------------------- chats

# Made-up turns; several spell the format's own marks.
MARKS = r"\### Assistant: </turn> ok"
CHATS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", MARKS), (1, 2, "assistant", MARKS),
    (2, 5, "assistant", "last"), (2, 1, "user", "a <b> c"), (2, 2, "user", None), (2, 3, "assistant", "<next>"), (2, 4, "assistant", "\n<turn user>\n"),
    (3, 0, None, r"<\turn x <\\/turn>" + "\n"), (3, 1, "a%3E<b>\n", "</turn>\n<turn x>"), (3, None, "user", "no place"),
    (4, 0, "user", ""), (4, 0, "user", ""), (4, 0, "assistant", "ü日本" * 20_000), (None, 1, "assistant", "$1 \\$2 <"), (5, 0, "user", "alone"),
]


def said():
    turns = defaultdict(list)
    for conv, turn, role, text in CHATS:
        turns[conv].append((turn is None, turn or 0, role or "", text or ""))
    return {conv: [(role, text) for *_, role, text in sorted(rows)] for conv, rows in turns.items()}


def test_chats_are_read_back_as_they_were_said(spark):
    turns = spark.createDataFrame([(*row, "clash") for row in CHATS], "conv_id long, turn int, role string, text string, segments string")
    formatted = format_conversations(turns.repartition(4)).select("*", formatted_text(F.col("segments")).alias("whole"))
    rows = formatted.select("conv_id", "whole", read_turns(F.col("whole")).alias("turns"), learnt_text(F.col("segments")).alias("learnt")).collect()
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in rows} == said()
    for row in rows:
        assert row["learnt"] == "".join(text for role, text in said()[row["conv_id"]] if role == "assistant")
        # One mark for each run of one role.
        roles = [role for role, _ in said()[row["conv_id"]]]
        assert row["whole"].count("</turn>\n") == sum(a != b for a, b in zip([None, *roles], roles, strict=False))
    plain = next(r["whole"] for r in rows if r["conv_id"] == 5)
    assert plain == "<turn user>alone</turn>\n"
    assert format_conversations(turns.limit(0)).count() == 0


def test_digests_of_chats(spark):
    turns = spark.createDataFrame(CHATS, "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: r for r in conversation_digests(turns).collect()}
    for conv, rows in said().items():
        row, learnt = found[conv], "".join(text for role, text in rows if role == "assistant")
        assert (row["n_turns"], row["loss_chars"]) == (len(rows), len(learnt))
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in rows).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(learnt.encode()).hexdigest()
        assert row["formatted_chars"] >= sum(len(t) for _, t in rows)


# ----------------------------------------------------------------- phrases

def phrases_by_hand(longest, at_least, best):
    counts = defaultdict(Counter)
    for _, text, lang in TEXTS:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, of in counts.items():
        kept = {p: c for p, c in of.items() if c >= at_least and len(p) > 1}
        around = Counter()
        for phrase, count in kept.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    around[phrase[i : i + size]] = max(around[phrase[i : i + size]], count)
        rows = []
        for phrase, a in kept.items():
            if 100 * around[phrase] >= 50 * a:
                continue
            cuts = [(10**6 * a * a // (of[phrase[:k]] * of[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            rows.append((-score, -a, " ".join(phrase).encode(), of[phrase[:k]], of[phrase[k:]]))
        n = sum(c for p, c in of.items() if len(p) == 1)
        found += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:best], 1)]
    return sorted(found)


@pytest.mark.parametrize("longest, at_least, best", [(3, 10, 2000), (2, 3, 7), (4, 4, 2000)])
def test_phrases_are_those_counted_by_hand(docs, longest, at_least, best):
    found = find_phrases(docs.repartition(5), longest, at_least, best=best)
    expected = phrases_by_hand(longest, at_least, best)
    assert len(expected) > 10
    assert sorted(map(tuple, found.collect())) == expected


def test_phrases_with_few_numbers_and_small_tiles(docs, monkeypatch):
    by_hand = phrases_by_hand(2, 1, 10**6)
    words = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    rows = words.toArrow().to_batches()
    keys = {}
    for batch in phrases._count_words(iter(rows)):
        keys.update(zip(batch["w1"].to_pylist(), batch["word"].to_pylist(), strict=True))
    every = np.full(1 << (phrases.CELL_BITS - 6), -1)
    for numbered, held in ((0, 10**9), (7, 50), (64, 10**9)):
        chosen = np.array(list(keys)[:numbered], np.int64).reshape(-1, 1).view(np.uint64)
        hashes = phrases.run_hashes(chosen.ravel(), 1)
        table = phrases.Numbered(np.sort(hashes), np.argsort(hashes), chosen)
        monkeypatch.setattr(phrases, "HELD", held)
        counts = Counter()
        for batch in phrases._count_runs(iter(rows), 2, table, table, every):
            for a, b, n in zip(*(batch[c].to_pylist() for c in ("w1", "w2", "found")), strict=True):
                counts[keys[a], keys[b]] += n
        assert {(" ".join(p), c) for p, c in counts.items()} >= {(p, a) for lang, _, p, a, *_ in by_hand if lang == "ja"}
        assert sum(counts.values()) == sum(_pairs_in(t) for _, t, _ in TEXTS)


def _pairs_in(text):
    return sum(max(0, len(re.findall("[^ \t]+", piece)) - 1) for piece in re.split("[.,;:!?\n-\r]", text or ""))


def test_no_phrases_without_texts(docs):
    none = find_phrases(docs.limit(0))
    assert none.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"] and none.count() == 0
