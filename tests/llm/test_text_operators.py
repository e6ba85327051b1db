"""The text operators against brute-force versions on small rows made up here, odd ones
included: nulls, empty and very long texts, repeated rows, extra columns, no rows."""

import json
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import language_model, near_duplicates, toxicity
from quarry.llm.fingerprints import add_fingerprints, common_in_order, likeness
from quarry.llm.main_text import extract_main_text, main_text
from quarry.llm.mixing import mix, route, source_targets
from quarry.llm.packing import pack
from quarry.llm.quality import judge_quality, keep_good
from quarry.llm.repeated_passages import remove_repeated_passages
from quarry.llm.sharding import shard_documents
from quarry.llm.words import hash_spans, run_hashes, text_blocks, word_spans

SCHEMA = "doc_id long, text string, n_words string, slot int, place string"


def prose(seed: int, n: int, vocabulary: int = 5000) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"w{i}" for i in rng.integers(0, vocabulary, n))


PASSAGE = prose(1, 60)
TEXTS = [
    (1, PASSAGE + " " + prose(2, 40)),
    (2, prose(3, 30) + "\n" + PASSAGE + "\t" + prose(4, 30)),
    (3, PASSAGE + " " + prose(2, 40)),
    (3, PASSAGE + " " + prose(2, 40)),
    (4, None),
    (5, ""),
    (6, " \n "),
    (7, "é日本 ünï wörd " * 30),
    (8, "long " * 40_000),
    (9, "x" * 100_000),
    (None, PASSAGE),
    (None, "no id"),
    (10, prose(5, 49)),
    (11, prose(5, 49)),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", 7, None) for i, t in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return (text or "").encode().split()


def test_words_and_runs_are_hashed_by_content():
    texts = pa.array(["a bb  ccc\n", None, "", "a bb ccc", "z" * 1000 + " a"])
    (block,) = text_blocks(texts)
    starts, ends, first = word_spans(block)
    found = [block.data[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
    assert found == [w for t in texts.to_pylist() for w in words_of(t)]
    assert np.diff(first).tolist() == [3, 0, 0, 3, 2]
    hashes = hash_spans(block.data, starts, ends)
    assert len(set(hashes.tolist())) == len(set(found))
    for length in (1, 2, 3, 5):
        runs = run_hashes(hashes, length)
        expected = [tuple(found[i : i + length]) for i in range(len(found) - length + 1)]
        assert len(set(runs.tolist())) == len(set(expected)) == len(set(zip(runs.tolist(), expected, strict=True)))


def test_packing_keeps_every_token_once_and_fills_sequences(docs, no_docs, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = pack(docs.repartition(2), path, capacity=64).collect()
    texts = Counter(tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for _, t in TEXTS)
    rebuilt, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.token_ids, "<u4").tolist()
        assert len(ids) == p.length
        rebuilt[p.doc_id].append((p.start, ids, p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length))
    assert sum(len(t) * n for t, n in texts.items()) == sum(p.length for p in pieces)
    for i in (1, 2, 7, 8, 9):
        parts = sorted(rebuilt[i])
        assert tuple(x for _, ids, _ in parts for x in ids) in texts
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0
    assert sum(sum(n for _, n in s) < 64 for s in sequences.values()) <= 2 * 6
    assert pack(no_docs, path).count() == 0
    # A made-up vocabulary whose merges are out of order.
    other = tmp_path / "other.json"
    other.write_text(json.dumps({"model": {"vocab": {"ab": 5, "cd": 4}, "merges": ["a b", "c d"]}}))
    with pytest.raises(Exception, match="order"):
        pack(docs, str(other)).collect()


def test_packing_gives_control_tokens_in_texts_their_ids(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Made up: texts that spell out the tokenizer's control token, or nearly.
    texts = ["a  <|endoftext|> b", "<|endoftext|>", "ends in <|endof", "text|> begins", "", "é<|endoftext|><|endoftext|>\n\n x", "plain"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = defaultdict(list)
    for p in sorted(pack(rows, path).collect(), key=lambda p: p.start):
        found[p.doc_id] += np.frombuffer(p.token_ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(path)
    assert found == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    assert found[1] == [tokenizer.token_to_id("<|endoftext|>"), 1]


def test_repeated_passages_match_brute_force(docs, no_docs):
    def key(i):
        return 2**63 - 1 if i is None else i

    first = {}
    for i, t in TEXTS:
        w = words_of(t)
        for j in range(len(w) - 49):
            k = tuple(w[j : j + 50])
            first[k] = min(first.get(k, 2**64), key(i))
    expected = Counter()
    for i, t in TEXTS:
        w = words_of(t)
        gone = np.zeros(len(w), bool)
        for j in range(len(w) - 49):
            if first[tuple(w[j : j + 50])] < key(i):
                gone[j : j + 50] = True
        expected[i, len(w), int(gone.sum()), b" ".join(x for x, g in zip(w, gone, strict=True) if not g)] += 1
    rows = remove_repeated_passages(docs, carry=["n_words"]).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, b" ".join(words_of(r.text))) for r in rows) == expected
    assert {r.carried.n_words for r in rows} == {"clash"}
    assert remove_repeated_passages(no_docs).count() == 0


def test_near_duplicates_are_grouped(spark, no_docs):
    base = prose(10, 300).split()
    edited = [[*base[:i], "changed", *base[i + 1 :]] for i in range(10, 290, 7)]
    rows = [(0, " ".join(base)), (1, " ".join(base))] + [(2 + i, " ".join(t)) for i, t in enumerate(edited)]
    half = [(100 + i, " ".join(base[:150]) + " " + prose(50 + i, 150)) for i in range(20)]
    others = [(200 + i, prose(100 + i, 3 + 20 * i)) for i in range(20)]
    odd = [(300, None), (301, ""), (None, "only one like this"), (302, "only one like this"), (303, "long " * 50_000)]
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows + half + others + odd, "doc_id long, text string"))
    group = {r.doc_id: (r.group_id, r.group_size) for r in found.collect()}
    assert {group[i] for i, _ in rows} == {(0, len(rows))}
    assert all(group[i] == (i, 1) for i, _ in half + others)
    assert group[300] == group[301] == (300, 2) and group[None] == group[302] == (302, 2) and group[303] == (303, 1)
    assert near_duplicates.group_near_duplicates(no_docs).count() == 0


def test_texts_near_the_threshold_are_compared_exactly(spark):
    rows, expected = [], {}
    for n in range(30):
        base = prose(1000 + n, 404).split()  # 400 shingles, of which a new tail replaces some
        swapped = 36 + n % 16
        rows += [(2 * n, " ".join(base)), (2 * n + 1, " ".join(base[:-swapped] + [f"new{i}" for i in range(swapped)]))]
        expected[2 * n + 1] = 2 * n if (400 - swapped) / (400 + swapped) >= 0.8 else 2 * n + 1
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(set(expected.values()) & set(expected)) > 5
    assert {r.doc_id: r.group_id for r in found if r.doc_id % 2} == expected


def test_dart_signatures_estimate_weighted_similarity():
    base = prose(20, 400).split()
    texts = [" ".join(base), " ".join(base[:300] + prose(21, 100).split()), " ".join(base[:100])]
    (block,) = text_blocks(pa.array(texts))
    marks = near_duplicates.signatures(block)
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    for i, j in ((0, 1), (0, 2), (1, 2)):
        exact = len(sets[i] & sets[j]) / len(sets[i] | sets[j])
        assert abs((marks[i] == marks[j]).mean() - exact) < 0.12


def test_blocks_of_a_bucket_link_all_similar_components():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 256, (3, near_duplicates.COORDINATES), dtype=np.uint8)
    marks = [base[i % 3].tobytes() for i in range(12)]
    rows = pa.table({"component": range(12), "side": [i % 2 for i in range(12)], "signature": pa.array(marks, pa.binary()), "shingles": pa.array([b""] * 12, pa.binary())})
    links = near_duplicates._compare(rows, 0.8).to_pylist()
    assert len(links) == 9 and all(x["a"] % 3 == x["b"] % 3 for x in links)


def test_language_model(docs, no_docs, spark):
    learn = F.col("doc_id") != 1
    scored = language_model.score_texts(docs, learn).collect()
    counts = Counter(w for i, t in TEXTS if i not in (1, None) for w in [*map(bytes.lower, words_of(t)), None])
    total, types = sum(counts.values()), len(counts)
    texts = defaultdict(set)
    for i, t in TEXTS:
        w = [*map(bytes.lower, words_of(t)), None]
        base = sum(np.log10((counts[x] + 1) / (total + types + 1)) for x in w)
        texts[i].add((len(w), sum(counts[x] > 0 for x in w), total, round(base, 4)))
    assert len(scored) == len(TEXTS)
    for r in scored:
        assert (r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) in texts[r.doc_id]
        assert r.score < 0
        if r.doc_id == 1:  # its copies were learnt
            assert r.score > r.base_score / 2
    assert language_model.score_texts(no_docs, learn).count() == 0


def test_next_word_chances_add_up_to_less_than_one():
    texts = pa.array(["a b a c", "a b b", "c a b"])
    tokens = language_model.read_tokens(texts, 3)
    words, pairs = np.bincount(tokens.words), np.bincount(tokens.pairs)
    automaton = language_model.Automaton(tokens, words, pairs, words.sum() + len(words) + 1.0)
    for state in range(len(words)):
        chances = [
            10 ** automaton.arcs.get(state * len(words) + w, automaton.failure[state] + automaton.root[w])
            for w in range(len(words))
        ]
        assert 0.5 < sum(chances) < 1


def test_fingerprints(docs, spark):
    rows = add_fingerprints(docs.select("doc_id", "text", "slot"), {"mark": "text"}).collect()
    assert rows[0].slot == 7 and "text" not in rows[0]
    by_text = {t or "": r.mark for (_, t), r in zip(TEXTS, rows, strict=True)}
    assert rows[0].mark == rows[2].mark and by_text[""] == ""
    a, b = prose(30, 400), prose(31, 400)
    pair = spark.createDataFrame([(a, a[: len(a) // 2] + b[: len(b) // 2], b)], "a string, mixed string, b string")
    marks = add_fingerprints(pair, {"x": "a", "y": "mixed", "z": "b"}).first()
    assert likeness(marks.x, marks.x) == 1 and likeness("", marks.x) == 0
    assert 0.3 < likeness(marks.x, marks.y) < 0.7 and likeness(marks.x, marks.z) < 0.1


def test_fingerprints_show_a_short_passage_that_long_texts_share(spark):
    a, b, passage = prose(32, 20_000), prose(33, 20_000), prose(34, 70)
    at = len(a) // 2
    texts = spark.createDataFrame([(a + passage, passage + b, a[:at] + "!" + a[at:])], "a string, b string, edited string")
    marks = add_fingerprints(texts, {"x": "a", "y": "b", "z": "edited"}).first()
    assert 0 < likeness(marks.x, marks.y) < 0.01
    assert 0.99 < likeness(marks.x, marks.z) < 1


@pytest.mark.parametrize(("n", "m", "values"), [(60, 80, 1000), (60, 80, 9), (300, 5000, 2), (50, 50, 1), (0, 5, 2)])
def test_common_order_matches_brute_force(n, m, values):
    rng = np.random.default_rng(n + values)
    x, y = rng.integers(0, values, n).astype(np.uint32), rng.integers(0, values, m).astype(np.uint32)
    lengths = [0] * (m + 1)
    for value in x:
        before = lengths[:]
        for j in range(m):
            lengths[j + 1] = before[j] + 1 if value == y[j] else max(before[j + 1], lengths[j])
    assert common_in_order(x, y) == lengths[m]


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header><a href="/">Home</a></header><div class="cookie-notice"><p>We and the others use cookies for all of the
things that you do on this site, as it is the way of the web and of the world.</p></div><script>var x = "<p>no</p>";</script>
<main><h1>A &amp; B</h1><p>The first paragraph of the text is long enough to be judged by the words that are in it,
and has <a href=x>a link</a>&nbsp;too.<p>Short.</p><!-- <p>hidden</p> --><form><p>Your name</p></form>
<section id="comments"><p>Nice one!</p></section></main><aside>Read more</aside><footer>&copy; us</footer></body></html>"""


def test_main_text(spark):
    expected = (
        "A & B\nThe first paragraph of the text is long enough to be judged by the words that are in it, "
        "and has a link too.\nShort."
    )
    assert main_text(PAGE) == expected
    assert main_text("<p>just this") == "just this" and main_text("") == main_text("<nav>a</nav>") == ""
    pages = spark.createDataFrame([(1, None, PAGE), (None, "u", None), (2, "v", "<p>" + "a<b" * 50_000)], "page_id long, url string, html string")
    rows = extract_main_text(pages).collect()
    assert [r.text for r in rows[:2]] == [expected, ""] and len(rows) == 3


def test_an_article_of_short_blocks_is_kept():
    article = "<article><h1>Notes</h1><p>First of all.</p><p><a href=x>Ann</a></p><section><p>Second.</p></section></article>"
    assert main_text(f"<p>Skip to content</p>{article}<div>By us</div>") == "Notes\nFirst of all.\nAnn\nSecond."
    assert main_text("<p>One.</p><p><a href=x>Ann</a></p><p>Two.</p>") == "One.\nTwo."
    long = "<section><p>" + "This is the text of the page and it is long enough. " * 3 + "</p></section>"
    page = f"<article>{long}<section><p>Short.</p></section></article><p>Skip to content</p>"
    assert main_text(page).endswith("enough.\nShort.")


@pytest.mark.parametrize("start", [
    "<html><head><title>T</title><meta charset=utf-8><style>p{}</style><body>",
    "<head><title>T</title><link href=x>",
    "<head><title>T</title></head><svg class='icon' />",
    "<svg/><svg><text>drawn</text></svg>",
    "<iframe src=x>",
    "<select><!-- no end -->",
])
def test_hidden_elements_without_an_end_leave_the_page(start):
    assert main_text(f"{start}<p>One.</p><svg><text>drawn</text></svg><p>Two.</p>") == "One.\nTwo."
    assert main_text(f"{start}<p>One.</p><script>var x = '<p>no</p>'") == "One."


def test_many_unclosed_elements_are_read_in_one_pass():
    assert main_text("<svg>" * 100_000 + "<p>One.") == "One."


def test_shards_have_dense_slots_and_grow_without_moves(docs, no_docs, spark):
    many = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    rows = shard_documents(many, {0: 1.0, 1: 1.0, 2: 2.0}, added={3: 1.0}).collect()
    for shard, share in ((0, 0.25), (1, 0.25), (2, 0.5)):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and abs(len(slots) / 5000 - share) < 0.03
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {3} and {r.size for r in rows} == {3}
    odd = shard_documents(docs, {0: 1.0}).collect()
    assert sorted(r.slot for r in odd) == list(range(len(TEXTS)))
    assert shard_documents(no_docs, {0: 1.0, 1: 1.0}).count() == 0


def test_quality_measures_match_brute_force(docs, no_docs):
    rows = Counter(
        (r.doc_id, r.n_words, r.word_chars, r.n_repeat_words, r.base_failed) for r in judge_quality(docs).collect()
    )
    expected = Counter()
    for i, t in TEXTS:
        w = [x.decode() for x in words_of(t)]
        seen = Counter(zip(w, w[1:], w[2:], strict=False))
        again = np.zeros(len(w), bool)
        for j in range(len(w) - 2):
            again[j : j + 3] |= seen[tuple(w[j : j + 3])] > 1
        failed = len(w) < 50 or again.sum() > 0.5 * len(w)
        expected[i, len(w), sum(map(len, w)), int(again.sum()), bool(failed)] += 1
    assert rows == expected
    assert keep_good(docs).columns == docs.columns and keep_good(no_docs).count() == 0


def test_quality_rules_keep_prose_and_drop_junk(spark):
    good = "The house of the old man is on the hill and it was built by his father in a single year.\n" + prose(40, 40)
    texts = [good + " of the and" * 1, good.upper(), good.replace(" ", " ### "), "buy now " * 50]
    kept = keep_good(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [r.text for r in kept] == texts[:1]


LONG = "This is the story of the town and of all that was said in it by the people who were there."


@pytest.mark.parametrize("html, expected", [
    (f"<header><h1>Site</h1></header><article><header><h1>News</h1><p>By Ann, 3 May</p></header><p>{LONG}</p></article>", f"News\n{LONG}"),
    (f"<article><div class='article-header'><h2>News</h2></div><p>{LONG}</p></article>", f"News\n{LONG}"),
    (f"<article><div class='ad header'><h2>Buy</h2></div><p>{LONG}</p></article>", LONG),
    (f"<article><p>{LONG}</p><button type=button>Play</button><p>{LONG}</p></article>", f"{LONG}\n{LONG}"),
    (f"<article><p>{LONG}</p><ul><li><a href=a>One</a></li><li><a href=b>Two</a></li></ul></article>", f"{LONG}\nOne\nTwo"),
    (f"<article><p><a href=a>{LONG}</a></p><p>{LONG}</p></article>", f"{LONG}\n{LONG}"),
    (f"<article><p hidden>{LONG}</p><p>{LONG}</p><div class=x hidden=''><p>{LONG}</p></div></article>", LONG),
    (f"<article><p class='hidden gem' aria-hidden=false>{LONG} <span hidden>no</span>Yes.</p></article>", f"{LONG} Yes."),
    (f"<article><video src=x><p>Your browser is old.</p></video><p>{LONG}</p></article>", LONG),
    (f"<p>{LONG}</p><ul><li><a href=a>One</a></li></ul>", LONG),
])
def test_main_text_of_ordinary_pages(html, expected):
    assert main_text(html) == expected


def test_toxicity_generalizes(spark):
    # Made-up insults among made-up words.
    insults = ["blorp", "grunk", "zzat"]
    texts = [(i, prose(i, 60, 300) + (f" {insults[i // 4 % 3].title()}!" if i % 4 == 0 else ".")) for i in range(1200)]
    docs = spark.createDataFrame(texts + [(None, None), (5000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)] + [(7, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs.where("doc_id < 800"), labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    right = [(scores[i] >= 0.5) == (i % 4 == 0) for i in range(800, 1200)]
    assert np.mean(right) > 0.97 and scores[None] < 0.5 and scores[5000] < 0.5 and len(scores) == 1202
    empty = toxicity.learn_toxicity(docs.limit(0), labels.limit(0))
    assert {r.score < 0.5 for r in toxicity.score_toxicity(docs, empty).collect()} == {True}


def targets_by_hand(sizes, weights=(5, 2, 1), share=1.5, most=2):
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, targets = {s: weights[i % 3] for i, s in enumerate(ordered)}, {}
    while len(targets) < len(sizes):
        rest = [s for s in ordered if s not in targets]
        each = (share * sum(sizes.values()) - sum(targets.values())) / sum(weight[s] for s in rest)
        full = [s for s in rest if weight[s] * each > most * sizes[s]]
        targets |= {s: most * sizes[s] for s in full} or {s: weight[s] * each for s in rest}
    return targets


def test_targets_are_shared_by_weight(spark):
    rng = np.random.default_rng(8)
    for sizes in ({"a": 100, "b": 100, None: 100}, {f"s{i}": int(rng.zipf(1.5) % 10**6) for i in range(40)}, {"a": 0, "b": 7}):
        found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long"))
        assert {r.source: r.target for r in found.collect()} == pytest.approx(targets_by_hand(sizes))


def test_very_many_sources_are_mixed(spark):
    docs = spark.range(100_000).selectExpr("id AS doc_id", "array(concat('site', id div 2)) AS _place", "id AS _key", "'x' AS pattern")
    taken = mix(docs, F.col("_place"), F.col("doc_id") % 5 + 1)
    assert taken.columns == [*docs.columns, "taken_for"]
    size = F.col("doc_id") % 5 + 1
    total, took = taken.agg(F.sum(size), F.sum(size * F.size("taken_for"))).first()
    assert took == pytest.approx(1.5 * total, rel=0.05)
    assert taken.where("_key != doc_id or pattern != 'x' or size(array_except(taken_for, _place)) > 0").count() == 0


def test_mixing_meets_targets(spark, no_docs):
    flows = route({("a",): 50, ("a", "b"): 100}, {"a": 60, "b": 90}, 2)
    assert flows[("a",)] == {"a": 50} and sum(flows["a", "b"].values()) == 100
    rng = np.random.default_rng(3)
    rows = [(i, [["a"], ["b"], ["a", "b"], [None], []][i % 5], int(rng.integers(0, 50))) for i in range(2000)]
    docs = spark.createDataFrame(rows + [(None, None, 5)], "doc_id long, sources array<string>, size int")
    taken = mix(docs, F.col("sources"), F.col("size")).collect()
    again = mix(docs.repartition(3), F.col("sources"), F.col("size")).collect()
    assert {r.doc_id: r.taken_for for r in taken} == {r.doc_id: r.taken_for for r in again}
    sizes, got, supply = Counter(), Counter(), Counter()
    for r in taken:
        assert len(r.taken_for) <= 2 and set(r.taken_for) <= set(r.sources or [])
        supply[tuple(r.sources or [])] += r["size"]
        for s in r.sources or []:
            sizes[s] += r["size"]
        for s in r.taken_for:
            got[s] += r["size"]
    del supply[()]
    routed = Counter()
    for by_source in route(supply, targets_by_hand(sizes), 2).values():
        routed.update(by_source)
    assert all(abs(got[s] - routed[s]) < 200 for s in sizes)
    assert mix(no_docs, F.array("n_words"), F.lit(1)).count() == 0
