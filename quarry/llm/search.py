"""Find the documents that answer each query best.

Scores follow BM25 in whole numbers, so they are the same on every run. Only the
words of the queries are indexed: each document gives the queried words it has, with
their counts. Tasks then search their documents word by word, from the rarest word of a
query to the most common. A document gets an accumulator when one of its words comes
up. Once the words left could not lift a new document to the k best, no accumulators
are added, and common words are only looked up for the documents that have one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import hash_spans, lower_case, text_blocks, word_spans
from quarry.session import run_folder, save_table

#: So many bytes of queries are searched for at once; more take another pass over the documents.
QUERY_BYTES = 8 << 20
#: Documents that one task searches, at least: each task reports its own k best.
DOCUMENTS_A_TASK = 1 << 20
NO_ID = 2**63 - 1

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
NO_TERM = np.array([chr(b) < "\x80" and not chr(b).isalnum() for b in range(256)])


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The `k` best rows of `docs` (doc_id, text) for each row of `queries` (item_id,
    text): item_id, rank (from 1), doc_id, score.

    Only documents with a score above 0 count; equal scores are ranked by doc_id,
    null last. Null texts have no terms. Query rows that are equal are one query;
    different texts with one item_id are ranked each on their own. Documents with equal
    ids are ranked like others. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    asked = queries.select("item_id", F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // QUERY_BYTES + 1
    found = [
        _rank(texts, asked.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part), k).select("item_id", "rank", "doc_id", "score")
        for part in range(parts)
    ]
    return reduce(DataFrame.union, found)


def _rank(texts: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    spark = texts.sparkSession
    queries = asked.collect()
    hashed = [_terms(row["text"]) for row in queries]
    known = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashed]))
    postings = texts.mapInArrow(
        lambda batches: _index(batches, known), "doc_id long, n_terms long, terms array<int>, counts array<int>"
    )
    postings = save_table(postings, run_folder(spark, "postings"))
    n_docs, n_terms = postings.agg(F.count("*"), F.sum("n_terms")).first()
    holders = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    plan = []
    for terms in hashed:
        repeats = Counter(np.searchsorted(known, terms).tolist())
        rarest = sorted((t for t in repeats if t in holders), key=lambda t: (holders[t], t))
        weights = [repeats[t] * floor(1000 * log((2 * n_docs + 2) / (2 * holders[t] + 1))) for t in rarest]
        plan.append((rarest, weights))

    tasks = max(spark.sparkContext.defaultParallelism, n_docs // DOCUMENTS_A_TASK)
    best = postings.coalesce(tasks).mapInArrow(
        lambda batches: _search(batches, plan, len(known), n_docs, n_terms or 0, k), "item long, doc_id long, score long"
    )
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame(
        [(i, row["item_id"]) for i, row in enumerate(queries)], f"item long, item_id {dict(asked.dtypes)['item_id']}"
    )
    return ranked.join(names, "item")


def _terms(text: str) -> np.ndarray:
    """The hashed terms of one text, repeats included."""
    hashes = [np.zeros(0, np.uint64)]
    for block in text_blocks(pa.array([text])):
        lower = lower_case(block)
        starts, ends, _ = word_spans(lower, NO_TERM)
        hashes.append(hash_spans(lower.data, starts, ends))
    return np.concatenate(hashes)


def _index(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document that has terms: how many, and which of the `known` ones how often."""
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            lower = lower_case(block)
            starts, ends, first = word_spans(lower, NO_TERM)
            hashes = hash_spans(lower.data, starts, ends)
            term = np.searchsorted(known, hashes)
            queried = np.flatnonzero(known[np.minimum(term, len(known) - 1)] == hashes) if len(known) else np.zeros(0, int)
            row = np.searchsorted(first, queried, "right") - 1
            pairs, counts = np.unique(row * len(known) + term[queried], return_counts=True)
            n_terms = np.diff(first)
            filled = np.flatnonzero(n_terms)
            edges = np.searchsorted(pairs, np.append(filled, block.rows) * len(known))
            offsets = pa.array(edges, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(filled + block.first)),
                    pa.array(n_terms[filled], pa.int64()),
                    pa.ListArray.from_arrays(offsets, pa.array(pairs % max(1, len(known)), pa.int32())),
                    pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32())),
                ],
                names=["doc_id", "n_terms", "terms", "counts"],
            )


def _search(
    batches: Iterator[pa.RecordBatch], plan: Sequence[tuple], width: int, n_docs: int, n_terms: int, k: int
) -> Iterator[pa.RecordBatch]:
    """The k best documents of all batches for each query of the plan."""
    none = np.zeros(0, np.int64)
    best = [(none, none)] * len(plan)
    for batch in batches:
        ids = batch.column(0).fill_null(NO_ID).to_numpy()
        terms, counts = batch.column(2), batch.column(3).flatten().to_numpy().astype(np.int64)
        doc = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy())
        length = 25 + 75 * batch.column(1).to_numpy() * n_docs // n_terms
        gains = 1_000_000_000 * counts // (1000 * counts + 8 * length[doc])
        terms = terms.flatten().to_numpy()
        by_term = np.argsort(terms, kind="stable")
        edges = np.searchsorted(terms[by_term], np.arange(width + 1)).tolist()
        doc, gains = doc[by_term], gains[by_term]
        highest = [int(gains[a:b].max()) if b > a else 0 for a, b in zip(edges[:-1], edges[1:], strict=True)]
        for item, (rarest, weights) in enumerate(plan):
            lists = [
                (doc[edges[t] : edges[t + 1]], gains[edges[t] : edges[t + 1]], weight, weight * highest[t])
                for t, weight in zip(rarest, weights, strict=True) if edges[t + 1] > edges[t]
            ]
            top, scores = best[item]
            found, sums = accumulate(lists, len(ids), k, int(scores[-1]) if len(scores) == k else 0)
            top, scores = np.append(top, ids[found]), np.append(scores, sums)
            order = np.lexsort((top, -scores))[:k]
            best[item] = top[order], scores[order]
    if plan:
        ids = np.concatenate([top for top, _ in best])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.arange(len(plan)), [len(top) for top, _ in best])),
                pa.array(ids, mask=ids == NO_ID),
                pa.array(np.concatenate([scores for _, scores in best])),
            ],
            names=["item", "doc_id", "score"],
        )


def accumulate(lists: Sequence[tuple], n_docs: int, k: int, to_reach: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(documents, scores) among which are the k best of documents 0 to n_docs - 1 that
    score above 0 and at least `to_reach`.

    `lists` has (documents in order, gains, weight, highest weighted gain) of each term.
    """
    bounds = np.cumsum([0] + [bound for *_, bound in reversed(lists)])[::-1].tolist()
    totals, survivors = np.zeros(n_docs, np.int64), None
    for (docs, gains, weight, _), left in zip(lists, bounds[:-1], strict=True):
        # So far no document has more than what the terms behind can give.
        if survivors is None and left < max(to_reach, bounds[0] - left):
            if n_docs > k:
                to_reach = max(to_reach, int(np.partition(totals, n_docs - k)[n_docs - k]))
            if left < to_reach:
                survivors = np.flatnonzero(totals + left >= to_reach)
        if survivors is None:
            totals[docs] += weight * gains
        elif len(survivors):
            at = np.minimum(np.searchsorted(docs, survivors), len(docs) - 1)
            here = docs[at] == survivors
            totals[survivors[here]] += weight * gains[at[here]]
    if survivors is None:
        survivors = np.arange(n_docs)
    survivors = survivors[totals[survivors] >= max(1, to_reach)]
    if len(survivors) > k:
        enough = np.partition(totals[survivors], len(survivors) - k)[len(survivors) - k]
        survivors = survivors[totals[survivors] >= enough]
    return survivors, totals[survivors]
