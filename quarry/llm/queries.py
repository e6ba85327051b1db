"""The corpus jobs over a folder of tables: each reads its whole table, applies one
operator and reports a row per document, page or piece."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.chat import format_conversations, formatted_text, learnt_text, read_turns
from quarry.llm.language_model import score_texts
from quarry.llm.main_text import extract_main_text
from quarry.llm.mixing import mix, small, source_targets
from quarry.llm.near_duplicates import group_near_duplicates
from quarry.llm.packing import pack
from quarry.llm.phrases import find_phrases
from quarry.llm.quality import judge_quality
from quarry.llm.repeated_passages import remove_repeated_passages
from quarry.llm.search import rank_documents
from quarry.llm.sharding import shard_documents
from quarry.llm.toxicity import learn_toxicity, score_toxicity
from quarry.session import cut_lineage, table_path

WORD = r"[^ \t-\r]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: where each piece lies,
    with a checksum of its ids."""
    pieces = pack(documents(spark, tables_dir), default_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-identical documents that each document belongs to."""
    return group_near_duplicates(documents(spark, tables_dir))


def passage_free_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses to passages of 50 words that an earlier
    document has, with a digest of the words that stay."""
    kept = remove_repeated_passages(documents(spark, tables_dir))
    words = F.btrim(F.regexp_replace("text", r"[ \t-\r]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight equal shards, and where they go when there are nine."""
    placed = shard_documents(documents(spark, tables_dir), {shard: 1.0 for shard in range(8)}, added={8: 1.0})
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text measures of every document and whether its text is fit to keep."""
    judged = judge_quality(documents(spark, tables_dir))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *(c for c in judged.columns if c not in first))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources weigh 5, 2, 1
    in turn and no document is taken more than twice."""
    docs = documents(spark, tables_dir).select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    )
    docs = cut_lineage(docs)
    sizes = docs.groupBy("source").agg(F.sum("size").alias("size"))
    targets = source_targets(sizes).select(F.col("source").alias("of"), F.col("size").alias("source_size"), "target")
    taken = mix(docs, F.array("source"), F.col("size"))
    return taken.join(small(targets, "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.size("taken_for") * F.col("size")).alias("taken"), "source"
    )


def _fold(folds: int) -> Column:
    """A document's fold, by the CRC-32 of its id in decimal digits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of all documents under a bigram model of six sevenths of them;
    the others show how well it predicts new text."""
    scored = score_texts(documents(spark, tables_dir), learn=_fold(7) != 2)
    return scored.select("doc_id", (_fold(7) == 2).alias("held_out"), *scored.columns[2:])


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labels of four fifths of the
    documents; the others show how well it does on new text."""
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    model = learn_toxicity(docs.where(_fold(5) != 0), labels.where(_fold(5) != 0))
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def benchmark_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item: what may have leaked from it,
    or teach what it asks."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return rank_documents(documents(spark, tables_dir), items, 10)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Conversations as training text, summed up by what can be read back from it."""
    formatted = format_conversations(turns).select(
        "conv_id", formatted_text(F.col("segments")).alias("formatted"), learnt_text(F.col("segments")).alias("learnt")
    )
    said = formatted.select("*", read_turns(F.col("formatted")).alias("turns"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return said.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    found = find_phrases(documents(spark, tables_dir), best=2000)
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
