"""Prepare a corpus for training, stage by stage: drop poor texts, keep one document
of each group of near duplicates, cut passages that repeat, mix the sources, and
pack what is left into token sequences.

Each stage reads what the one before wrote. All but the last keep the columns of
`documents` (doc_id, text and any others).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.mixing import mix
from quarry.llm.near_duplicates import group_near_duplicates
from quarry.llm.packing import pack
from quarry.llm.quality import keep_good
from quarry.llm.queries import WORD, default_tokenizer, documents
from quarry.llm.repeated_passages import remove_repeated_passages
from quarry.session import run_folder


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that break no quality rule. A null text is an empty one, and goes."""
    return keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the lowest doc_id; one
    without an id only if none has one. Rows with equal ids are compared like others."""
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = group_near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key"))["_key"]
    leaders = (
        keyed.select("_key", "doc_id").distinct()
        .join(groups.select(F.col("doc_id").alias("_key"), "group_id").distinct(), "_key")
        .groupBy("group_id").agg(first.alias("_key")).select("_key")
    )
    kept = keyed.join(leaders, "_key", "left_semi")
    # Rows equal in id and text have one key.
    kept = kept.withColumn("_copy", F.row_number().over(Window.partitionBy("_key").orderBy("_key")))
    return kept.where("_copy = 1").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 50 words that an earlier one has. A document
    may be left with an empty text; n_chars, if there, is counted anew."""
    others = [c for c in docs.columns if c != "text"]
    cut = remove_repeated_passages(docs, carry=others)
    count = {"n_chars": F.length("text").cast("long")}
    return cut.select(*(count.get(c, F.col("carried")[c]).alias(c) if c != "text" else F.col(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of a mix with half as many words again, in which the sources weigh
    5, 2, 1 in turn: a document that the mix takes twice is there twice."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    taken = mix(docs, F.array("source"), size)
    return taken.withColumn("taken_for", F.explode("taken_for")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, laid into sequences of 2048."""
    return pack(docs, default_tokenizer())


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table of a folder. What each stage but the
    last returns is written below the session's checkpoint folder."""
    folder = run_folder(spark, "corpus")
    docs = documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES[:-1], 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, sf_dir)
