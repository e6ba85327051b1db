"""Assign records to weighted shards by rendezvous hashing.

Each shard draws a number from the record's key, and the lowest draw wins. A new
shard only competes for records: it takes some for itself, in proportion to its
weight, and moves none between the others.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slots are numbered within (shard, bucket); the buckets' sizes then give the offsets.
SLOT_BUCKETS = 4096


def rendezvous_shard(key: Column, shards: Mapping[int, float]) -> Column:
    """The shard (an int) of each key. `shards` maps shard numbers to positive
    weights: a shard of weight 2 gets twice the records of one of weight 1. A
    null key is a key like any other."""
    if not shards or min(shards.values()) <= 0:
        raise ValueError("shards need positive weights")
    draws = []
    for shard, weight in sorted(shards.items()):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(2**53))
        draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def number_slots(records: DataFrame, shard: str = "shard", key: str = "doc_id") -> DataFrame:
    """Add `slot`: each shard's records numbered from 0 without gaps.

    No task sees a whole shard: records are numbered within hash buckets of the
    key, and each bucket starts where the ones before it end. Records with equal
    keys get slots in any order. `records` must give the same rows when read twice.
    """
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(SLOT_BUCKETS)).cast("int")
    before = Window.partitionBy("_shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # At most SLOT_BUCKETS rows a shard.
    offsets = (
        records.groupBy(F.col(shard).alias("_shard"), bucket.alias("_bucket"))
        .count()
        .select("_shard", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    )
    within = Window.partitionBy(shard, "_own_bucket").orderBy(key)
    numbered = records.withColumn("_own_bucket", bucket).withColumn("_row", F.row_number().over(within))
    joined = numbered.join(
        F.broadcast(offsets), (F.col(shard) == F.col("_shard")) & (F.col("_own_bucket") == F.col("_bucket"))
    )
    return joined.select(*(records[c] for c in records.columns), (F.col("_offset") + F.col("_row") - 1).alias("slot"))


def shard_documents(docs: DataFrame, shards: Mapping[int, float], added: Mapping[int, float] | None = None) -> DataFrame:
    """Place documents (doc_id, text) into weighted shards.

    One row per row of `docs`: doc_id, size (UTF-8 bytes of the text and 1 for its
    end), text_crc32, shard, slot (gapless from 0 within the shard), and
    grown_shard, where the document goes once the shards `added` exist. Only
    doc_id and the shards decide, so repeated rows stay together. A null text
    has no bytes; a null doc_id is an id like any other. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        rendezvous_shard(F.col("doc_id"), shards).alias("shard"),
        rendezvous_shard(F.col("doc_id"), {**shards, **(added or {})}).alias("grown_shard"),
    )
    return number_slots(placed).select("doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")
