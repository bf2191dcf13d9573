"""Put documents into training shards with jump consistent hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvial.llm.common import corpus_table, number_rows


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards - 1``, of a key.

    A key starts at shard 0 and jumps forward; each jump is drawn from a hash
    of the key and its present shard, and the last shard below ``shards`` is
    the answer. With one more shard a key either stays or moves into the new
    one, and a fair share of 1 / (shards + 1) of all keys moves. There is no
    ring or table to keep. A null key is a key like any other.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    start = F.struct(F.lit(-1).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))

    def jump(state: Column, _: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, state["next"]), 33) + 1
        further = F.floor((state["next"] + 1) * F.lit(float(2**31)) / draw)
        return F.when(state["next"] < shards,
                      F.struct(state["next"].alias("at"), further.cast("long").alias("next"))).otherwise(state)

    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda s: s["at"].cast("int"))


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """One row per document: its shard, its place there, and its shard after growth.

    ``size`` is the text's UTF-8 bytes plus 8 (a null text has none),
    ``slot`` is gapless from 0 in each shard, and ``grown_shard`` is the shard
    when one more is appended. Repeated ids share a shard but not a slot; an
    empty table gives no rows. Other columns of ``docs`` are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"))
    numbered = number_rows(rows, ["shard"], ["doc_id", "text_crc32", "size"], "slot")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards."""
    return shard_documents(corpus_table(spark, data_dir, "documents"))
