"""Assign records to weighted shards by rendezvous hashing.

Each shard draws an exponential waiting time from a hash of the record's key
and the shard's number, divided by its weight; the shortest wait takes the
record.  A shard gets records in proportion to its weight, and a new shard only
takes over the records for which its own wait is the shortest: no record moves
between old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nodewatch.llm.corpus import numbered
from nodewatch.sources.tables import read_table

#: What a record takes besides its text, in bytes.
RECORD_BYTES = 16


def rendezvous_shard(keys: Sequence[str], weights: Sequence[float]) -> Column:
    """The shard, from 0, of a record with these key columns.

    A null key counts as a value of its own, so records without keys share a shard.
    """
    def wait(shard: int) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(*keys, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((-F.log(draw) / F.lit(float(weights[shard]))).alias("wait"), F.lit(shard).alias("shard"))

    waits = [wait(shard) for shard in range(len(weights)) if weights[shard] > 0]
    return (F.least(*waits) if len(waits) > 1 else waits[0])["shard"]


def write_shards(df: DataFrame, keys: Sequence[str], weights: Sequence[float], path: str) -> None:
    """Write ``df`` as Parquet with one folder per shard; a large shard has several files."""
    df.withColumn("shard", rendezvous_shard(keys, weights)).write.partitionBy("shard").parquet(path)


def shard_ledger(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Where each document goes, and where it would go with one more shard of weight 1.

    Columns: doc_id, size (bytes of text plus 16), text_crc32, law (``key``: the
    id decides), shard, slot (gapless from 0 in the shard) and grown_shard.  A
    null text has no bytes.  Repeated ids share a shard and have slots of their own.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id", (F.octet_length(text) + F.lit(RECORD_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        rendezvous_shard(["doc_id"], weights).cast("int").alias("shard"),
        rendezvous_shard(["doc_id"], [*weights, 1.0]).cast("int").alias("grown_shard"))
    slots = numbered(placed, ["shard"], ["doc_id", "text_crc32", "size"], "slot")
    return slots.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of equal weight."""
    return shard_ledger(read_table(spark, data_dir, "documents"), [1.0] * 40)
