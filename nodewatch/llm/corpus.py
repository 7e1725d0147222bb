"""Shared helpers of the corpus operators: stored tables and Arrow batches in bounded slices."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of text that one vectorised step handles; bounds the memory of a task whatever the batch holds.
SLICE_BYTES = 2_000_000
#: Documents in one vectorised step.
SLICE_DOCS = 4096


def stored_sorted(df: DataFrame, key: str, name: str, buckets: int) -> str:
    """Store ``df`` as a table in hash buckets of ``key``, each sorted by it; returns the table's name.

    Tables with as many buckets are joined by the key without a shuffle.  The
    caller drops the table.
    """
    table = f"{name}_{uuid.uuid4().hex}"
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).saveAsTable(table)
    return table


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as make it differ from all columns of ``df``."""
    while name.lower() in map(str.lower, df.columns):
        name = f"_{name}"
    return name


def row_key() -> F.Column:
    """A 64-bit key of a document row: rows equal in id and text share it."""
    return F.xxhash64("doc_id", "text")


def text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of rows of bounded size.

    Yields (first row, last row + 1, UTF-8 bytes, offsets); a null text counts
    as empty and a text over the bound gets a slice of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), first + SLICE_DOCS, len(texts))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def numbered(df: DataFrame, keys: list[str], spread: list[str], name: str) -> DataFrame:
    """Add ``name``: gapless row numbers from 0 within equal ``keys``, whatever share of the rows a key holds.

    Rows of a key are dealt over buckets by a hash of the ``spread`` columns and
    numbered there, after the rows of earlier buckets.  Rows that agree in
    ``spread`` are interchangeable.  ``df`` is read twice.
    """
    buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*spread), F.lit(buckets)))
    counts = dealt.groupBy(*keys, "_bucket").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*keys, "_bucket", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*spread)
    return (dealt.join(counts, [*keys, "_bucket"])
            .withColumn(name, F.row_number().over(inside) - 1 + F.col("_before")).drop("_bucket", "_before"))
