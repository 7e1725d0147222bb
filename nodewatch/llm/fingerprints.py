"""Threshold-scaled sketches of texts: every shingle hash below a fixed fraction of the range is kept.

A sketch grows with its text, so sketches of very unequal texts still tell how
much of the short one the long one contains, and the sketch of a union is the
union of sketches.  A text without a hash below the fraction keeps its least one.
Shingles are runs of 24 bytes, about four words; a shorter text is one shingle.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodewatch.llm.corpus import text_slices
from nodewatch.llm.shingles import byte_runs
from nodewatch.sources.tables import read_table

_U = np.uint64
SHINGLE_BYTES = 24
#: One shingle hash in so many is kept, as the upper 32 of its 64 bits; a text of 100 characters keeps about 20.
SCALE = 4
KEPT_BELOW = (1 << 32) // SCALE


def sketches(texts: pa.Array) -> list[np.ndarray]:
    """Each text's sketch in rising order; a null or empty text has an empty one."""
    out: list[np.ndarray] = []
    for first, last, data, offsets in text_slices(texts):
        values, owner = byte_runs(data, offsets, SHINGLE_BYTES)
        values >>= _U(32)
        starts = np.searchsorted(owner, np.arange(last - first + 1))
        filled = np.flatnonzero(np.diff(starts))
        least = np.full(last - first, KEPT_BELOW, _U)
        if len(filled):
            least[filled] = np.minimum.reduceat(values, starts[filled])
        keep = (values < _U(KEPT_BELOW)) | (values == least[owner])
        key = np.unique((owner[keep].astype(_U) << _U(32)) | values[keep])
        cuts = np.searchsorted(key, np.arange(1, last - first, dtype=_U) << _U(32))
        out.extend(np.split(key.astype(np.uint32), cuts))
    return out


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of two texts' shingles together."""
    both = np.union1d(a, b)
    below = both[both < KEPT_BELOW]
    return below if len(below) else both[:1]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity of two texts' shingles; 1 for two empty texts."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared) if len(a) or len(b) else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first text's shingles that the second one has; 1 for an empty first text."""
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a) if len(a) else 1.0


def in_text(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype("<u4")).decode()


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) per document, the sketch's 32-bit numbers in base64."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(map(in_text, sketches(batch.column("text"))), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint string")


def with_successors(docs: DataFrame) -> DataFrame:
    """Deal documents out so that each one's successor by doc_id follows it in its partition.

    Columns: bucket, extra, doc_id, text.  Buckets are ranges of ids; the first
    document of the next bucket comes again at the end of each one, marked extra,
    and the very first one at the end of the last.  Null ids come first; documents
    of one id follow each other by a hash of their texts.
    """
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("_at"), "doc_id", "text").withColumn("_lead", F.col("_at").cast("double"))
    cuts = ids.approxQuantile("_lead", [i / buckets for i in range(1, buckets)], 0.1 / buckets)
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    placed = Bucketizer(splits=splits, inputCol="_lead", outputCol="bucket").transform(ids) if cuts else ids.withColumn("bucket", F.lit(0.0))
    heads = placed.groupBy("bucket").agg(F.min("_at").alias("_at")).orderBy("bucket").collect()  # one row per bucket
    before = {row["_at"]: heads[i - 1]["bucket"] for i, row in enumerate(heads)}
    if not before:
        return placed.select("bucket", F.lit(False).alias("extra"), "doc_id", "text")
    earlier = docs.sparkSession.createDataFrame(list(before.items()), "_at long, _before double")
    own = placed.join(F.broadcast(earlier), "_at", "left")  # at most one row per bucket
    copies = F.array(F.struct("bucket", F.lit(False).alias("extra")), F.struct(F.col("_before").alias("bucket"), F.lit(True).alias("extra")))
    dealt = own.select(F.explode(F.filter(copies, lambda c: c["bucket"].isNotNull())).alias("to"), "_at", "doc_id", "text")
    return (dealt.select("to.bucket", "to.extra", "_at", "doc_id", "text").repartition("bucket")
            .sortWithinPartitions("bucket", "extra", "_at", F.xxhash64("text")).drop("_at"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited one, which ends like the next document begins.

    The last quarter of the characters (rounded down) gives way to as many from
    the start of the next document by doc_id, or to all of a shorter one; the
    first document follows the last.  Columns: doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next, the fingerprint's
    likeness to the edited text's and to the next document's.  Null texts count
    as empty; documents of one id stand in the order of a hash of their texts.
    """

    def rows(ids: list, texts: list[str]) -> pa.RecordBatch:
        """Results for all texts but the last, which only follows."""
        edited = []
        for text, following in zip(texts, texts[1:]):
            part = len(text) // 4
            edited.append(text[: len(text) - part] + following[:part])
        own, new = sketches(pa.array(texts, pa.large_string())), sketches(pa.array(edited, pa.large_string()))
        return pa.RecordBatch.from_arrays([
            pa.array(ids[:-1], pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            pa.array([in_text(s) for s in own[:-1]], pa.string()), pa.array([in_text(s) for s in new], pa.string()),
            pa.array([likeness(a, b) for a, b in zip(own, new)], pa.float64()),
            pa.array([likeness(a, b) for a, b in zip(own, own[1:])], pa.float64()),
        ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, ids, texts = None, [], []
        for batch in batches:
            column = batch.column("text")
            for first, last, _, _ in text_slices(column):
                size = last - first
                part = zip(*(batch.column(c).slice(first, size).to_pylist() for c in ("bucket", "extra", "doc_id", "text")))
                for now, extra, doc_id, text in part:
                    if now != bucket:
                        bucket, ids, texts, done = now, [], [], False
                    if done:
                        continue  # more documents with the first id of the next bucket
                    ids.append(doc_id)
                    texts.append(text or "")
                    if extra:
                        yield rows(ids, texts)
                        done = True
                if not done and len(texts) > 1:
                    yield rows(ids, texts)
                    ids, texts = ids[-1:], texts[-1:]

    return with_successors(docs.select("doc_id", "text")).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with likenesses."""
    return compare_with_edits(read_table(spark, data_dir, "documents"))
