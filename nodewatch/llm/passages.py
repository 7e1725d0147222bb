"""Remove passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the text's bytes; where its upper bits are zero, a chunk
ends after the current word.  The cuts depend on the nearby text only, so an
insertion shifts no later chunk.  From each chunk on, as many chunks as make
``min_words`` words are a passage, compared by digest.  The document with the
least key holds the original, and the others lose the passage.  So every word
taken out stands in a passage of that length that one other document has as a
whole; shorter repeats, such as common phrases next to each other, stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nodewatch.llm.corpus import row_key, text_slices
from nodewatch.llm.shingles import mixed, power_tables, word_hashes, word_starts
from nodewatch.sources.tables import read_table

_U = np.uint64
#: One random 64-bit number per byte value.
GEAR = mixed(np.arange(1, 257, dtype=_U) * _U(0x632BE59BD9B4E019))
#: Four bits of shift per byte: the hash sees the last 16 bytes.
GEAR_SHIFT = 4
#: A word is the last of its chunk with a chance of about one in ``WORDS_A_CHUNK``.
WORDS_A_CHUNK = 4
#: A chunk is cut after so many words, as text that repeats one word may have no other cut.
MOST_WORDS = 32


def gear_hash(data: np.ndarray) -> np.ndarray:
    """The rolling hash after each byte: h = (h << 4) + gear[byte], for all positions at once."""
    rolled = GEAR[data]
    for width in (1, 2, 4, 8):
        rolled[width:] = rolled[width:] + (rolled[:-width] << _U(GEAR_SHIFT * width))
    return rolled


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts' chunks: row, first byte in its text, words and digest."""
    words, first = word_hashes(data, offsets)
    if not len(words):
        return (np.zeros(0, np.int64),) * 4
    starts = word_starts(data, offsets)
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(counts)), counts)
    # The hash at a word's first byte decides whether the word begins a chunk.
    cut = (gear_hash(data)[starts] >> _U(48)) % _U(WORDS_A_CHUNK) == 0
    cut &= starts - offsets[owner] >= 64 // GEAR_SHIFT  # before, it has seen other texts
    cut[first[:-1][counts > 0]] = True
    place = np.arange(len(words)) - np.maximum.accumulate(np.where(cut, np.arange(len(words)), 0))
    heads = np.flatnonzero(place % MOST_WORDS == 0)
    sizes = np.diff(np.append(heads, len(words)))
    place = np.arange(len(words)) - np.repeat(heads, sizes)
    total = np.add.reduceat(mixed(words + place.astype(_U) * _U(0x9E3779B97F4A7C15)), heads)
    digest = mixed(total + sizes.astype(_U)).view(np.int64)
    return owner[heads], starts[heads] - offsets[owner[heads]], sizes, digest


def windows(owner: np.ndarray, sizes: np.ndarray, digest: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of chunks with ``min_words`` words or barely more: first chunk, chunk after the last, digest."""
    total = np.append(0, np.cumsum(sizes))
    stop = np.searchsorted(total, total[:-1] + min_words)
    first = np.flatnonzero(stop <= np.searchsorted(owner, owner, "right"))
    stop = stop[first]
    power, inverse = power_tables(len(digest))
    sums = np.append(_U(0), np.cumsum(digest.view(_U) * power[: len(digest)]))
    return first, stop, mixed((sums[stop] - sums[first]) * inverse[first] + (stop - first).astype(_U)).view(np.int64)


def _passage_table(docs: DataFrame, min_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("row").to_numpy()
            for row, _, data, offsets in text_slices(batch.column("text")):
                owner, _, sizes, digest = chunks(data, offsets)
                first, _, digest = windows(owner, sizes, digest, min_words)
                place = first - np.searchsorted(owner, owner[first])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digest), pa.array(keys[row + owner[first]]), pa.array(place.astype(np.int32))], ["digest", "row", "place"])

    return docs.select(row_key().alias("row"), "text").mapInArrow(run, "digest long, row long, place int")


def _repeats(table: DataFrame) -> DataFrame:
    """(row, place) of the passages whose original another document holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, holder = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            d, row = batch.column("digest").to_numpy(), batch.column("row").to_numpy()
            new = np.concatenate([[digest is None or d[0] != digest], d[1:] != d[:-1]])
            at = np.maximum.accumulate(np.where(new, np.arange(len(d)), -1))
            holders = np.where(at >= 0, row[at], holder)
            digest, holder = d[-1], holders[-1]
            apart = pa.array(holders != row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").filter(apart), batch.column("place").filter(apart)], ["row", "place"])

    together = table.repartition("digest").sortWithinPartitions("digest", "row")
    return together.mapInArrow(run, "row long, place int")


def _cut(text: bytes, starts: np.ndarray, covered: np.ndarray) -> tuple[bytes, list[dict]]:
    """The text without its covered chunks, and the spans taken out, in bytes."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))
    bounds = np.append(starts, len(text))[edges].tolist()
    spans = [{"start": start, "stop": stop} for start, stop in zip(bounds[::2], bounds[1::2])]
    return b"".join(text[a:b] for a, b in zip([0, *bounds[1::2]], [*bounds[::2], len(text)])), spans


def without_repeated_passages(docs: DataFrame, min_words: int = 30) -> DataFrame:
    """``docs`` with repeated passages cut from their texts, and the column removed_spans.

    All rows and columns stay.  removed_spans lists what was cut, as byte ranges
    of the original text; a column of this name in ``docs`` is replaced.  Texts
    without long repeats, null and empty ones included, stay as they are.  Rows
    with equal doc_id and text count as one document, so neither loses text to
    the other; repeats within one document stay.  An empty table stays empty.
    """
    docs = docs.drop("removed_spans")
    found = _repeats(_passage_table(docs, min_words)).groupBy("row").agg(F.collect_list("place").alias("places"))
    joined = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("given"), row_key().alias("row")).join(found, "row", "left")
    bounds = T.StructType().add("start", "long").add("stop", "long")
    schema = T.StructType([*docs.schema.fields, T.StructField("removed_spans", T.ArrayType(bounds))])
    names, at = docs.columns, docs.columns.index("text")
    span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            arrays, places = batch.column("given").flatten(), batch.column("places")
            for row, last, data, offsets in text_slices(arrays[at]):
                owner, starts, sizes, digest = chunks(data, offsets)
                first, stop, _ = windows(owner, sizes, digest, min_words)
                ends = np.zeros(len(owner), np.int64)
                ends[first] = stop
                parts = np.searchsorted(owner, np.arange(last - row + 1))
                for i, text in enumerate(arrays[at].slice(row, last - row).to_pylist()):
                    spans: list[dict] = []
                    if places[row + i].is_valid:
                        repeated, count = places[row + i].values.to_numpy(), parts[i + 1] - parts[i]
                        # One more passage is open from its first chunk on, one less after its last.
                        opened, closed = (np.bincount(x, minlength=count + 1) for x in (repeated, ends[repeated + parts[i]] - parts[i]))
                        covered = np.cumsum(opened - closed)[:count] > 0
                        left, spans = _cut(data[offsets[i] : offsets[i + 1]].tobytes(), starts[parts[i] : parts[i + 1]], covered)
                        text = left.decode()
                    texts.append(text)
                    removed.append(spans)
            arrays[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(removed, span)], [*names, "removed_spans"])

    return joined.select("given", "places").mapInArrow(run, schema)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that another document holds already."""
    return without_repeated_passages(read_table(spark, data_dir, "documents"))
