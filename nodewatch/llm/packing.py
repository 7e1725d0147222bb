"""Pack tokenised documents into training sequences of a fixed capacity by length patterns.

Documents over the capacity are cut into full pieces and a rest.  The lengths'
histogram (as many numbers as the capacity, however large the corpus) is all
that the plan needs:

1. Lengths are rounded up to classes, and patterns of up to two classes that
   fill a sequence are enumerated.
2. Non-negative least squares fits how often each pattern repeats, so that the
   patterns together use up the histogram.  The counts are rounded down.
3. Each pattern is filled with the longest documents of its classes, and what
   room is left with the longest ones that fit; so are the residual documents.

A run of equal sequences is one step, so the plan stays small, and every piece
finds its place from its length and its number among the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from nodewatch.llm.bpe import default_tokenizer, encoded_texts, encoder_for, packed, read_specification
from nodewatch.llm.corpus import numbered
from nodewatch.session import written
from nodewatch.sources.tables import read_table

#: Classes of length per sequence, and the most documents in an enumerated pattern.
CLASSES, PATTERN_PARTS = 32, 2
_RANK_BITS = 40


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Cut every text's ids, closed by ``end_id``, into pieces of at most ``capacity`` ids."""
    specification = docs.sparkSession.sparkContext.broadcast(read_specification(tokenizer))
    end = packed([end_id])
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(specification.value)
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, ids in encoded_texts(batch, encoder):
                ids += end
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    part = ids[4 * start : 4 * (start + capacity)]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))], names)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


@lru_cache
def patterns(total: int = CLASSES, parts: int = PATTERN_PARTS) -> list[tuple[int, ...]]:
    """All falling rows of at most ``parts`` classes that sum to ``total``."""

    def rest(left: int, most: int, parts: int) -> Iterator[tuple[int, ...]]:
        if not left:
            yield ()
        elif parts:
            for first in range(min(left, most), 0, -1):
                for more in rest(left - first, first, parts - 1):
                    yield (first, *more)

    return list(rest(total, total, parts))


def non_negative_fit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 with the least |a x - b|, by growing the set of positive entries one by one."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(4 * a.shape[0]):
        gain = np.where(used, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= 1e-9 * max(1.0, b.max()):
            break
        used[gain.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            below = used & (best <= 0)
            if not below.any():
                break
            step = (x[below] / np.maximum(x[below] - best[below], 1e-300)).min()
            x += step * (best - x)
            used &= x > 1e-12 * max(1.0, b.max())
            x[~used] = 0
        x = best
    return x


def plan(histogram: np.ndarray) -> np.ndarray:
    """Places for all documents, by length; ``histogram[n]`` counts those of length n.

    Columns of the result: length, first number, copies in each sequence, first
    sequence, offset of the first copy.  Documents of a length take the places
    in the order of their numbers.
    """
    capacity = len(histogram) - 1
    left, taken = histogram.copy(), np.zeros_like(histogram)
    unit = capacity / CLASSES
    of_class = np.ceil(np.arange(capacity + 1) / unit).astype(int)
    wanted = np.bincount(of_class, weights=histogram, minlength=CLASSES + 1)[1:]
    choices = patterns()
    grid = np.array([np.bincount(p, minlength=CLASSES + 1)[1:] for p in choices], float).T
    repeats = non_negative_fit(grid, wanted)
    steps = [(choices[i], int(repeats[i])) for i in np.argsort([-p[0] for p in choices], kind="stable") if repeats[i] >= 1]
    places, sequence = [], 0

    def longest(most: int, least: int = 1) -> int:
        """The longest available length in a range, or 0."""
        fits = np.flatnonzero(left[least : most + 1] > 0)
        return int(fits[-1]) + least if len(fits) else 0

    def one_run(pattern: tuple[int, ...], most: int) -> int:
        """Fill equal sequences for as long as the chosen lengths last; returns how many."""
        nonlocal sequence
        room, chosen = capacity, []
        for part in pattern:
            n = longest(min(room, int(part * unit)), int((part - 1) * unit) + 1)
            if n:
                chosen.append((n, 1))
                left[n] -= 1
                room -= n
        while n := longest(room):
            copies = int(min(room // n, left[n]))
            chosen.append((n, copies))
            left[n] -= copies
            room -= n * copies
        uses: dict[int, int] = {}
        for n, copies in chosen:
            uses[n] = uses.get(n, 0) + copies
        if not uses:
            return most
        times = min(most, *(1 + int(left[n]) // c for n, c in uses.items()), most)
        offset = 0
        for n, copies in chosen:
            places.append((n, taken[n], copies, sequence, offset))
            taken[n] += copies * times
            offset += copies * n
        for n, c in uses.items():
            left[n] -= c * (times - 1)
        sequence += times
        return times

    for pattern, times in steps:
        while times > 0 and left.any():
            times -= one_run(pattern, times)
    while left.any():
        one_run((), int(left.sum()))
    return np.array(places, np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to a written table of pieces with a length of 1 to ``capacity``.

    An empty table gives an empty one.
    """
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        histogram[length] = count
    places = plan(histogram)
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    starts = (places[:, 0] << _RANK_BITS) + places[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "_number"))
            at = np.searchsorted(starts, (length << _RANK_BITS) + number, "right") - 1
            _, first, copies, sequence, offset = places[at].T
            turn, copy = np.divmod(number - first, copies)
            kept = [c for c in batch.schema.names if c != "_number"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sequence + turn), pa.array(offset + copy * length)],
                [*kept, "sequence_id", "offset"])

    ranked = numbered(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "_number")
    fields = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return ranked.select(*pieces.columns, "_number").mapInArrow(run, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity``.

    One row per piece: doc_id, piece (from 0), start (its document's ids before
    it), length, ids_crc32 (of the ids as little-endian 32-bit integers),
    sequence_id and offset.  ``end_id`` closes each document, so a null or empty
    text is a piece of length 1.  Repeated rows are packed like any other.
    """
    return pack_pieces(written(token_pieces(docs, tokenizer, capacity, end_id), "pieces"), capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of at most 4,096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer())
