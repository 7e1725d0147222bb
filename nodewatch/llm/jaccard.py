"""Exact set-similarity self-join of documents by their word shingles.

Two documents link when their shingle sets have a Jaccard similarity of at
least ``percent`` / 100.  The join partitions the universe of shingles:

1. Set sizes fall into bands.  A linked pair of a band differs in at most H
   shingles, so if the hash range is cut into m > H segments, at least m - H
   segments hold the same subset in both sets.
2. Every set is indexed by the hash of each segment's subset.  Subsets of fewer
   than two shingles are left out: very common shingles make their lists long.
   If all equal segments of a pair were left out, neither set has more indexed
   segments than the shingles in which it can differ from a partner; such sets are indexed again on half as many segments, by
   each subset and all its one-deletion neighbours, where a pair must share a
   segment that differs in one shingle at most.
3. The number of segments of a band is the one with the least expected number
   of index rows, neighbourhoods included.
4. Sets that share an index entry meet at the entry's least set.  There, all
   pairs are compared exactly and only a spanning forest of the links is kept.
   A meeting of more than ``block`` sets is dealt out over pairs of blocks.

Equal sets are one node from the start.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodewatch.llm.components import component_roots
from nodewatch.llm.corpus import row_key, text_slices
from nodewatch.llm.shingles import HASH_BITS, mixed, segment_sums, set_digests, shingle_sets
from nodewatch.session import written
from nodewatch.sources.tables import read_table

_U = np.uint64
#: Ratio of a band's upper to its lower set size.
BAND_RATIO = 1.5
#: Bits of the filter that tells which documents' sets the comparison needs (512 KB however large the corpus).
FILTER_BITS = 1 << 22


def band_of(size: int) -> int:
    return int(math.log(size + 0.5) / math.log(BAND_RATIO))


def band_sizes(band: int) -> tuple[int, int]:
    """The least and the largest set size of a band."""
    low = max(1, math.ceil(BAND_RATIO**band - 0.5))
    return low, max(low, math.ceil(BAND_RATIO ** (band + 1) - 0.5) - 1)


def most_different(size: int, high: int, percent: int) -> int:
    """In how many shingles a set differs at most from one that it links with in a band of sizes up to ``high``.

    The smaller set of a pair names the band, so a set within the band may link
    with larger ones, and one above it only with smaller ones.
    """
    partner = high if size > high else size * 100 // percent
    return (100 - percent) * (size + partner) // (100 + percent)


@lru_cache(maxsize=None)
def band_plan(band: int, percent: int) -> tuple[int, int]:
    """(H, m) of a band: the most shingles in which a linked pair differs, and the number of segments."""
    low, high = band_sizes(band)
    most = (100 - percent) * high // percent
    if not most:
        return 0, 1

    def cost(m: int) -> float:
        total = 0.0
        for size in (low, (low + high) // 2, high, high * 100 // percent):
            full = 1 - math.exp(-size / m) * (1 + size / m)  # share of segments with two shingles or more
            spread = math.sqrt(max(m * full * (1 - full), 1e-9))
            poor = 0.5 * math.erfc((m * full - most_different(size, high, percent) - 0.5) / spread / math.sqrt(2))
            total += m * full + poor * (size + most / 2 + 1)
        return total

    step = max(1, most // 64)
    return most, min(range(most + 1, 3 * most + 4, step), key=cost)


def _segments(values: np.ndarray, m: np.ndarray | np.uint64) -> np.ndarray:
    """Which of ``m`` equal parts of the hash range holds each value; the upper 32 bits decide, so no product overflows."""
    return ((values >> _U(HASH_BITS - 32)) * m) >> _U(32)


def _neighbourhoods(values: np.ndarray, most: int, band: int) -> np.ndarray:
    """Index entries of one set on half the segments: every subset and what it is without one shingle."""
    m = most // 2 + 1
    segment = _segments(values, _U(m))
    starts = np.searchsorted(segment, np.arange(m + 1, dtype=_U))
    spread = mixed(values + _U(1))
    sums = segment_sums(spread, starts)
    label = mixed(np.arange(m, dtype=_U) + _U((band << 32) + (1 << 63)))
    return np.concatenate([mixed(sums + label), mixed(np.repeat(sums, np.diff(starts)) - spread + label[segment])])


def index_entries(sets: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(entry, row) of every index entry of a batch of sets."""
    sizes = np.diff(offsets)
    present = np.unique(sizes[sizes > 0])
    upper = np.array([band_of(int(n)) for n in present], np.int64)
    lower = np.array([band_of(-(-int(n) * percent // 100)) for n in present], np.int64)
    entries, rows = [], []
    for back in range(int((upper - lower).max(initial=0)) + 1):
        chosen = present[upper - back >= lower]
        bands = np.zeros(int(present.max(initial=0)) + 1, np.int64) - 1
        bands[chosen] = (upper - back)[upper - back >= lower]
        band = np.where(sizes > 0, bands[sizes], -1)
        plans = {int(b): band_plan(int(b), percent) for b in np.unique(band) if b >= 0}
        plans = {b: p for b, p in plans.items() if p[0]}  # without a difference only equal sets link
        if not plans:
            continue
        pick = np.flatnonzero(np.isin(band, list(plans)))
        m = np.array([plans[int(b)][1] for b in band[pick]], _U)
        most = np.array([plans[int(b)][0] for b in band[pick]])
        high = np.array([band_sizes(int(b))[1] for b in band[pick]])
        count = sizes[pick]
        owner = np.repeat(np.arange(len(pick)), count)
        at = np.arange(count.sum()) + np.repeat(offsets[pick] - np.concatenate([[0], np.cumsum(count)[:-1]]), count)
        values = sets[at]
        segment = _segments(values, m[owner])
        new = np.concatenate([[True], (segment[1:] != segment[:-1]) | (owner[1:] != owner[:-1])])
        starts = np.flatnonzero(new)
        bounds = np.append(starts, len(values))
        full = np.diff(bounds) > 1
        whose = owner[starts]
        label = segment[starts] + (band[pick][whose].astype(_U) << _U(32))
        entries.append(mixed(segment_sums(mixed(values + _U(1)), bounds) + mixed(label))[full])
        rows.append(pick[whose[full]])
        informative = np.bincount(whose[full], minlength=len(pick))
        bounds = {n: most_different(*n, percent) for n in set(zip(count.tolist(), high.tolist()))}
        for i in np.flatnonzero(informative <= np.array([bounds[n] for n in zip(count.tolist(), high.tolist())])):
            row = pick[i]
            more = _neighbourhoods(sets[offsets[row] : offsets[row + 1]], int(most[i]), int(band[row]))
            entries.append(more)
            rows.append(np.full(len(more), row))
    if not entries:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(entries).view(np.int64), np.concatenate(rows)


def _sets_of(batch: pa.RecordBatch, k: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for first, last, data, offsets in text_slices(batch.column("text")):
        yield first, last, *shingle_sets(data, offsets, k)


def shingled(docs: DataFrame, k: int) -> DataFrame:
    """(doc_id, row, n_shingles, node) per document.

    ``row`` is the key of its id and text, node the digest of its set and null
    for an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, sets, offsets in _sets_of(batch, k):
                sizes = np.diff(offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), batch.column("row").slice(first, last - first),
                     pa.array(sizes), pa.array(set_digests(sets, offsets), mask=sizes == 0)], ["doc_id", "row", "n_shingles", "node"])

    return docs.select("doc_id", row_key().alias("row"), "text").mapInArrow(run, "doc_id long, row long, n_shingles long, node long")


def _entry_table(docs: DataFrame, k: int, percent: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, sets, offsets in _sets_of(batch, k):
                # Equal sets have equal entries: one of them stands for all in this batch.
                nodes, first = np.unique(set_digests(sets, offsets), return_index=True)
                sizes = np.diff(offsets)[first]
                at = np.arange(sizes.sum()) + np.repeat(offsets[first] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
                entries, rows = index_entries(sets[at], np.concatenate([[0], np.cumsum(sizes)]), percent)
                yield pa.RecordBatch.from_arrays([pa.array(entries), pa.array(nodes[rows])], ["entry", "node"])

    return docs.select("text").mapInArrow(run, "entry long, node long")


def _meetings(entries: DataFrame) -> DataFrame:
    """(center, node): the sets that share an entry, under the entry's least set; sets alone at theirs drop out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry, center = None, None
        for batch in batches:
            e, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if not len(e):
                continue
            new = np.concatenate([[entry is None or e[0] != entry], e[1:] != e[:-1]])
            at = np.maximum.accumulate(np.where(new, np.arange(len(e)), -1))
            centers = np.where(at >= 0, n[at], center if center is not None else 0)
            entry, center = e[-1], centers[-1]
            apart = centers != n
            pairs = np.unique(np.stack([centers[apart], n[apart]]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["center", "node"])

    together = entries.repartition("entry").sortWithinPartitions("entry", "node")
    return together.mapInArrow(run, "center long, node long").distinct()


def _needed_sets(docs: DataFrame, holders: DataFrame, k: int) -> DataFrame:
    """(node, shingles) of the documents named in ``holders``.

    A bit filter of fixed size keeps most other documents' sets out of the
    shuffle; what passes it by chance falls out in the later join.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    words = holders.groupBy(F.shiftright(bit, 5).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(xxhash64(doc_id), {FILTER_BITS}) % 32 as int))")).alias("bits")).toPandas()
    bits = np.zeros(FILTER_BITS // 32, np.uint32)
    bits[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            wanted = (shared.value[place >> 5] >> (place & 31).astype(np.uint32)) & 1 == 1
            batch = batch.filter(pa.array(wanted))
            for _, _, sets, offsets in _sets_of(batch, k):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(set_digests(sets, offsets)),
                     pa.array([sets[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())],
                    ["node", "shingles"])

    return docs.select("text", bit.alias("place")).mapInArrow(run, "node long, shingles binary")


def linked_roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that chains of links lead to; every pair is compared exactly."""
    g = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(g), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    held = np.diff(np.append(starts, len(values)))  # sets that hold each shingle
    shared = np.zeros((g, g), np.float32)
    rare = np.repeat(held <= 16, held)
    v, o = values[rare], owner[rare]
    for lag in range(1, 16):
        same = np.flatnonzero(v[lag:] == v[:-lag])
        if not len(same):
            break
        shared += np.bincount(o[same] * g + o[same + lag], minlength=g * g).reshape(g, g)
    shared += shared.T
    common = np.flatnonzero(held > 16)
    for first in range(0, len(common), 1024):
        some = common[first : first + 1024]
        grid = np.zeros((g, len(some)), np.float32)
        for column, token in enumerate(some):
            grid[owner[starts[token] : starts[token] + held[token]], column] = 1
        shared += grid @ grid.T
    links = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    np.fill_diagonal(links, True)
    root = np.arange(g)
    while True:
        least = np.where(links, root[None, :], g).min(axis=1)
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _links(meetings: DataFrame, sets: DataFrame, percent: int, block: int) -> DataFrame:
    """(a, b): a spanning forest of the links within every meeting."""
    members = meetings.union(meetings.select("center", F.col("center").alias("node"))).distinct()
    blocks = meetings.groupBy("center").agg(F.ceil((F.count("*") + 1) / block).cast("int").alias("blocks"))
    own = F.pmod(F.hash("node", F.lit(1)), F.col("blocks"))
    dealt = members.join(blocks, "center").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("center", "node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    keys = ["center", "i", "j"]

    def compare(nodes: list[np.ndarray], data: list) -> pa.RecordBatch:
        nodes, first = np.unique(np.concatenate(nodes), return_index=True)
        root = linked_roots([np.frombuffer(data[i], np.uint64) for i in first], percent)
        apart = root != np.arange(len(nodes))
        return pa.RecordBatch.from_arrays([pa.array(nodes[apart]), pa.array(nodes[root[apart]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, nodes, data = None, [], []
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in keys])
            cuts = np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(axis=0)) + 1
            node, held = batch.column("node").to_numpy(), batch.column("shingles").to_pylist()
            for a, b in zip(np.append(0, cuts), np.append(cuts, batch.num_rows)):
                now = tuple(columns[:, a])
                if now != key:
                    if len(data) > 1:
                        yield compare(nodes, data)
                    key, nodes, data = now, [], []
                nodes.append(node[a:b])
                data.extend(held[a:b])
        if len(data) > 1:
            yield compare(nodes, data)

    gathered = dealt.join(sets, "node").select(*keys, "node", "shingles")
    return gathered.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long")


def _grouped(docs: DataFrame, k: int, percent: int, block: int) -> DataFrame:
    """(doc_id, row, n_shingles, root) per document; documents of a group have the same root, empty ones none."""
    base = written(shingled(docs, k), "shingled")
    meetings = written(_meetings(_entry_table(docs, k, percent)), "meetings")
    nodes = meetings.select("node").union(meetings.select("center")).distinct()
    holders = base.groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(nodes, "node", "left_semi")
    roots = component_roots(_links(meetings, _needed_sets(docs, holders, k), percent, block))
    return base.join(roots, "node", "left").select("doc_id", "row", "n_shingles", F.coalesce("root", "node").alias("root"))


def similar_documents(docs: DataFrame, k: int = 5, percent: int = 80, block: int = 1024) -> DataFrame:
    """Group documents whose sets of ``k``-word shingles are linked, directly or through others.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns one row
    per document: doc_id, n_shingles and component_id, the least doc_id of its
    group.  A null text, or one without words, has no shingles and is a group
    of its own.  Repeated rows and repeated ids are documents like any other;
    a group whose ids are all null has a null component_id.
    """
    grouped = _grouped(docs, k, percent, block)
    least = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id"))


def without_near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80, block: int = 1024) -> DataFrame:
    """``docs`` with one document of each group of ``similar_documents``, the one with the least doc_id.

    All columns stay.  Rows with equal doc_id and text are one document, also
    where the text has no words.
    """
    grouped = _grouped(docs, k, percent, block)
    first = grouped.where("root is not null").groupBy("root").agg(F.min(F.struct("doc_id", "row"))["row"].alias("_row"))
    kept = first.select("_row").union(grouped.where("root is null").select("row")).distinct()
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("given"), row_key().alias("_row"))
    return keyed.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select("given.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents"), k=3, percent=90)
