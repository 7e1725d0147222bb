"""Align the tokens of two tokenizers over a corpus and count which ids go together.

Both tokenizers cover the same bytes, so the byte offsets where tokens of both
end cut a text into groups, and the last token of either side of a group is a
linked pair.  Most groups hold one token of either side with the same bytes.  An
identity map from A's ids to B's ids of the same bytes recognises them, and they
are counted in a vector as long as A's vocabulary.  Only the pairs of irregular
groups enter a shuffle.

The counts of all identical pairs, and of the most common irregular ones up to a
fixed number, are sent to every task; the documents' rarer pairs are joined with
the table of pair counts.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodewatch.llm.bpe import BYTE_LEVEL, read_specification
from nodewatch.llm.corpus import text_slices
from nodewatch.session import written
from nodewatch.sources.tables import read_table

#: How byte-level vocabularies of this kind split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a long text that are encoded at once.
SEGMENT_CHARS = 1 << 20
#: Most irregular pairs whose counts are sent to every task (4 MB).
COMMON_PAIRS = 1 << 18
_BREAK = re.compile(r"(?<=\S) ")
_SPACE = "▁"


class TokenizerPair:
    """A byte-level tokenizer (A, a JSON file's text) and a SentencePiece model with byte fallback (B, its bytes)."""

    def __init__(self, byte_level: str, pieces: bytes):
        model = json.loads(byte_level)["model"]
        in_order = sorted(model["vocab"].items(), key=lambda item: item[1])
        values = {sign: value for value, sign in BYTE_LEVEL.items()}
        self.a_bytes = [b""] * (in_order[-1][1] + 1)
        for token, i in in_order:
            self.a_bytes[i] = bytes(values[sign] for sign in token) if all(sign in values for sign in token) else token.encode()
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        if [model["vocab"][token] for token in merged] != list(range(256, 256 + len(merged))):
            raise ValueError("the byte-level vocabulary must number its tokens in the order of their merges")
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, special_tokens={},
                                   mergeable_ranks={token: i for i, token in enumerate(self.a_bytes[: 256 + len(merged)])})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(_SPACE in name.lstrip(_SPACE) for name in names):
            raise ValueError("a piece of the SentencePiece model crosses the start of a word")
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace(_SPACE, " ").encode() for i, n in enumerate(names)]
        self.a_lengths, self.b_lengths = (np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        ids = {token: i for i, token in reversed(list(enumerate(self.b_bytes))) if not self.b.is_byte(i)}
        self.identity = np.array([ids.get(token, -1) for token in self.a_bytes])
        # Every id in text with the mark that follows it: inside a side of a group, or at its end.
        self.marked = [f"{i}{mark}" for count, end in ((len(self.a_bytes), "|"), (len(names), ";")) for i in range(count) for mark in (",", end)]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids by A and B of a space and the text; none where either side stands for other bytes."""
        given, a, b, start = f" {text}", [], [], 0
        while start < len(given):
            # A word begins at a space, so no token crosses such a cut.
            cut = _BREAK.search(given, start + SEGMENT_CHARS)
            stop = cut.start() if cut else len(given)
            a.append(np.array(self.a.encode_ordinary(given[start:stop]), np.int64))
            b.append(np.array(self.b.encode(given[start + 1 : stop]), np.int64))
            start = stop
        a, b, data = np.concatenate(a), np.concatenate(b), given.encode()
        same = all(b"".join(map(tokens.__getitem__, ids.tolist())) == data for tokens, ids in ((self.a_bytes, a), (self.b_bytes, b)))
        return (a, b) if same else None

    def groups(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, str]:
        """The last A and B id of every group, and all groups as text: ``a1,a2|b1;a3|b2``."""
        a_ends, b_ends = self.a_lengths[a].cumsum(), self.b_lengths[b].cumsum()
        ends = np.zeros((2, int(a_ends[-1]) + 1), bool)
        ends[0, a_ends] = ends[1, b_ends] = True
        a_last, b_last = ends[1, a_ends], ends[0, b_ends]
        # A group's A ids come first, so each id moves on by the other side's ids in earlier groups, and B's by its own group's too.
        a_stops, b_stops = np.flatnonzero(a_last), np.flatnonzero(b_last)
        a_places = np.arange(len(a)) + np.append(0, b_stops + 1)[a_last.cumsum() - a_last]
        b_places = np.arange(len(b)) + a_stops[b_last.cumsum() - b_last] + 1
        order = np.empty(len(a) + len(b), np.int64)
        order[a_places] = 2 * a + a_last
        order[b_places] = 2 * (b + len(self.a_bytes)) + b_last
        return a[a_last], b[b_last], "".join(map(self.marked.__getitem__, order.tolist()))[:-1]


_pairs: dict[int, TokenizerPair] = {}


def _pair_for(files: tuple[str, bytes]) -> TokenizerPair:
    """The worker's tokenizers; they last over tasks."""
    key = hash(files)
    if key not in _pairs:
        _pairs.clear()
        _pairs[key] = TokenizerPair(*files)
    return _pairs[key]


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *parts]), kind))


def aligned_tokens(docs: DataFrame, files: tuple[str, bytes]) -> DataFrame:
    """Token counts and linked pairs per document.

    Columns: doc_id, n_a, n_b, n_groups, groups_sha256, exact (A's ids of pairs
    with the same bytes) and irregular (other pairs as A's id times the size of
    B's vocabulary plus B's id).  A null or empty text, or one that a tokenizer
    changes, has no tokens; its groups_sha256 is empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(files)
    names = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "exact", "irregular"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair_for(shared.value)
        none = np.zeros(0, np.int64)
        for batch in batches:
            column = batch.column("text")
            for first, last, _, _ in text_slices(column):
                sizes, digests, exact, irregular = [], [], [], []
                for text in column.slice(first, last - first).to_pylist():
                    ids = pair.encode(text) if text else None
                    if ids is None:
                        sizes.append((0, 0, 0))
                        digests.append("")
                        exact.append(none)
                        irregular.append(none)
                        continue
                    a, b, groups = pair.groups(*ids)
                    same = pair.identity[a] == b
                    sizes.append((len(ids[0]), len(ids[1]), len(a)))
                    digests.append(hashlib.sha256(groups.encode()).hexdigest())
                    exact.append(a[same])
                    irregular.append(a[~same] * len(pair.b_bytes) + b[~same])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), *(pa.array(x, pa.int64()) for x in zip(*sizes)), pa.array(digests),
                     _lists(exact, pa.int32()), _lists(irregular, pa.int64())], names)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, exact array<int>, irregular array<long>")


def _exact_counts(aligned: DataFrame, size: int) -> np.ndarray:
    """How often each of A's ids is linked to the id of the same bytes; every task adds up a vector of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = np.zeros(size, np.int64)
        for batch in batches:
            links += np.bincount(batch.column("exact").flatten().to_numpy(), minlength=size)
        seen = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(links[seen])], ["a", "links"])

    counts = np.zeros(size, np.int64)
    rows = aligned.select("exact").mapInArrow(run, "a long, links long").groupBy("a").agg(F.sum("links").alias("links"))
    for a, links in rows.collect():  # at most one row per id of the vocabulary
        counts[a] = links
    return counts


def _common_pairs(pairs: DataFrame, most: int) -> DataFrame:
    """The pairs from the least power of two of links on that leaves at most ``most`` of them."""
    power = F.floor(F.log2("links")).cast("int")
    sizes = dict(pairs.groupBy(power).count().collect())  # at most 63 rows
    total, least = 0, max(sizes, default=0) + 1
    while least - 1 >= 0 and total + sizes.get(least - 1, 0) <= most:
        least -= 1
        total += sizes.get(least, 0)
    return pairs.where(power >= least)


def with_link_counts(aligned: DataFrame, files: tuple[str, bytes], common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Compare each document's links with those of the whole corpus.

    ``aligned`` is a written result of ``aligned_tokens``.  Adds n_links, n_best
    (links whose pair is the most frequent one of its B id, ties included) and
    count_sum (how often the document's linked pairs occur in the corpus, summed
    over its links).
    """
    spark = aligned.sparkSession
    pair = TokenizerPair(*files)
    width, identity = len(pair.b_bytes), pair.identity
    exact = _exact_counts(aligned, len(identity))
    pairs = written(aligned.select(F.explode("irregular").alias("pair")).groupBy("pair").agg(F.count("*").alias("links")), "pairs")
    best = np.zeros(width, np.int64)
    np.maximum.at(best, identity[identity >= 0], exact[identity >= 0])
    for b, links in pairs.groupBy(F.col("pair") % width).agg(F.max("links")).collect():  # at most one row per id of the vocabulary
        best[b] = max(best[b], links)
    common = _common_pairs(pairs, common_pairs).orderBy("pair").toArrow()  # at most ``common_pairs`` rows
    shared = spark.sparkContext.broadcast(
        (exact, np.where(identity >= 0, exact == best[identity], False), *(common.column(c).to_numpy() for c in ("pair", "links")), best))
    kept = ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]

    def sums(lists: pa.ListArray, values: np.ndarray) -> np.ndarray:
        offsets = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
        return np.diff(np.append(0, np.cumsum(values))[offsets])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, is_best, codes, code_links, best_links = shared.value
        for batch in batches:
            same, other = batch.column("exact"), batch.column("irregular")
            a, code = same.flatten().to_numpy(), other.flatten().to_numpy()
            at = np.minimum(np.searchsorted(codes, code), max(len(codes) - 1, 0))
            known = codes[at] == code if len(codes) else np.zeros(len(code), bool)
            count = np.where(known, code_links[at], 0) if len(codes) else np.zeros(len(code), np.int64)
            rest = np.append(0, np.cumsum(sums(other, ~known)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sums(same, is_best[a]) + sums(other, known & (count == best_links[code % width]))),
                 pa.array(sums(same, links[a]) + sums(other, count)),
                 pa.ListArray.from_arrays(pa.array(rest, pa.int32()), pa.array(code[~known]))], [*kept, "n_best", "count_sum", "rare"])

    numbered = aligned.withColumn("row", F.monotonically_increasing_id())
    found = written(numbered.mapInArrow(run, "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
                                             "n_best long, count_sum long, rare array<long>"), "links")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code, links = (batch.column(c).to_numpy() for c in ("pair", "links"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(links == shared.value[-1][code % width])], ["pair", "links", "best"])

    rare = found.select("row", F.explode("rare").alias("pair")).join(pairs.mapInArrow(mark, "pair long, links long, best boolean"), "pair")
    rare = rare.groupBy("row").agg(F.sum(F.col("best").cast("long")).alias("_best"), F.sum("links").alias("_links"))
    total = lambda known, more: (F.col(known) + F.coalesce(more, F.lit(0))).alias(known)
    return found.join(rare, "row", "left").select(
        *kept[1:5], F.col("n_groups").alias("n_links"), total("n_best", "_best"), total("count_sum", "_links"), "groups_sha256")


def tokenizer_files(folder: str) -> tuple[str, bytes]:
    """The byte-level and the SentencePiece vocabulary of a folder of public tokenizers, to be sent to tasks (a few MB)."""
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return read_specification(os.path.join(folder, "byte_bpe_50k.json")), file.read()


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of all documents between two public tokenizers."""
    files = tokenizer_files(os.environ["TOKENIZER_DIR"])
    return with_link_counts(written(aligned_tokens(read_table(spark, data_dir, "documents"), files), "aligned"), files)
