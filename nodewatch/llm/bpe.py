"""Byte-pair encoding and decoding of whole texts with a tokenizer in the ``tokenizers`` library's JSON format.

The encoder is meant for tokenizers whose pre-tokenizer drops white space, so
that no token crosses a space or line break.  Each distinct word is encoded
once per worker and its ids are kept.  Long text without a split goes through
tree concatenation: its halves, quarters and so on are encoded side by side;
then neighbours are joined by encoding a window around the join again, which
grows until its outermost tokens agree with those on both sides.  Because
neighbouring tokens that encode to themselves stay together in any longer text,
the result equals the encoding of the whole.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import string
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer, models

from nodewatch.llm.corpus import text_slices
from nodewatch.sources.tables import read_table

#: Characters that one call of the model takes; longer unsplit text is cut in halves.
LEAF_CHARS = 64
#: Words whose ids a worker keeps (about 300 bytes each); it forgets them all beyond.
KEPT_WORDS = 250_000


def read_specification(path: str) -> str:
    """The tokenizer file's text, to be sent to tasks; vocabulary files are a few MB."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _byte_level() -> dict[int, str]:
    """Characters that stand for bytes in byte-level vocabularies: printable ones for themselves, the rest from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


BYTE_LEVEL = _byte_level()


class Encoder(dict):
    """Maps a word (text without spaces and line breaks) to its ids as little-endian 32-bit bytes."""

    def __init__(self, specification: str):
        super().__init__()
        self.whole = Tokenizer.from_str(specification)
        self.whole.no_padding()
        self.whole.no_truncation()
        settings = json.loads(specification)
        model = settings["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.suffix = model["end_of_word_suffix"] or ""
        self.ending = Tokenizer(models.BPE(vocab=model["vocab"], merges=merges, end_of_word_suffix=self.suffix))
        self.inner = Tokenizer(models.BPE(vocab=model["vocab"], merges=merges))
        self.tokens = [b""] * self.whole.get_vocab_size()
        for token, i in self.whole.get_vocab().items():
            self.tokens[i] = token.encode()
        self.lengths = [len(t.decode().removesuffix(self.suffix)) for t in self.tokens]
        added = [re.escape(t["content"]) for t in settings["added_tokens"]]
        self.added = re.compile(f"({'|'.join(added)})" if added else "(?!)()")
        self.parts: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
            self.parts.clear()
        if word.isascii() and word.isalpha() and len(word) <= LEAF_CHARS:  # most new words
            ids = self[word] = self._part(word.lower())
            return ids
        stem = word.rstrip(string.punctuation)
        tail = word[len(stem) :]
        if word.isascii():
            lower, composed = stem.lower(), True
        else:
            lower, composed = "".join(map(str.lower, stem)), unicodedata.is_normalized("NFC", stem)
        if len(word) > LEAF_CHARS:
            ids = self.encode_unsplit(word)
        elif stem.isalpha() and lower.isalpha() and "'" not in tail and composed:
            # Letters, then signs: two pre-tokens that other words share.
            ids = self._part(lower) + (self._part(tail) if tail else b"")
        else:
            ids = packed(self.whole.encode(word, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            # Letters and signs of ASCII stand for themselves.
            symbols = part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_LEVEL)
            ids = self.parts[part] = packed([t.id for t in self.ending.model.tokenize(symbols)])
        return ids

    def encode_unsplit(self, word: str) -> bytes:
        """Ids of text without spaces, whatever its length."""
        ids: list[int] = []
        for part in self.added.split(word):
            if not part:
                continue
            if self.added.fullmatch(part):
                ids.append(self.whole.token_to_id(part))
                continue
            for piece, _ in self.whole.pre_tokenizer.pre_tokenize_str(self.whole.normalizer.normalize_str(part)):
                ids.extend(self._tree(piece))
        return packed(ids)

    def _tree(self, piece: str) -> list[int]:
        count = 1 << max(0, (len(piece) - 1) // LEAF_CHARS).bit_length()
        cuts = [len(piece) * i // count for i in range(count + 1)]
        leaves = [piece[a:b] for a, b in zip(cuts, cuts[1:])]
        sides = [e.ids for e in self.inner.encode_batch(leaves[:-1], add_special_tokens=False)]
        sides.append(self.ending.encode(leaves[-1], add_special_tokens=False).ids)
        bounds = cuts
        while len(sides) > 1:
            bounds = bounds[::2]
            sides = [self._join(piece, bounds[i + 1] == len(piece), bounds[i], *sides[2 * i : 2 * i + 2])
                     for i in range(len(sides) // 2)]
        return sides[0]

    def _join(self, piece: str, ends: bool, start: int, left: list[int], right: list[int]) -> list[int]:
        middle = start + sum(self.lengths[i] for i in left)
        width = 1
        while True:
            a, b = min(width, len(left)), min(width, len(right))
            first = middle - sum(self.lengths[i] for i in left[-a:])
            last = middle + sum(self.lengths[i] for i in right[:b])
            model = self.ending if ends and b == len(right) else self.inner
            window = model.encode(piece[first:last], add_special_tokens=False).ids
            left_agrees = a == len(left) or window[0] == left[-a]
            right_agrees = b == len(right) or window[-1] == right[b - 1]
            if left_agrees and right_agrees and (len(window) > 1 or a == len(left) or b == len(right)):
                return left[: len(left) - a] + window + right[b:]
            width *= 2

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit bytes."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of ids: their tokens with spaces between, special ones included."""
        return b" ".join(map(self.tokens.__getitem__, ids.tolist()))


_encoders: dict[int, Encoder] = {}


def encoder_for(specification: str) -> Encoder:
    """The worker's encoder for a tokenizer; it lasts over tasks."""
    key = hash(specification)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(specification)
        _encoders[key][""] = b""
    return _encoders[key]


def encoded_texts(batch: pa.RecordBatch, encoder: Encoder) -> Iterator[tuple[int, bytes]]:
    """(row, ids as bytes) for the batch's column text, a bounded run of texts at a time."""
    column = batch.column("text")
    for first, last, _, _ in text_slices(column):
        for row, text in enumerate(column.slice(first, last - first).to_pylist(), first):
            yield row, encoder.encode(text or "")


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids) per document: the text's token ids, without special tokens.

    A null or blank text has no ids.  Repeated rows are encoded like any other.
    """
    specification = docs.sparkSession.sparkContext.broadcast(read_specification(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(specification.value)
        for batch in batches:
            for row, ids in encoded_texts(batch, encoder):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, 1), pa.array([np.frombuffer(ids, "<i4")], pa.list_(pa.int32()))],
                    ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def round_trip_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode every text; return counts and SHA-256 digests instead of the ids and texts.

    Columns: doc_id, n_tokens, ids_sha256 (of the ids as little-endian 32-bit
    integers) and decoded_sha256 (of the decoded text in UTF-8).
    """
    specification = docs.sparkSession.sparkContext.broadcast(read_specification(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(specification.value)
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for _, ids in encoded_texts(batch, encoder):
                counts.append(len(ids) // 4)
                ids_digests.append(hashlib.sha256(ids).hexdigest())
                text_digests.append(hashlib.sha256(encoder.decode(np.frombuffer(ids, "<u4"))).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()),
                 pa.array(text_digests, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text that they decode to."""
    return round_trip_digests(read_table(spark, data_dir, "documents"), default_tokenizer())
