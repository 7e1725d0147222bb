"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its distinct words and the words' first bytes, hashed.  Each
term has a weight and a short vector; the product of two terms' vectors is the
weight of their meeting, so that a word can count more beside another one.

The labelled rows that teach the model are bounded by ``train_rows``.  Term
counts come from Spark; the terms that best tell the labels apart, a fixed
number, are the model's features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodewatch.llm.corpus import text_slices
from nodewatch.llm.shingles import word_hashes
from nodewatch.sources.tables import read_table

#: Terms are hashed to so many bits.
TERM_BITS = 22
#: Besides a whole word, so many of its first bytes are a term.
PREFIXES = (4, 5)
#: Most terms in the model, and length of a term's vector.
MODEL_TERMS, FACTORS = 4096, 4
#: Most labelled rows that the model learns from, those with the least hashes of doc_id.
TRAIN_ROWS = 20_000


@dataclass
class FactorizationMachine:
    """Weights per term; row 0 of each table stands for the bias and is a feature of every text."""

    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probabilities of texts whose features lie in one array; no text is without the bias."""
        return 1 / (1 + np.exp(-self._margins(features, starts)[0]))

    def _margins(self, features: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        vectors = self.vectors[features]
        sums = np.add.reduceat(vectors, starts)
        squares = np.add.reduceat((vectors**2).sum(axis=1), starts)
        return np.add.reduceat(self.weights[features], starts) + ((sums**2).sum(axis=1) - squares) / 2, sums

    def fit(self, features: np.ndarray, starts: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.05,
            penalty: float = 1e-4) -> None:
        """Follow the logistic loss downhill over all rows, with Adam's step sizes."""
        sizes = np.diff(np.append(starts, len(features)))
        tables = [self.weights, self.vectors]
        moments = [(np.zeros_like(t), np.zeros_like(t)) for t in tables]
        size = len(self.weights)
        for turn in range(1, rounds + 1):
            margins, sums = self._margins(features, starts)
            error = np.repeat((1 / (1 + np.exp(-margins)) - labels) / len(labels), sizes)
            of_row = np.repeat(sums, sizes, axis=0)
            plain = np.bincount(features, weights=error, minlength=size)
            crossed = np.stack([np.bincount(features, weights=error * of_row[:, f], minlength=size)
                                for f in range(self.vectors.shape[1])], axis=1)
            for table, slope, (first, second) in zip(tables, (plain, crossed - self.vectors * plain[:, None]), moments):
                slope = slope + penalty * table
                first += 0.1 * (slope - first)
                second += 0.01 * (slope**2 - second)
                table -= rate * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.99**turn)) + 1e-8)


def distinct_terms(data: np.ndarray, offsets: np.ndarray, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct terms and the texts they belong to; only ``known`` terms if that mask is given."""
    found = []
    for prefix in (None, *PREFIXES):
        words, first = word_hashes(data, offsets, prefix)
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        terms = (words >> np.uint64(64 - TERM_BITS)).astype(np.int64)
        if known is not None:
            keep = known[terms]
            terms, owner = terms[keep], owner[keep]
        found.append((owner << TERM_BITS) | terms)
    key = np.unique(np.concatenate(found))
    return key & ((1 << TERM_BITS) - 1), key >> TERM_BITS


def _features(data: np.ndarray, offsets: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Model features of texts, the bias first, and where each text's begin."""
    terms, owner = distinct_terms(data, offsets, places > 0)
    docs = len(offsets) - 1
    starts = np.searchsorted(owner, np.arange(docs))
    return np.insert(places[terms], starts, 0), starts + np.arange(docs)


def _places(terms: np.ndarray) -> np.ndarray:
    """A table from a hashed term to its row in the model, 0 for others."""
    places = np.zeros(1 << TERM_BITS, np.int32)
    places[terms] = np.arange(1, len(terms) + 1)
    return places


def train(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> FactorizationMachine:
    """Fit on ``docs`` with ``labels`` (doc_id, label 0 or 1).

    Null labels are left out, and a doc_id with several labels counts by the
    largest.  Without rows of both labels the model gives every text their share.
    """
    chosen = labels.where("label is not null and doc_id is not null").groupBy("doc_id").agg(F.max("label").cast("long").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows)
    taught = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")  # train_rows at most

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.zeros((2, 1 << TERM_BITS), np.int32)
        for batch in batches:
            label = batch.column("label").to_numpy()
            for first, _, data, offsets in text_slices(batch.column("text")):
                terms, owner = distinct_terms(data, offsets)
                for value in (0, 1):
                    rows[value] += np.bincount(terms[label[first + owner] == value], minlength=1 << TERM_BITS).astype(np.int32)
        seen = np.flatnonzero(rows.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(r[seen].astype(np.int64)) for r in rows)], ["term", "clean", "toxic"])

    totals = taught.groupBy().agg(F.count("*"), F.sum("label")).first()
    toxic, clean = int(totals[1] or 0), int(totals[0] - (totals[1] or 0))
    share = (toxic + 0.5) / (toxic + clean + 1)
    counts = taught.mapInArrow(count, "term long, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    with_term, without = F.expr(f"(toxic + 0.5) / {toxic + 1}"), F.expr(f"(clean + 0.5) / {clean + 1}")
    ranked = counts.where("clean + toxic >= 5").withColumn("gain", (with_term - without) * F.log(with_term / without))
    terms = np.array([r["term"] for r in ranked.orderBy(F.desc("gain"), "term").limit(MODEL_TERMS).collect()], np.int64)
    model = FactorizationMachine(terms, np.zeros(len(terms) + 1), np.random.default_rng(0).normal(0, 0.01, (len(terms) + 1, FACTORS)))
    model.weights[0] = np.log(share / (1 - share))
    model.vectors[0] = 0
    if toxic and clean:
        places = docs.sparkSession.sparkContext.broadcast(terms)

        def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = _places(places.value)
            for batch in batches:
                for first, last, data, offsets in text_slices(batch.column("text")):
                    features, starts = _features(data, offsets, table)
                    parts = pa.ListArray.from_arrays(pa.array(np.append(starts, len(features)), pa.int32()), pa.array(features, pa.int32()))
                    yield pa.RecordBatch.from_arrays([batch.column("label").slice(first, last - first), parts], ["label", "features"])

        rows = taught.mapInArrow(gather, "label long, features array<int>").toArrow()  # train_rows at most
        features = rows.column("features").combine_chunks()
        model.fit(features.flatten().to_numpy(), np.append(0, np.cumsum(features.value_lengths().to_numpy()))[:-1],
                  rows.column("label").to_numpy())
    return model


def with_scores(docs: DataFrame, model: FactorizationMachine, column: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 per text; a null or blank text gets the score of no terms.

    All rows and columns stay, but a column named like the new one is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        table = _tables.setdefault("places", (None, None))
        if table[0] is not shared.value:
            table = _tables["places"] = (shared.value, _places(shared.value.terms))
        parts = [table[0].scores(*_features(data, offsets, table[1]))
                 for _, _, data, offsets in text_slices(pa.array(texts, pa.large_string(), from_pandas=True))]
        return pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return docs.withColumn(column, score("text"))


#: The worker's lookup table for the model in use.
_tables: dict[str, tuple] = {}


def held_out(folds: int = 5) -> F.Column:
    """Whether a row's label is kept from the model: every fifth by the CRC-32 of doc_id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds == 0


def toxic_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> FactorizationMachine:
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return train(docs, labels.select("doc_id", F.col("toxic").alias("label")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, by a model that has not seen the held-out fifth of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = with_scores(docs, toxic_model(spark, data_dir, docs), "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
