"""Prepare a text corpus for training: each stage works on all that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodewatch.llm import jaccard, packing, passages, rules, toxicity
from nodewatch.llm.bpe import default_tokenizer
from nodewatch.llm.corpus import unused_name
from nodewatch.sources.tables import read_table
from nodewatch.session import written


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject; those with a null or empty text stay."""
    score = unused_name(docs, "toxicity")
    return toxicity.with_scores(docs, toxicity.toxic_model(spark, data_dir, docs), score).where(F.col(score) < 0.5).drop(score)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that fail no rule of the current quality policy; a null or empty text fails for its few words."""
    return docs.where(rules.keeps())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    return jaccard.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages that another one holds already."""
    cut = passages.without_repeated_passages(docs)
    return cut.withColumn("n_chars", F.when(F.size("removed_spans") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of all documents' tokens in training sequences."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table documents; each result but the last is written before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
