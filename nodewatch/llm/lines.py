"""Remove lines that many documents share, by levelled sorted runs of line hashes.

Documents come in batches.  Of every batch, the runs keep one row per line: its
hash, the documents that hold it and the largest key among them.  A run is a
table in buckets of the hash, sorted by it, so a new batch is merged with a run
without shuffling the run.  Lines that a run already knows from enough documents
are settled: the batch anti-joins them away and adds only its other lines, as a
run of its own.  When a level has enough runs, they are compacted into one run of
the next level.

Batches come in falling order of their keys, so the largest key of a settled line
is known, and that document keeps the line.  Everything runs as DataFrame
operations.  Hashes have 64 bits; two different lines share one by chance in one
of 2**64 cases.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nodewatch.llm.corpus import row_key, stored_sorted
from nodewatch.llm.rules import CAPITALS, SPACES
from nodewatch.session import written
from nodewatch.sources.tables import read_table

#: Batches in which a table of documents is worked on.
BATCHES = 4


@dataclass
class LineRuns:
    """Runs by level, each with a row per line: line, docs and last (the largest key of a document that holds it)."""

    spark: SparkSession
    buckets: int
    fanout: int = 4
    levels: list[list[str]] = field(default_factory=list)

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def add(self, lines: DataFrame, min_docs: int) -> None:
        """Add a batch's lines, except those that an earlier run has from ``min_docs`` documents or more."""
        for run in self.runs():
            lines = lines.join(run.where(F.col("docs") >= min_docs), "line", "left_anti")
        self._store(lines, 0)

    def merged(self) -> DataFrame:
        """All runs as one, with a row per line."""
        return reduce(_merged, self.runs())

    def drop(self) -> None:
        """Delete the runs' tables."""
        self._drop(sum(self.levels, []))
        self.levels = []

    def _store(self, rows: DataFrame, level: int) -> None:
        self.levels += [[] for _ in range(level + 1 - len(self.levels))]
        self.levels[level].append(stored_sorted(rows, "line", "line_run", self.buckets))
        if len(self.levels[level]) == self.fanout:
            old = self.levels[level]
            compacted = reduce(_merged, map(self.spark.table, old))
            self.levels[level] = []
            self._store(compacted, level + 1)
            self._drop(old)

    def _drop(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")


def _merged(a: DataFrame, b: DataFrame) -> DataFrame:
    """Two runs as one."""
    both = a.join(b.select("line", F.col("docs").alias("more"), F.col("last").alias("other")), "line", "full")
    docs = F.coalesce("docs", F.lit(0)) + F.coalesce("more", F.lit(0))
    return both.select("line", docs.alias("docs"), F.greatest("last", "other").alias("last"))


def line_hash(line: Column, min_chars: int) -> Column:
    """Hash of a line without the white space at its ends and with A to Z in lower case; null for a short one."""
    bare = F.btrim(line, F.lit(SPACES))
    return F.when(F.length(bare) >= min_chars, F.xxhash64(F.translate(bare, CAPITALS, CAPITALS.lower())))


def without_shared_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = BATCHES) -> DataFrame:
    """``docs`` without the lines that ``min_docs`` documents or more hold; the one with the largest doc_id keeps its own.

    Lines of fewer than ``min_chars`` characters stay.  All rows and columns stay,
    and n_lines and n_dropped are added (or replaced).  A null text is one empty
    line and becomes an empty text.  Repeated rows count as documents of their
    own; those with the largest doc_id all keep their lines.  Null ids are the
    smallest.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped")
    key = F.coalesce("doc_id", F.lit(-(2**63)))
    hashed = docs.select(key.alias("doc"), row_key().alias("row"), F.transform(
        F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: line_hash(line, min_chars)).alias("lines"))
    shares = [i / batches for i in range(1, batches)]
    cuts = sorted(set(docs.select(key.cast("double").alias("doc")).approxQuantile("doc", shares, 0.05))) if shares else []
    batch = sum((F.when(F.col("doc") > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    hashed = written(hashed.withColumn("batch", batch), "lines", by="batch")
    runs = LineRuns(spark, int(spark.conf.get("spark.sql.shuffle.partitions")))
    for number in range(len(cuts), -1, -1):
        distinct = F.explode(F.array_distinct("lines"))
        lines = hashed.where(F.col("batch") == number).select("doc", distinct.alias("line")).where("line is not null")
        runs.add(lines.groupBy("line").agg(F.count("*").alias("docs"), F.max("doc").alias("last")), min_docs)
    shared = written(runs.merged().where(F.col("docs") >= min_docs), "shared-lines")
    runs.drop()

    places = hashed.select("doc", "row", F.posexplode("lines").alias("place", "line")).where("line is not null")
    dropped = places.join(shared, (places["line"] == shared["line"]) & (places["doc"] < shared["last"]), "left_semi")
    dropped = dropped.groupBy("doc", "row").agg(F.sort_array(F.collect_set("place")).alias("_places"))
    given = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_given"), key.alias("_doc"), row_key().alias("_row"))
    joined = given.join(dropped, (F.col("_doc") == F.col("doc")) & (F.col("_row") == F.col("row")), "left")
    parts = joined.select("_given", "_places", F.split(F.coalesce("_given.text", F.lit("")), "\n").alias("_lines"))
    # The lines between dropped ones, as slices.
    bounds = F.concat(F.array(F.lit(-1)), F.col("_places"), F.array(F.size("_lines")))
    between = lambda stop, i: F.slice("_lines", F.get(bounds, i) + 2, stop - F.get(bounds, i) - 1)
    left = F.array_join(F.flatten(F.transform(F.slice(bounds, 2, F.size("_places") + 1), between)), "\n")
    text = F.when(F.col("_places").isNull(), F.coalesce("_given.text", F.lit(""))).otherwise(left)
    return parts.select(
        *(text.alias(c) if c == "text" else F.col("_given")[c].alias(c) for c in docs.columns),
        F.size("_lines").cast("long").alias("n_lines"), F.coalesce(F.size("_places"), F.lit(0)).cast("long").alias("n_dropped"))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of all documents, and digests of the texts that remain."""
    left = without_shared_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
