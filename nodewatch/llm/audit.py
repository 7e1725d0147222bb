"""Audit how document filters interact when they are applied one after another, in every order.

What an order's filters do to a document depends only on which of them it
fails.  One pass over the documents judges each by every filter; those that
fail the same ones are then counted together.  The filters are applied to these
groups in every order, so the plan and what the joins hold stay as small as they are,
however many documents there are.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nodewatch.llm.corpus import text_slices
from nodewatch.llm.shingles import word_hashes
from nodewatch.session import written
from nodewatch.sources.tables import read_table

#: Documents that one task compares with the first of their text, where the usual number of tasks would leave it more.
BUCKET_ROWS = 2_000_000
#: Characters that mark-up and shell text are full of.
MARKS = b"#$%&*|"
MEASURES = ["n_chars", "n_capitals", "n_marks", "n_words", "n_distinct"]

#: A document fails a filter where its condition holds.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "n_marks > 0",
}
#: The filter for texts that a document with a smaller id has as well.
REPEATED = "E"


def measures(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """MEASURES of texts given by their UTF-8 bytes; words are told apart by 64-bit hashes."""
    def counts(of: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(of))[offsets])

    words, first = word_hashes(data, offsets, cased=True)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    order = np.lexsort((words, owner))
    words, owner = words[order], owner[order]
    new = np.append(True, (words[1:] != words[:-1]) | (owner[1:] != owner[:-1]))[: len(words)]
    return [counts(data & 0xC0 != 0x80), counts((data >= 65) & (data <= 90)), counts(np.isin(data, np.frombuffer(MARKS, np.uint8))),
            np.diff(first), np.bincount(owner[new], minlength=len(offsets) - 1)]


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, part, digest) and MEASURES per document; a null text counts as empty."""
    names = ["doc_id", "part", "digest", *MEASURES]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, last - first) for c in names[:3]), *(pa.array(m, pa.int64()) for m in measures(data, offsets))], names)

    given = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.md5(F.coalesce("text", F.lit(""))).alias("digest"), "text")
    return given.mapInArrow(run, f"doc_id long, part string, digest string, {' long, '.join(MEASURES)} long")


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc, part, digest, failures, good, toxic) per document; failures lists the filters that need no other document.

    ``part`` is the language, or empty for none; ``good`` and ``toxic`` are 1 where the labels say so.
    """
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    failures = F.filter(F.array(*(F.when(F.expr(fails), F.lit(name)) for name, fails in FILTERS.items())), lambda name: name.isNotNull())
    found = measured(docs).select("doc_id", "part", "digest", failures.alias("failures")).join(known, "doc_id", "left")
    return found.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("doc"), "part", "digest", "failures",
                        F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))


def failure_groups(rows: DataFrame) -> DataFrame:
    """Counts of ``judged`` documents per part and failures, REPEATED among them: rows, good and toxic."""
    first = rows.groupBy("digest").agg(F.min("doc").alias("doc")).withColumn("first", F.lit(True))
    failures = F.when(F.col("first"), F.col("failures")).otherwise(F.array_append("failures", F.lit(REPEATED)))
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + rows.count() // BUCKET_ROWS)
    return rows.repartition(tasks, "digest", "doc").join(first, ["digest", "doc"], "left").groupBy("part", failures.alias("failures")).agg(
        F.count("*").alias("rows"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))


def _removed(groups: DataFrame, names: str) -> DataFrame:
    """What each filter removes after every set of other filters: part, before, filter, removed, good_lost and toxic_lost."""
    sets = F.array(*(F.lit("".join(before)) for size in range(len(names)) for before in combinations(names, size)))
    failing = groups.select("*", F.explode("failures").alias("filter")).select("*", F.explode(sets).alias("before"))
    left = failing.where(~F.exists("failures", lambda name: F.col("before").contains(name)))
    return left.groupBy("part", "before", "filter").agg(
        F.sum("rows").alias("removed"), F.sum("good").alias("good_lost"), F.sum("toxic").alias("toxic_lost"))


def _steps(names: str) -> Column:
    """Every step of every order of the filters as an array of structs; ``before`` names the earlier filters in sorted order."""
    steps = [{"filter_order": "".join(order), "step": i + 1, "filter": name, "before": "".join(sorted(order[:i]))}
             for order in permutations(names) for i, name in enumerate(order)]
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, filter string, before string>>")


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts for every order of the filters, per part of ``docs`` (doc_id, text, lang).

    One row per part, order and step, also where nothing is removed: kept after
    the step, removed by it, redundant (fails its filter, but was removed
    before), unique_fails (fails no other filter), good_lost and toxic_lost
    (removed with that label, from ``labels`` with doc_id, quality and toxic) and
    shapley, what the filter removes summed over all orders.  Repeated rows are
    documents of their own.  Of equal texts, those with the least doc_id pass the
    filter for repeated texts.  An empty table gives no rows.
    """
    names = "".join([*FILTERS, REPEATED])
    groups = written(failure_groups(written(judged(docs, labels), "judged")), "failure_groups")
    parts = groups.groupBy("part").agg(F.sum("rows").alias("rows"))
    steps = parts.select("part", "rows", F.inline(_steps(names))).join(_removed(groups, names), ["part", "before", "filter"], "left")
    steps = steps.fillna(0, ["removed", "good_lost", "toxic_lost"])
    of_filter, so_far = Window.partitionBy("part", "filter"), Window.partitionBy("part", "filter_order").orderBy("step")
    removed_after = lambda filters: F.max(F.when(F.length("before") == filters, F.col("removed"))).over(of_filter)
    return steps.select(
        "part", "filter_order", "step", (F.col("rows") - F.sum("removed").over(so_far)).alias("kept"), "removed",
        (removed_after(0) - F.col("removed")).alias("redundant"), removed_after(len(names) - 1).alias("unique_fails"),
        "good_lost", "toxic_lost", F.sum("removed").over(of_filter).alias("shapley"))


def audited_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five filters interact on all documents, by language."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return filter_audit(docs, read_table(spark, data_dir, "labels"))
