"""Find licence notices in documents, paragraph by paragraph.

A line is a paragraph of its own, unless a notice runs on over its end: where the
words on both sides of a line break follow each other in a known notice, and no
sentence ends between them, the lines are one paragraph.  Comment marks around
the break don't matter.

A logistic regression over hashed words and word pairs names the licence family
of a paragraph.  It learns from the families' usual notices, cut and shortened in
many ways, against ordinary paragraphs of the corpus and notices of made-up
licences.  A prediction counts only above the highest probability that unknown
paragraphs, held out from the fit, reach.  Then the paragraph must hold most of
the word pairs of one of the family's notices; else its licence is unknown.

Everything runs as DataFrame operations and MLlib transformers.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nodewatch.session import written
from nodewatch.sources.tables import read_table

#: Usual notices by licence family.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License, Version 2.0 (the License)",
               "Released under the Apache License 2.0.", "SPDX-License-Identifier: Apache-2.0"],
    "mit": ["Released under the MIT License.", "Licensed under the MIT license.", "This project is licensed under the terms of the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "SPDX-License-Identifier: MIT"],
    "bsd": ["Released under the BSD License.", "Licensed under the 3-Clause BSD License.", "SPDX-License-Identifier: BSD-3-Clause",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.", "Released under the GNU GPL v3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
            "SPDX-License-Identifier: GPL-3.0-or-later"],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 3.", "SPDX-License-Identifier: LGPL-3.0-or-later",
             "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "SPDX-License-Identifier: MPL-2.0"],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc0": ["Released under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and related rights to this work."],
}
#: Notices that name no known family.
OTHER_NOTICES = ["Licensed under the terms of the company agreement.", "This work is licensed for internal use only.",
                 "Released under a custom license.", "All rights reserved. No license is granted.", "See the license file for details.",
                 "Copyright by the authors. All rights reserved.", "This software is provided under the vendor license, version 2."]
#: Labels of the classifier: ordinary text, notices of no known family, and the families.
FAMILIES = ["none", "unknown", *NOTICES]
#: Most paragraphs of the corpus that the classifier learns from, and the most documents they are taken from.
TRAIN_PARAGRAPHS, TRAIN_DOCUMENTS = 5_000, 1_000
#: Lower-case words that keep a paragraph out of the ordinary ones, as it may be a notice.
NOTICE_WORDS = "licen[cs]e|copyright|rights reserved|released under|permission is hereby|redistribution and use"
#: Share of a notice's word pairs that a paragraph must hold.
LEAST_OVERLAP = 0.6
FEATURES = 1 << 15
#: Stands for a line break inside a notice; Unicode keeps this code point free for such internal use.
WRAP = "\ufdd0"


def _wraps() -> str:
    """A pattern of the line breaks inside known notices, by the words before and after them."""
    before = defaultdict(set)
    for notice in sum(NOTICES.values(), OTHER_NOTICES):
        words = re.findall(r"[^\W_]+", notice.lower())
        for a, b in zip(words, words[1:]):
            before[b].add(a)
    letter, marks = r"[\p{L}\p{N}]", r"[^\p{L}\p{N}\n"
    ways = (rf"(?={marks}]{{0,80}}+{b}(?!{letter}))(?<=(?<!{letter})(?:{'|'.join(sorted(a))}){marks}.!?]{{0,80}}\n)"
            for b, a in sorted(before.items()))
    # Two quick tests come first, as most lines end a sentence or begin with no word of a notice.
    first = rf"(?<![.!?]\r?\n)(?={marks}]{{0,80}}+(?:{'|'.join(sorted(before))})(?!{letter}))"
    return rf"(?i)\n{first}(?:{'|'.join(ways)})"


def words_of(text: Column) -> Column:
    """Lower-case words and numbers."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def with_terms(paragraphs: DataFrame) -> DataFrame:
    """Add the paragraph's distinct word pairs, and its words and pairs as terms."""
    split = paragraphs.withColumn("_words", words_of(F.col("paragraph")))
    pairs = F.zip_with(F.slice("_words", 1, F.greatest(F.size("_words") - 1, F.lit(0))),
                       F.slice("_words", 2, F.greatest(F.size("_words") - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    return split.withColumn("pairs", pairs).withColumn("terms", F.concat("_words", "pairs")).drop("_words")


def paragraphs_of(docs: DataFrame) -> DataFrame:
    """(doc_id, place, paragraph): lines that aren't blank, wrapped notices in one; place is the first line's number from 0."""
    joined = F.regexp_replace(F.replace(F.coalesce("text", F.lit("")), F.lit(WRAP), F.lit(" ")), F.lit(_wraps()), F.lit(WRAP))
    parts = docs.select("doc_id", F.split(joined, "\n").alias("_parts"))
    # Blank lines take the places of those that joined an earlier one.
    wraps = lambda p: F.length(p) - F.length(F.replace(p, F.lit(WRAP), F.lit("")))
    padded = F.flatten(F.transform("_parts", lambda p: F.concat(
        F.array(F.replace(p, F.lit(WRAP), F.lit("\n"))), F.array_repeat(F.lit(""), wraps(p)))))
    parts = parts.withColumn("_parts", F.when(F.exists("_parts", lambda p: F.contains(p, F.lit(WRAP))), padded).otherwise(F.col("_parts")))
    # The outer form, as the plain one would split every text a second time to test for empty arrays.
    return parts.select("doc_id", F.posexplode_outer("_parts").alias("place", "paragraph")).where(F.trim("paragraph") != "")


def _examples(docs: DataFrame) -> DataFrame:
    """(label, paragraph) to learn from: notices without some of their first and last words, and ordinary paragraphs."""
    notices = [(FAMILIES.index(f), n) for f, texts in (NOTICES | {"unknown": OTHER_NOTICES}).items() for n in texts]
    table = docs.sparkSession.createDataFrame(notices, "label int, notice string").withColumn("_words", F.split("notice", " "))
    cut = table.withColumn("first", F.explode(F.sequence(F.lit(0), F.lit(3)))).withColumn("less", F.explode(F.sequence(F.lit(0), F.lit(2))))
    part = F.slice("_words", F.col("first") + 1, F.greatest(F.size("_words") - F.col("first") - F.col("less"), F.lit(3)))
    cut = cut.where("first < size(_words) - 2").select("label", F.concat_ws(" ", part).alias("paragraph"))
    some = docs.where("length(text) > 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_DOCUMENTS)
    ordinary = paragraphs_of(some).where(~F.lower("paragraph").rlike(NOTICE_WORDS))
    ordinary = ordinary.orderBy(F.xxhash64("paragraph"), "paragraph").limit(TRAIN_PARAGRAPHS)
    return cut.union(ordinary.select(F.lit(0), "paragraph"))


@dataclass
class LicenseClassifier:
    """The fitted stages, and the least probability that counts for a known family."""

    stages: PipelineModel
    least_probability: float

    def scored(self, paragraphs: DataFrame) -> DataFrame:
        """Add family, by the largest probability, and that probability."""
        out = self.stages.transform(with_terms(paragraphs))
        out = out.withColumn("probability", F.array_max(vector_to_array("probability")))
        return out.withColumn("family", F.get(F.array(*map(F.lit, FAMILIES)), F.col("prediction").cast("int"))).drop(
            "terms", "features", "rawPrediction", "prediction")


def train(docs: DataFrame) -> LicenseClassifier:
    """Fit on the notices and a bounded sample of ordinary paragraphs; every fifth example is held out to calibrate."""
    examples = written(_examples(docs).coalesce(1), "notices")
    held_out = F.pmod(F.xxhash64("paragraph"), F.lit(5)) == 0
    stages = Pipeline(stages=[HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features"),
                              LogisticRegression(family="multinomial", regParam=1e-4, maxIter=50, labelCol="label")])
    classifier = LicenseClassifier(stages.fit(with_terms(examples.where(~held_out | (F.col("label") > 1)))), 0.5)
    known = F.col("family").isin(list(NOTICES))
    highest = classifier.scored(examples.where(held_out & (F.col("label") < 2))).where(known).agg(F.max("probability")).first()[0]
    classifier.least_probability = max(0.5, highest or 0.0)
    return classifier


def find_licenses(docs: DataFrame, classifier: LicenseClassifier) -> DataFrame:
    """One row per paragraph with a licence notice: doc_id, place, family, probability, overlap and paragraph.

    ``place`` is the number of the paragraph's first line from 0.  ``family`` is unknown
    where the classifier is not sure enough or no notice of its family confirms
    it, but the paragraph has at least a pair of words in common with a known
    notice; ``overlap`` is the best notice's share of word pairs found.  Texts that
    are null, empty or without notices have no rows; repeated rows are all
    reported.
    """
    spark = docs.sparkSession
    notices = with_terms(spark.createDataFrame([(f, n) for f, texts in (NOTICES | {"unknown": OTHER_NOTICES}).items() for n in texts], "_family string, paragraph string"))
    notices = notices.groupBy("_family").agg(F.collect_list("pairs").alias("_notices"))  # a row per family
    found = classifier.scored(paragraphs_of(docs)).where("family <> 'none'")
    joined = found.join(F.broadcast(notices), F.col("family") == F.col("_family"), "left")
    shares = F.transform("_notices", lambda n: F.size(F.array_intersect(n, F.col("pairs"))) / F.size(F.array_distinct(n)))
    joined = joined.withColumn("overlap", F.array_max(shares)).where("overlap > 0")  # no notice has none of the known word pairs
    confirmed = (F.col("overlap") >= LEAST_OVERLAP) & (F.col("probability") >= classifier.least_probability)
    return joined.select(
        "doc_id", "place", F.when(confirmed, F.col("family")).otherwise("unknown").alias("family"), "probability", "overlap", "paragraph")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_licenses(docs, train(docs))
