"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document; the ledger keeps what was measured
and one bit per failed rule.  A policy is a set of rules, so a new version of it,
or a question such as how many documents one rule alone rejects, needs no text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nodewatch.sources.tables import read_table

#: Characters that separate words: space and the controls 9 to 13.
SPACES = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals"]

#: A document fails a rule where its condition holds; the place in this list is the rule's bit.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 50,
    "repeated_words": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "symbols": lambda m: 100 * m["n_symbols"] > 10 * m["n_words"],
    "repeated_lines": lambda m: (m["n_dup_lines"] > 3) & (100 * m["n_dup_lines"] > 30 * m["n_lines"]),
    "word_length": lambda m: (m["word_chars"] < 3 * m["n_words"]) | (m["word_chars"] > 10 * m["n_words"]),
    "capitals": lambda m: 100 * m["n_capitals"] > 30 * m["word_chars"],
}
#: Versions of the policy; documents that fail none of a version's rules are kept.
POLICIES = {1: ["few_words", "repeated_words"], 2: list(RULES)}


def rule_mask(rules: list[str]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often it occurs and wherever the optimizer moves the whole."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words in windows of three that occur twice or more.

    Each window is one number: the upper bits are its hash, the lower ones its
    place.  In order, windows with equal words are neighbours, which differ in
    the lower bits only.  A repeated window covers its words up to the next
    repeated one, three at most.
    """
    def window(place: Column, low: Column) -> Column:
        return F.xxhash64(*(F.get(words, place + i) for i in range(3))).bitwiseAND(F.bitwise_not(low)).bitwiseOR(place)

    def repeats(windows: Column, low: Column) -> Column:
        same = [lambda x, i, by=by: x.bitwiseXOR(F.get(windows, i + by)).between(F.lit(0), low) for by in (1, -1)]
        return F.array_sort(F.transform(F.filter(windows, lambda x, i: same[0](x, i) | same[1](x, i)), lambda x: x.bitwiseAND(low)))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - x, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    low = F.pow(F.lit(2.0), F.ceil(F.log2(F.size(words) + 2))).cast("long") - 1
    counted = _let(low, lambda low: _let(
        F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: window(i, low))),
        lambda windows: _let(repeats(windows, low), covered)))
    return F.when(F.size(words) < 3, F.lit(0).cast("long")).otherwise(counted)


def measured() -> Column:
    """All measures of the column text; a null text has no words."""
    def removed(text: Column, characters: str) -> Column:
        return F.length(text) - F.length(F.translate(text, characters, ""))

    def measures(text: Column) -> Column:
        words = F.filter(F.split(F.translate(text, SPACES, " " * len(SPACES)), " +"), lambda w: w != "")
        lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
        of_words = _let(words, lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated")))
        of_lines = _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated")))
        return _let(F.struct(of_words.alias("w"), of_lines.alias("l")), lambda m: F.struct(*(
            value.cast("long").alias(name) for name, value in zip(MEASURES, [
                m["w"]["n"], F.length(F.translate(text, SPACES, "")), removed(text, SYMBOLS), m["l"]["n"], m["l"]["repeated"],
                m["w"]["repeated"], removed(text, CAPITALS)]))))

    return _let(F.coalesce("text", F.lit("")), measures)


def failures(measures: Column) -> Column:
    """The sum of the failed rules' bits."""
    bits = [F.when(rule(measures), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())]
    return sum(bits[1:], bits[0])


def ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ledger: its measures, and failures with a bit per failed rule.

    A column of this name in ``docs`` is replaced.
    """
    judged = _let(measured(), lambda m: F.struct(*(m[name].alias(name) for name in MEASURES), failures(m).alias("failures")))
    return docs.withColumn("ledger", judged)


def passes(version: int = 2) -> Column:
    """Whether a ledger's row is kept by a version of the policy."""
    return F.col("ledger.failures").bitwiseAND(F.lit(rule_mask(POLICIES[version]))) == 0


def keeps(version: int = 2) -> Column:
    """Whether a document's column text fails no rule of a version of the policy, without a ledger."""
    return _let(measured(), lambda m: failures(m).bitwiseAND(F.lit(rule_mask(POLICIES[version]))) == 0)


def ablation(rows: DataFrame, version: int = 2) -> DataFrame:
    """Per rule of a version: documents that fail it, and those that no other rule rejects."""
    mask = rule_mask(POLICIES[version])
    counts = rows.groupBy(F.col("ledger.failures").bitwiseAND(F.lit(mask)).alias("failures")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(rule_mask([rule])).alias("bit")) for rule in POLICIES[version])))
    return counts.select("*", rules.alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("failures").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("fails"),
        F.sum(F.when(F.col("failures") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("fails_alone"))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of all documents under the current policy.

    base_failed tells of the first version's rules, kept of all rules.  Repeated
    rows are judged alike, a null or empty text fails for its few words.
    """
    rows = ledger(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "ledger.*", (~passes(1)).alias("base_failed"), passes().alias("kept"))
