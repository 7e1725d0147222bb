"""Jobs over the labelled readings export: validation, projection, scaling,
sampling, statistics and the univariate feature selectors.

Every job takes the Spark session and the folder holding ``readings.parquet``
and returns a DataFrame; nothing is collected except per-class or
per-measure statistics of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nodewatch.functions.random import seeded_uniform_sql
from nodewatch.operators import prepare, sampling, stats
from nodewatch.operators.addresses import peer_address, peer_address_sql
from nodewatch.operators.ordinals import with_ordinal
from nodewatch.schema import IDENTIFIERS, LABEL, MEASURES
from nodewatch.sources.tables import read_table

SEED = 42
DEFAULT_CUTOFF = "2026-03-25 00:00:00"
SHARD_COUNT = 5


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.distinct_readings(_readings(spark, data_dir)).where(F.col(LABEL).isNotNull())


def complete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct readings with a label and all 17 measures: the model input."""
    return prepare.complete_labelled(_readings(spark, data_dir))


# ---------------------------------------------------------------- validation


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each export line once and give the first reason a reading is unfit for training."""
    return prepare.validate_readings(_readings(spark, data_dir))


def write_validated(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Valid readings once each to ``<out>/readings``; invalid ids with reason to ``<out>/quarantine``."""
    readings = _readings(spark, data_dir)
    verdict = prepare.validate_readings(readings)
    verdict.where(~F.col("valid")).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    valid_ids = verdict.where(F.col("valid")).select("reading_id")
    prepare.distinct_readings(readings).join(valid_ids, "reading_id", "left_semi").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/readings")


def project_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line without Timestamp, IP_Address and Node_ID."""
    return prepare.project_model_input(_readings(spark, data_dir))


def write_processed_csv(df: DataFrame, out_dir: str) -> None:
    """Write the processed table as headered CSV (no index column)."""
    df.write.mode("overwrite").option("header", True).csv(out_dir)


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label with the largest, smallest and midpoint class sizes."""
    counts = _labelled(spark, data_dir).groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    return counts.select(
        LABEL,
        "rows",
        F.max("rows").over(everything).alias("largest"),
        F.min("rows").over(everything).alias("smallest"),
    ).withColumn("midpoint", F.floor((F.col("largest") + F.col("smallest")) / 2).cast("bigint"))


# ------------------------------------------------------------------- scaling


def standardize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures as (x − mean) / population sd over each measure's non-null values."""
    distinct = prepare.distinct_readings(_readings(spark, data_dir))
    scaled, _ = prepare.standardize(distinct.select("reading_id", *MEASURES, LABEL))
    return scaled


def minmax_scale_by_cutoff(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Min-max scale with bounds from readings before ``cutoff`` (UTC), applied unclipped to all."""
    distinct = prepare.distinct_readings(_readings(spark, data_dir)).where(
        F.col("Timestamp").isNotNull()
    )
    cut = F.lit(f"{cutoff} UTC").cast("timestamp")
    split = F.when(F.col("Timestamp") < cut, F.lit("train")).otherwise(F.lit("test"))
    tagged = distinct.select("reading_id", split.alias("split"), *MEASURES, LABEL)
    scaled, _ = prepare.minmax_scale(tagged, tagged.where(F.col("split") == "train"))
    return scaled


def shift_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures shifted by their global minimum plus 1e-6."""
    distinct = prepare.distinct_readings(_readings(spark, data_dir)).select(
        "reading_id", *MEASURES, LABEL
    )
    return prepare.shift_non_negative(distinct)


# ---------------------------------------------------------------- statistics


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-pairs Pearson correlation of the measures over pairwise-complete readings."""
    return stats.correlation_matrix(prepare.distinct_readings(_readings(spark, data_dir)))


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed correlation of each measure with the label, ranked by strength."""
    return stats.target_correlation(prepare.distinct_readings(_readings(spark, data_dir)))


def select_anova(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top-k measures by one-way ANOVA F against the label."""
    scores = stats.anova_scores(complete_readings(spark, data_dir))
    return stats.selection_table(scores, F.col("rank") <= k)


def select_chi2_percentile(spark: SparkSession, data_dir: str, percentile: int = 25) -> DataFrame:
    """Top quarter of measures (4 of 17) by chi-square of shifted class sums."""
    k = len(MEASURES) * percentile // 100
    scores = stats.chi2_scores(complete_readings(spark, data_dir))
    return stats.selection_table(scores, F.col("rank") <= k)


def select_correlation(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top-k measures by absolute correlation with the label."""
    scores = stats.correlation_scores(complete_readings(spark, data_dir))
    return stats.selection_table(scores, F.col("rank") <= k)


# ------------------------------------------------------------------ sampling


def holdout_split(spark: SparkSession, data_dir: str, test_fraction: float = 0.2,
                  seed: int = SEED) -> DataFrame:
    """Shuffled train/test split of labelled readings with exactly ceil(n·f) test rows."""
    labelled = _labelled(spark, data_dir).select("reading_id", LABEL)
    return sampling.holdout_split(labelled, "reading_id", test_fraction, seed)


def assign_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Five shuffled cross-validation folds of near-equal size."""
    labelled = _labelled(spark, data_dir).select("reading_id")
    return sampling.assign_folds(labelled, "reading_id", k, seed)


def stratified_sample(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = SEED) -> DataFrame:
    """Exact-size class-proportional sample of labelled readings."""
    labelled = _labelled(spark, data_dir).select("reading_id", LABEL)
    return sampling.stratified_sample(labelled, "reading_id", LABEL, n, seed).select(
        "reading_id", LABEL
    )


def rebalance_classes(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Every class brought to the midpoint of the largest and smallest class sizes."""
    labelled = _labelled(spark, data_dir).select("reading_id", LABEL)
    out = sampling.rebalance_midpoint(labelled, "reading_id", LABEL, seed)
    return out.select("reading_id", "copy", LABEL)


# ---------------------------------------------------------- replay shards


def add_peer_address(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Every export line with a reproducible Pinged_IP.

    Repeated lines are numbered within their reading_id so each line draws
    independently.
    """
    lines = _readings(spark, data_dir).select("reading_id", "Node_ID")
    copy = F.row_number().over(Window.partitionBy("reading_id").orderBy("Node_ID"))
    numbered = lines.withColumn("_copy", copy)
    return numbered.select(
        "reading_id", "Node_ID", peer_address(seed, "reading_id", "_copy").alias("Pinged_IP")
    )


SHARD_COLUMNS = ["sensorId", "IP_Address", *MEASURES, "Pinged_IP", LABEL]


def prepare_training_shards(spark: SparkSession, data_dir: str, seed: int = SEED,
                            shards: int = SHARD_COUNT) -> DataFrame:
    """Five equal contiguous shards of 21-column readings; the remainder is dropped."""
    lines = _readings(spark, data_dir)
    n = lines.count()
    size = n // shards
    numbered = with_ordinal(lines, ["reading_id"], name="_pos").withColumn(
        "position", F.col("_pos") - 1
    )
    kept = numbered.where(F.col("position") < F.lit(size * shards))
    return kept.select(
        (F.floor(F.col("position") / F.lit(max(size, 1))) + 1).cast("int").alias("shard"),
        "position",
        F.col("Node_ID").alias("sensorId"),
        "IP_Address",
        *MEASURES,
        peer_address(seed, "position").alias("Pinged_IP"),
        LABEL,
    )


def write_shards(shards_df: DataFrame, out_dir: str) -> None:
    """One headered CSV folder per shard (``shard=<k>``), without the position column."""
    shards_df.drop("position").write.mode("overwrite").partitionBy("shard").option(
        "header", True
    ).csv(out_dir)


# ------------------------------------------------------------ column roles


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def column_roles(schema: T.StructType, target: str) -> list[tuple[str, int, str, bool]]:
    """(column, position, role, is_numeric) for every column of an uploaded table."""
    if target not in schema.fieldNames():
        return []
    out = []
    for i, f in enumerate(schema.fields, start=1):
        numeric = isinstance(f.dataType, _NUMERIC)
        if f.name == target:
            role = "target"
        elif f.name in IDENTIFIERS:
            role = "identifier"
        elif numeric:
            role = "feature"
        else:
            role = "ignored"
        out.append((f.name, i, role, numeric))
    return out


def feature_label_split(spark: SparkSession, data_dir: str, target: str = LABEL) -> DataFrame:
    """Target, identifier, feature and ignored columns of the readings table."""
    schema = _readings(spark, data_dir).schema
    return spark.createDataFrame(
        column_roles(schema, target),
        "column_name string, position int, role string, is_numeric boolean",
    )


# ------------------------------------------------------------ reference SQL

_DISTINCT = "(SELECT DISTINCT ON (reading_id) * FROM readings)"
_COMPLETE = (
    f"(SELECT * FROM {_DISTINCT} d WHERE Is_Malicious IS NOT NULL AND "
    + " AND ".join(f"{m} IS NOT NULL" for m in MEASURES)
    + ")"
)
_LABELLED = f"(SELECT * FROM {_DISTINCT} d WHERE Is_Malicious IS NOT NULL)"
_MEASURE_LIST = ", ".join(MEASURES)
_U = seeded_uniform_sql(SEED, "reading_id")

VALIDATE_READINGS_SQL = f"""
SELECT reading_id, reason IS NULL AS valid, reason, copies::INT AS copies FROM (
  SELECT reading_id, count(*) AS copies,
         CASE WHEN first(Is_Malicious) IS NULL THEN 'missing_label'
              WHEN first(Is_Malicious) NOT IN (0, 1) THEN 'bad_label'
              WHEN bool_or({' OR '.join(f'{m} IS NULL' for m in MEASURES)}) THEN 'missing_measure'
         END AS reason
  FROM readings GROUP BY reading_id)
"""

PROJECT_READINGS_SQL = f"SELECT reading_id, {_MEASURE_LIST}, Is_Malicious FROM readings"

CLASS_COUNTS_SQL = f"""
WITH c AS (SELECT Is_Malicious, count(*) AS rows FROM {_LABELLED} l GROUP BY 1)
SELECT Is_Malicious, rows, max(rows) OVER () AS largest, min(rows) OVER () AS smallest,
       (max(rows) OVER () + min(rows) OVER ()) // 2 AS midpoint
FROM c
"""

STANDARDIZE_MEASURES_SQL = f"""
WITH d AS {_DISTINCT},
s AS (SELECT {', '.join(f'avg({m}) AS {m}_mu, stddev_pop({m}) AS {m}_sd' for m in MEASURES)} FROM d)
SELECT reading_id,
  {', '.join(f'CASE WHEN {m} IS NULL THEN NULL WHEN {m}_sd = 0 THEN 0.0 ELSE ({m} - {m}_mu) / {m}_sd END AS {m}' for m in MEASURES)},
  Is_Malicious
FROM d, s
"""

MINMAX_SCALE_BY_CUTOFF_SQL = f"""
WITH d AS (SELECT *, CASE WHEN "Timestamp" < TIMESTAMPTZ '{DEFAULT_CUTOFF}+00' THEN 'train' ELSE 'test' END AS split
           FROM {_DISTINCT} x WHERE "Timestamp" IS NOT NULL),
s AS (SELECT {', '.join(f'min({m}) AS {m}_lo, max({m}) AS {m}_hi' for m in MEASURES)} FROM d WHERE split = 'train')
SELECT reading_id, split,
  {', '.join(f'CASE WHEN {m} IS NULL THEN NULL WHEN {m}_hi = {m}_lo THEN 0.0 ELSE ({m} - {m}_lo) / ({m}_hi - {m}_lo) END AS {m}' for m in MEASURES)},
  Is_Malicious
FROM d, s
"""

SHIFT_NON_NEGATIVE_SQL = f"""
WITH d AS {_DISTINCT},
m AS (SELECT least({', '.join(f'min({x})' for x in MEASURES)}) AS gmin FROM d)
SELECT reading_id, {', '.join(f'{x} - gmin + 0.000001 AS {x}' for x in MEASURES)}, Is_Malicious FROM d, m
"""

CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b,
       count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
             AND var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0
             AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0
            THEN corr({a}, {b}) END AS r
FROM {_DISTINCT} d"""
    for a in MEASURES
    for b in MEASURES
)

TARGET_CORRELATION_SQL = (
    "SELECT feature, position, n, r, abs(r) AS abs_r, "
    "row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, position)::INT AS rank FROM (\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{m}' AS feature, {i + 1} AS position,
       count(*) FILTER (WHERE {m} IS NOT NULL AND Is_Malicious IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE {m} IS NOT NULL AND Is_Malicious IS NOT NULL) >= 2
             AND var_pop({m}) FILTER (WHERE Is_Malicious IS NOT NULL) > 0
             AND var_pop(Is_Malicious) FILTER (WHERE {m} IS NOT NULL) > 0
            THEN corr({m}, Is_Malicious) END AS r
FROM {_DISTINCT} d"""
        for i, m in enumerate(MEASURES)
    )
    + ") s"
)


def _selection_sql(scores_sql: str, selected: str) -> str:
    return f"""
SELECT feature, position, score, rank, {selected} AS selected FROM (
  SELECT feature, position, score::DOUBLE AS score,
         row_number() OVER (ORDER BY score DESC NULLS LAST, position)::INT AS rank
  FROM ({scores_sql}) s) r
"""


def _anova_scores_sql() -> str:
    means = ", ".join(f"avg({m}) AS mc_{i}" for i, m in enumerate(MEASURES))
    overall = ", ".join(f"avg({m}) AS mu_{i}" for i, m in enumerate(MEASURES))
    parts = []
    for i, m in enumerate(MEASURES):
        parts.append(
            f"""SELECT '{m}' AS feature, {i + 1} AS position,
  CASE WHEN k >= 2 AND ssw_{i} > 0 THEN (ssb_{i} / (k - 1)) / (ssw_{i} / (n - k)) END AS score
FROM tot"""
        )
    ssb = ", ".join(f"(SELECT sum(nc * pow(mc_{i} - mu_{i}, 2)) FROM cls, mu) AS ssb_{i}" for i in range(len(MEASURES)))
    ssw = ", ".join(
        f"(SELECT sum(pow(d.{m} - cls.mc_{i}, 2)) FROM d JOIN cls USING (Is_Malicious)) AS ssw_{i}"
        for i, m in enumerate(MEASURES)
    )
    return f"""WITH d AS {_COMPLETE},
cls AS (SELECT Is_Malicious, count(*) AS nc, {means} FROM d GROUP BY 1),
mu AS (SELECT {overall} FROM d),
tot AS (SELECT (SELECT count(*) FROM cls) AS k, (SELECT count(*) FROM d) AS n, {ssb}, {ssw})
""" + "\nUNION ALL\n".join(parts)


SELECT_ANOVA_SQL = _selection_sql(_anova_scores_sql(), "rank <= 5")

def _chi2_sql() -> str:
    gmin = f"(SELECT least({', '.join(f'min({x})' for x in MEASURES)}) FROM {_COMPLETE} c0)"
    parts = []
    for i, m in enumerate(MEASURES):
        parts.append(
            f"""SELECT '{m}' AS feature, {i + 1} AS position, (
  SELECT sum(CASE WHEN e <> 0 THEN pow(o - e, 2) / e END) FROM (
    SELECT sum(x) AS o, count(*) * 1.0 / max(n) * max(t) AS e FROM (
      SELECT Is_Malicious, {m} - {gmin} + 0.000001 AS x,
             count(*) OVER () AS n, sum({m} - {gmin} + 0.000001) OVER () AS t
      FROM {_COMPLETE} c) s GROUP BY Is_Malicious) g) AS score"""
        )
    return _selection_sql("\nUNION ALL\n".join(parts), f"rank <= {len(MEASURES) * 25 // 100}")


SELECT_CHI2_PERCENTILE_SQL = _chi2_sql()

SELECT_CORRELATION_SQL = _selection_sql(
    "\nUNION ALL\n".join(
        f"""SELECT '{m}' AS feature, {i + 1} AS position,
  CASE WHEN var_pop({m}) > 0 AND var_pop(Is_Malicious) > 0 THEN abs(corr({m}, Is_Malicious)) END AS score
FROM {_COMPLETE} c"""
        for i, m in enumerate(MEASURES)
    ),
    "rank <= 5",
)

_SHUFFLED = f"""(SELECT reading_id, Is_Malicious,
    row_number() OVER (ORDER BY {_U}, reading_id) AS rk
  FROM (SELECT reading_id, Is_Malicious FROM {_LABELLED} l) x)"""

HOLDOUT_SPLIT_SQL = f"""
SELECT reading_id, Is_Malicious, rk <= (SELECT ceil(count(*) * 0.2) FROM {_LABELLED} l2) AS is_test
FROM {_SHUFFLED} s
"""

ASSIGN_FOLDS_SQL = f"SELECT reading_id, ((rk - 1) % 5 + 1)::INT AS fold FROM {_SHUFFLED} s"

STRATIFIED_SAMPLE_SQL = f"""
WITH d AS (SELECT reading_id, Is_Malicious FROM {_LABELLED} l),
c AS (SELECT Is_Malicious, count(*) AS nc FROM d GROUP BY 1),
t AS (SELECT sum(nc) AS big_n FROM c),
q0 AS (SELECT c.*, (1000 * nc) // big_n AS base, (1000 * nc) % big_n AS rem, big_n FROM c, t),
q1 AS (SELECT *, row_number() OVER (ORDER BY rem DESC, Is_Malicious) AS ord FROM q0),
q AS (SELECT Is_Malicious,
             CASE WHEN 1000 >= big_n THEN nc
                  ELSE base + CASE WHEN ord <= 1000 - (SELECT sum(base) FROM q0) THEN 1 ELSE 0 END END AS quota
      FROM q1),
r AS (SELECT d.*, row_number() OVER (PARTITION BY Is_Malicious ORDER BY {_U}, reading_id) AS rk FROM d)
SELECT reading_id, Is_Malicious FROM r JOIN q USING (Is_Malicious) WHERE rk <= quota
"""

REBALANCE_CLASSES_SQL = f"""
WITH d AS (SELECT reading_id, Is_Malicious FROM {_LABELLED} l),
c AS (SELECT Is_Malicious, count(*) AS nc FROM d GROUP BY 1),
t AS (SELECT (max(nc) + min(nc)) // 2 AS t FROM c),
r AS (SELECT d.*, row_number() OVER (PARTITION BY Is_Malicious ORDER BY {_U}, reading_id) AS rk FROM d),
keep AS (SELECT r.reading_id, 1 AS copy, r.Is_Malicious FROM r JOIN c USING (Is_Malicious), t
         WHERE c.nc >= t.t AND r.rk <= t.t),
draws AS (SELECT c.Is_Malicious, g.j,
                 floor({seeded_uniform_sql(SEED, 'c.Is_Malicious', 'g.j', "'draw'")} * c.nc) + 1 AS rk
          FROM c, t, range(1, t.t + 1) g(j) WHERE c.nc < t.t),
grown AS (SELECT r.reading_id,
                 row_number() OVER (PARTITION BY r.Is_Malicious, r.reading_id ORDER BY draws.j) AS copy,
                 r.Is_Malicious
          FROM draws JOIN r ON r.Is_Malicious = draws.Is_Malicious AND r.rk = draws.rk)
SELECT reading_id, copy::INT AS copy, Is_Malicious FROM keep
UNION ALL
SELECT reading_id, copy::INT AS copy, Is_Malicious FROM grown
"""

ADD_PEER_ADDRESS_SQL = f"""
SELECT reading_id, Node_ID, {peer_address_sql(SEED, 'reading_id', '_copy')} AS Pinged_IP
FROM (SELECT reading_id, Node_ID, row_number() OVER (PARTITION BY reading_id ORDER BY Node_ID) AS _copy
      FROM readings) r
"""

PREPARE_TRAINING_SHARDS_SQL = f"""
WITH n AS (SELECT count(*) // {SHARD_COUNT} AS s FROM readings),
p AS (SELECT *, row_number() OVER (ORDER BY reading_id) - 1 AS position FROM readings)
SELECT (position // s + 1)::INT AS shard, position, Node_ID AS sensorId, IP_Address, {_MEASURE_LIST},
       {peer_address_sql(SEED, 'position')} AS Pinged_IP, Is_Malicious
FROM p, n WHERE position < s * {SHARD_COUNT}
"""

FEATURE_LABEL_SPLIT_SQL = f"""
SELECT column_name, position::INT AS position,
       CASE WHEN column_name = '{LABEL}' THEN 'target'
            WHEN column_name IN ({', '.join(f"'{c}'" for c in IDENTIFIERS)}) THEN 'identifier'
            WHEN is_numeric THEN 'feature' ELSE 'ignored' END AS role,
       is_numeric
FROM (SELECT column_name, row_number() OVER () AS position,
             column_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE', 'HUGEINT')
               OR column_type LIKE 'DECIMAL%' AS is_numeric
      FROM (DESCRIBE readings)) c
"""
