"""Readings jobs against reference SQL, worked examples and sampling laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nodewatch.operators import prepare, sampling, stats
from nodewatch.plans import readings as R
from tests.oracle import assert_same_rows, duck

CASES = [
    ("validate_readings", R.validate_readings, R.VALIDATE_READINGS_SQL),
    ("project_readings", R.project_readings, R.PROJECT_READINGS_SQL),
    ("class_counts", R.class_counts, R.CLASS_COUNTS_SQL),
    ("standardize_measures", R.standardize_measures, R.STANDARDIZE_MEASURES_SQL),
    ("minmax_scale_by_cutoff", R.minmax_scale_by_cutoff, R.MINMAX_SCALE_BY_CUTOFF_SQL),
    ("shift_non_negative", R.shift_non_negative, R.SHIFT_NON_NEGATIVE_SQL),
    ("correlation_matrix", R.correlation_matrix, R.CORRELATION_MATRIX_SQL),
    ("target_correlation", R.target_correlation, R.TARGET_CORRELATION_SQL),
    ("select_anova", R.select_anova, R.SELECT_ANOVA_SQL),
    ("select_chi2_percentile", R.select_chi2_percentile, R.SELECT_CHI2_PERCENTILE_SQL),
    ("select_correlation", R.select_correlation, R.SELECT_CORRELATION_SQL),
    ("holdout_split", R.holdout_split, R.HOLDOUT_SPLIT_SQL),
    ("assign_folds", R.assign_folds, R.ASSIGN_FOLDS_SQL),
    ("stratified_sample", R.stratified_sample, R.STRATIFIED_SAMPLE_SQL),
    ("rebalance_classes", R.rebalance_classes, R.REBALANCE_CLASSES_SQL),
    ("add_peer_address", R.add_peer_address, R.ADD_PEER_ADDRESS_SQL),
    ("prepare_training_shards", R.prepare_training_shards, R.PREPARE_TRAINING_SHARDS_SQL),
    ("feature_label_split", R.feature_label_split, R.FEATURE_LABEL_SPLIT_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, con, name, job, sql):
    assert_same_rows(job(spark, sf001), con, sql)


@pytest.fixture(scope="module")
def odd_con():
    import os
    return duck(os.path.join(os.environ["TEST_DATA_DIR"], "odd"))


@pytest.mark.parametrize("name,job,sql", CASES[:12], ids=[c[0] for c in CASES[:12]])
def test_job_matches_sql_on_odd_rows(spark, odd_con, name, job, sql):
    import os
    assert_same_rows(job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")), odd_con, sql)


def _xy(spark):
    rows = [(i, float(x), y) for i, (x, y) in enumerate(zip([1, 2, 3, 5, 6, 7], [0, 0, 0, 1, 1, 1]))]
    return spark.createDataFrame(rows, "reading_id long, x double, Is_Malicious int")


def test_univariate_scores_worked_example(spark):
    df = _xy(spark)
    f = stats.anova_scores(df, ["x"]).first()["score"]
    r = stats.correlation_scores(df, ["x"]).first()["score"]
    chi = stats.chi2_scores(df, ["x"]).first()["score"]
    assert f == pytest.approx(24.0)
    assert r == pytest.approx(0.925820, abs=1e-6)
    assert chi == pytest.approx(7.999997, abs=1e-6)


def test_scalers_worked_example(spark):
    df = _xy(spark)
    z, _ = prepare.standardize(df, measures=["x"])
    mm, _ = prepare.minmax_scale(df, df, measures=["x"])
    assert z.orderBy("reading_id").first()["x"] == pytest.approx(-1.388730, abs=1e-6)
    assert mm.where("reading_id = 2").first()["x"] == pytest.approx(0.333333, abs=1e-6)


def test_constant_measure_scales_to_zero(spark):
    df = spark.createDataFrame([(1, 3.0), (2, 3.0), (3, None)], "reading_id long, x double")
    z, _ = prepare.standardize(df, measures=["x"])
    assert [r["x"] for r in z.orderBy("reading_id").collect()] == [0.0, 0.0, None]


def test_split_and_fold_sizes_on_13_rows(spark):
    df = spark.range(13).withColumnRenamed("id", "rid")
    assert sampling.holdout_split(df, "rid", 0.2, 42).where("is_test").count() == 3
    folds = sampling.assign_folds(df, "rid", 5, 42).groupBy("fold").count().orderBy("fold")
    assert [r["count"] for r in folds.collect()] == [3, 3, 3, 2, 2]


def test_split_ignores_partitioning(spark):
    df = spark.range(500).withColumnRenamed("id", "rid")
    a = sampling.holdout_split(df.repartition(7), "rid", 0.3, 42).where("is_test")
    b = sampling.holdout_split(df.coalesce(1), "rid", 0.3, 42).where("is_test")
    assert sorted(r.rid for r in a.collect()) == sorted(r.rid for r in b.collect())
    assert a.count() == 150


def test_rebalance_worked_examples(spark):
    rows = [(i, 0) for i in range(7)] + [(10 + i, 1) for i in range(2)]
    df = spark.createDataFrame(rows, "rid long, y int")
    out = sampling.rebalance_midpoint(df, "rid", "y", 42)
    assert {r["y"]: r["count"] for r in out.groupBy("y").count().collect()} == {0: 4, 1: 4}
    assert out.where("y = 0").select("rid").distinct().count() == 4
    rows = [(i, 0) for i in range(10)] + [(20 + i, 1) for i in range(6)] + [(40, 2)]
    out = sampling.rebalance_midpoint(spark.createDataFrame(rows, "rid long, y int"), "rid", "y", 42)
    assert {r["y"]: r["count"] for r in out.groupBy("y").count().collect()} == {0: 5, 1: 5, 2: 5}
    assert out.where("y = 2").agg(F.max("copy")).first()[0] == 5


def test_stratified_quotas_largest_remainder():
    assert sampling.stratified_quotas([(0, 7), (1, 3)], 5) == {0: 4, 1: 1}
    assert sampling.stratified_quotas([(0, 5), (1, 5)], 3) == {0: 2, 1: 1}
    assert sampling.stratified_quotas([(0, 2)], 10) == {0: 2}


def test_shard_sizes_and_dropped_remainder(spark, sf001):
    out = R.prepare_training_shards(spark, sf001)
    n = spark.read.parquet(f"{sf001}/readings.parquet").count()
    sizes = {r["shard"]: r["count"] for r in out.groupBy("shard").count().collect()}
    assert sizes == {k: n // 5 for k in range(1, 6)}


def test_peer_address_shares(spark, sf001):
    out = R.add_peer_address(spark, sf001)
    n = out.count()
    fixed = out.where(F.col("Pinged_IP").isin("192.168.1.100", "192.168.1.1", "192.168.1.2", "10.0.0.5")).count()
    assert abs(fixed / n - 0.2) <= 4 * (0.16 / n) ** 0.5
    octets = out.where(~F.col("Pinged_IP").isin("192.168.1.100", "192.168.1.1", "192.168.1.2", "10.0.0.5"))
    parts = octets.select(F.split("Pinged_IP", r"\.").alias("o"))
    assert parts.where(F.size("o") != 4).count() == 0
    assert parts.where(F.exists("o", lambda x: x.startswith("0") & (F.length(x) > 1))).count() == 0
