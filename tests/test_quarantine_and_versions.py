"""Quarantine, archive columns, served versions and flagged sensors against reference SQL; streams set the same records aside."""

from __future__ import annotations

import os

import pytest

from nodewatch.plans import archive, quality, quarantine, registry
from nodewatch.streaming import jobs
from tests.oracle import assert_same_rows, duck

CASES = [
    ("quarantined_records", quarantine.quarantined_records, quarantine.QUARANTINED_RECORDS_SQL),
    ("archive_columns_after", archive.archive_columns_after, archive.ARCHIVE_COLUMNS_AFTER_SQL),
    ("flagged_sensors", quality.flagged_sensors, quality.FLAGGED_SENSORS_SQL),
    ("serving_version_quality", registry.serving_version_quality, registry.SERVING_VERSION_QUALITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, d), duck(d), sql)


def test_streams_quarantine_each_record_once_across_restarts(spark, sf0001, scratch):
    batch = quarantine.quarantined_records(spark, sf0001)
    found = []
    for table, set_aside in quarantine.SET_ASIDE.items():
        rows = spark.read.parquet(f"{sf0001}/{table}.parquet")
        log, root = f"{scratch}/{table}", f"{scratch}/quarantine-{table}"
        parts = rows.randomSplit([0.5, 0.5], 1)
        for part in parts:  # the second half arrives after the first query has ended
            part.write.mode("append").parquet(log)
            stream = spark.readStream.schema(rows.schema).parquet(log)
            jobs.start(stream, root, lambda df, i, f=set_aside, r=root: jobs.process_quarantine_batch(df, i, f"{r}/rows", f)).awaitTermination()
        found.append(spark.read.schema(batch.schema).parquet(f"{root}/rows/*"))
    both = found[0].union(found[1]).union(found[2])
    assert both.count() == batch.count() > 0
    assert both.exceptAll(batch).count() == 0
