"""Upload CSV round trip and the Parquet topic log."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from nodewatch.plans import readings as R
from nodewatch.sources import uploads


def test_allowed_file():
    assert uploads.allowed_file("data.CSV") and uploads.allowed_file("x.csv")
    assert not uploads.allowed_file("data.csv.gz") and not uploads.allowed_file("csv")


def test_processed_csv_round_trip(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="nw-csv-"), "processed")
    df = R.project_readings(spark, sf0001)
    uploads.write_csv(df, out)
    back = uploads.read_upload(spark, out)
    assert back.columns == df.columns
    assert back.count() == df.count()
    assert back.subtract(df.select([F.col(c).cast(back.schema[c].dataType) for c in df.columns])).count() == 0


def test_shard_csv_outputs(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="nw-shards-"), "shards")
    R.write_shards(R.prepare_training_shards(spark, sf0001), out)
    names = sorted(n for n in os.listdir(out) if n.startswith("shard="))
    assert names == [f"shard={k}" for k in range(1, 6)]
    back = uploads.read_upload(spark, os.path.join(out, "shard=1"))
    assert back.columns[:2] == ["sensorId", "IP_Address"] and back.columns[-1] == "Is_Malicious"
