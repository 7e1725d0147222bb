"""Small hand-built inputs for ingest routing, schema evolution and the as-of attachment."""

from __future__ import annotations

import datetime as dt
import json

from nodewatch.operators import archive as A
from nodewatch.operators import messages as M


def test_ingest_overrides_client_and_rejects(spark):
    t = dt.datetime(2026, 3, 1, 12, 0, 5)
    # Requests made up for the test.
    rows = [
        (1, "train", "7", '{"sensorId": 5, "clientId": "spoof", "DATE_TIME": "x", "Packet_Rate": 1.5}', t),
        (2, "pred", "7", "{}", t),
        (3, "other", "7", '{"sensorId": 5}', t),
        (4, "pred", "7", '{"sensorId": 5', t),
        (5, "pred", "7", "[1]", t),
        (6, "pred", "8", '{"Packet_Rate": 2}', t),
    ]
    df = spark.createDataFrame(rows, "request_id long, data_type string, client_id string, body string, requested_at timestamp")
    out = {r["request_id"]: r for r in M.validate_and_route(df).collect()}
    first = json.loads(out[1]["msg_value"])
    assert out[1]["accepted"] and out[1]["topic"] == "sensor_train_7"
    assert first == {"clientId": "7", "DATE_TIME": "2026-03-01 12:00:05", "sensorId": 5, "Packet_Rate": 1.5}
    assert json.loads(out[1]["msg_key"]) == {"sensorId": 5}
    assert [out[i]["reason"] for i in (2, 3, 4, 5)] == ["empty", "bad_type", "malformed", "not_object"]
    assert json.loads(out[6]["msg_key"]) == {"sensorId": None}


def test_new_columns_merge_case_variants(spark):
    # Archived documents made up for the test.
    docs = spark.createDataFrame(
        [(1, '{"SNR": 1, "id": 3}'), (2, '{"snr": 2, "extra": true}'), (3, '{"Extra": 1}')],
        "offset_id long, data string",
    )
    existing = spark.createDataFrame([("id",), ("client_id",)], "column_name string")
    got = {r["column_name"]: (r["first_offset"], r["first_seen_as"]) for r in A.new_columns(docs, existing).collect()}
    assert got == {"snr": (1, "SNR"), "extra": (2, "extra")}


def test_record_before_any_config_passes_unmarked(spark):
    t0 = dt.datetime(2026, 3, 5, 10, 0, 0)
    records = spark.createDataFrame(
        [(1, "ga", t0), (2, "ga", t0 + dt.timedelta(hours=2)), (3, "ga", t0 + dt.timedelta(days=3))],
        "offset_id long, method string, event_time timestamp",
    )
    configs = spark.createDataFrame(
        [(10, "ga", ["a"], t0 + dt.timedelta(hours=1)), (11, "ga", ["b"], t0 + dt.timedelta(hours=1)),
         (12, "pso", ["c"], t0 - dt.timedelta(days=1))],
        "config_id long, method string, features array<string>, published_at timestamp",
    )
    out = M.attach_as_of(records, configs, "method", "event_time", "published_at", ["config_id", "features"],
                         "config_id")
    got = {r["offset_id"]: r["config_id"] for r in out.collect()}
    assert got == {1: None, 2: 11, 3: 11}
