"""Change points of long series in small batches, whatever their scale; results don't depend on the session's time zone."""

from __future__ import annotations

import json

import numpy as np
import pytest

from nodewatch.functions.adwin import Adwin
from nodewatch.plans import messages, readings
from nodewatch.plans.streams import change_points


@pytest.fixture
def settings(spark):
    """Session settings that a test changes, put back afterwards."""
    names = ["spark.sql.session.timeZone", "spark.sql.execution.arrow.maxRecordsPerBatch"]
    before = {name: spark.conf.get(name) for name in names}
    yield spark.conf
    for name, value in before.items():
        spark.conf.set(name, value)


def test_change_points_follow_one_detector_per_series(spark, settings):
    draw = np.random.default_rng(5)
    series = {("a", "SNR"): draw.normal(0.5, 0.05, 900), ("a", "Packet_Rate"): np.append(draw.normal(300, 40, 700), draw.normal(500, 40, 700)),
              ("b", "Packet_Rate"): draw.normal(300, 40, 50)}
    rows = [(topic, feature, i * 7, float(v)) for (topic, feature), values in series.items() for i, v in enumerate(values)]
    draw.shuffle(rows)
    rows = [(t, f, int(i), float(v)) for t, f, i, v in rows]
    settings.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    found = change_points(spark.createDataFrame(rows, "topic string, feature string, offset_id long, value double")).collect()
    want = []
    for (topic, feature), values in series.items():
        detector = Adwin()
        want += [(topic, feature, 7 * i, i + 1) for i, v in enumerate(values) if detector.update(v)]
    assert sorted(tuple(r)[:4] for r in found) == sorted(want)
    assert {(r.topic, r.feature) for r in found} == {("a", "Packet_Rate")} and min(r.position for r in found) > 700


def test_alarms_do_not_depend_on_the_unit():
    values = np.random.default_rng(1).normal(0.4, 0.1, 3000) + np.repeat([0, 0.3], 1500)
    alarms = []
    for scale in (1, 1000):
        detector = Adwin()
        alarms.append([i for i, v in enumerate(values * scale) if detector.update(v)])
    assert alarms[0] == alarms[1] != []


def test_another_session_time_zone_gives_the_same_rows(spark, sf0001, settings):
    found = []
    for zone in ("UTC", "Asia/Kolkata"):
        settings.set("spark.sql.session.timeZone", zone)
        stamps = {r.request_id: json.loads(r.msg_value)["DATE_TIME"] for r in messages.ingest_sensor_requests(spark, sf0001).collect() if r.accepted}
        scaled = readings.minmax_scale_by_cutoff(spark, sf0001).drop("Timestamp").collect()
        found.append((stamps, sorted(map(repr, scaled))))
    assert found[0] == found[1]
