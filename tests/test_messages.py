"""Message-bus jobs against reference SQL, with JSON columns compared as parsed values."""

from __future__ import annotations

import os

import pytest

from nodewatch.plans import archive as A
from nodewatch.plans import messages as M
from tests.oracle import assert_same_rows, duck

CASES = [
    ("ingest_sensor_requests", M.ingest_sensor_requests, M.INGEST_SENSOR_REQUESTS_SQL, ["msg_key", "msg_value"]),
    ("parse_sensor_messages", M.parse_sensor_messages, M.PARSE_SENSOR_MESSAGES_SQL, []),
    ("message_ordinals", M.message_ordinals, M.MESSAGE_ORDINALS_SQL, []),
    ("forward_processed_messages", M.forward_processed_messages, M.FORWARD_PROCESSED_MESSAGES_SQL, ["value"]),
    ("extract_feature_vectors", M.extract_feature_vectors, M.EXTRACT_FEATURE_VECTORS_SQL, []),
    ("attach_latest_feature_set", M.attach_latest_feature_set, M.ATTACH_LATEST_FEATURE_SET_SQL, []),
    ("union_processed_topics", M.union_processed_topics, M.UNION_PROCESSED_TOPICS_SQL, ["value"]),
    ("feature_set_bundle", M.feature_set_bundle, M.FEATURE_SET_BUNDLE_SQL, []),
    ("training_buffer", M.training_buffer, M.TRAINING_BUFFER_SQL, []),
    ("topic_training_buffers", M.topic_training_buffers, M.TOPIC_TRAINING_BUFFERS_SQL, []),
    ("archive_sensor_messages", A.archive_sensor_messages, A.ARCHIVE_SENSOR_MESSAGES_SQL, ["data"]),
    ("evolve_archive_columns", A.evolve_archive_columns, A.EVOLVE_ARCHIVE_COLUMNS_SQL, []),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,json_cols", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql, json_cols):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, d), duck(d), sql, json_cols=json_cols)
