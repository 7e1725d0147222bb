"""Everything that the jobs set aside, with reason and original text, so that it can be repaired and replayed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodewatch.operators import archive as A
from nodewatch.operators import messages as M
from nodewatch.plans.archive import ARCHIVE_SENSOR_MESSAGES_SQL
from nodewatch.plans.messages import INGEST_SENSOR_REQUESTS_SQL, SENSOR_PATTERN
from nodewatch.schema import LABEL
from nodewatch.session import shared_work_dir
from nodewatch.sources.tables import read_table

#: Why a record can't be archived, as the quarantine table names it.
ARCHIVE_REASONS = {"unparsable": "not_object", "missing_client": "no_client"}


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Requests that ingestion rejects."""
    return M.validate_and_route(requests, keep=["body", "requested_at"]).where(~F.col("accepted")).select(
        F.lit("ingest").alias("source"), F.col("request_id").alias("record_id"), "reason", F.col("body").alias("raw"),
        F.col("requested_at").alias("seen_at"))


def unarchived_messages(messages: DataFrame, pattern: str = SENSOR_PATTERN) -> DataFrame:
    """Records on matching topics that the archive can't take."""
    reason = F.when(F.col("reason") == "unparsable", ARCHIVE_REASONS["unparsable"]).otherwise(ARCHIVE_REASONS["missing_client"])
    return A.classify(messages.where(F.col("topic").rlike(pattern))).where("reason is not null").select(
        F.lit("archive").alias("source"), F.col("offset_id").alias("record_id"), reason.alias("reason"), F.col("msg_value").alias("raw"),
        F.col("event_time").alias("seen_at"))


def unusable_predictions(predictions: DataFrame) -> DataFrame:
    """Scored records that no quality window can use."""
    reason = F.when(F.col(LABEL).isNull(), "no_label").when(F.col("prediction").isNull(), "no_prediction")
    return predictions.select(F.lit("quality").alias("source"), F.col("pred_id").alias("record_id"), reason.alias("reason"),
                              F.lit(None).cast("string").alias("raw"), F.col("scored_at").alias("seen_at")).where("reason is not null")


#: What is set aside of each table.
SET_ASIDE = {"ingest_requests": rejected_requests, "sensor_messages": unarchived_messages, "predictions": unusable_predictions}


def quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table over all requests, messages and predictions; also written to the shared folder."""
    path = shared_work_dir(spark, "quarantine")
    aside = reduce(DataFrame.union, (rows(read_table(spark, data_dir, table)) for table, rows in SET_ASIDE.items()))
    aside.write.parquet(path)
    return spark.read.schema(aside.schema).parquet(path)


QUARANTINED_RECORDS_SQL = f"""
SELECT 'ingest' AS source, request_id AS record_id, i.reason, r.body AS raw, r.requested_at AS seen_at
FROM ({INGEST_SENSOR_REQUESTS_SQL}) i JOIN ingest_requests r USING (request_id) WHERE NOT i.accepted
UNION ALL
SELECT 'archive', offset_id, CASE WHEN coalesce(CASE WHEN json_valid(msg_value) THEN json_type(msg_value) END, '') = 'OBJECT' THEN 'no_client' ELSE 'not_object' END,
       msg_value, event_time
FROM sensor_messages WHERE regexp_matches(topic, '{SENSOR_PATTERN}') AND offset_id NOT IN (SELECT offset_id FROM ({ARCHIVE_SENSOR_MESSAGES_SQL}) a)
UNION ALL
SELECT 'quality', pred_id, CASE WHEN Is_Malicious IS NULL THEN 'no_label' ELSE 'no_prediction' END, NULL, scored_at
FROM predictions WHERE Is_Malicious IS NULL OR prediction IS NULL
"""
