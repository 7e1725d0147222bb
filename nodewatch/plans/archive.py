"""Archive jobs: usable sensor records into the archive, and the columns it must gain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodewatch.operators import archive as A
from nodewatch.operators.ordinals import with_ordinal
from nodewatch.plans.messages import SENSOR_PATTERN
from nodewatch.sources.tables import read_table


def archived_records(spark: SparkSession, data_dir: str, pattern: str = SENSOR_PATTERN) -> DataFrame:
    msgs = read_table(spark, data_dir, "sensor_messages").where(F.col("topic").rlike(pattern))
    return A.archive_rows(A.classify(msgs))


def archive_sensor_messages(spark: SparkSession, data_dir: str, pattern: str = SENSOR_PATTERN) -> DataFrame:
    """Archive rows of usable records on matching topics, numbered 1.. in offset order."""
    rows = archived_records(spark, data_dir, pattern)
    return with_ordinal(rows, ["offset_id"], name="id").select(
        "id", "offset_id", "topic", "client_id", "data", "received_at"
    )


def evolve_archive_columns(spark: SparkSession, data_dir: str, pattern: str = SENSOR_PATTERN) -> DataFrame:
    """Nullable columns the archive must gain for top-level keys it has not seen."""
    rows = archived_records(spark, data_dir, pattern)
    existing = read_table(spark, data_dir, "archive_columns")
    return A.new_columns(rows, existing)


def archive_columns_after(spark: SparkSession, data_dir: str, pattern: str = SENSOR_PATTERN) -> DataFrame:
    """The archive's columns once all records are archived, and how many records fill each one."""
    rows = archived_records(spark, data_dir, pattern)
    catalogue = read_table(spark, data_dir, "archive_columns").select("column_name", "data_type", F.lit(False).alias("added"))
    added = A.new_columns(rows, catalogue).select("column_name", F.lit("jsonb").alias("data_type"), F.lit(True).alias("added"))
    always = rows.agg(F.count("*").alias("filled")).select(F.explode(F.array(*map(F.lit, A.BASE_COLUMNS))).alias("column_name"), "filled")
    filled = A.filled_columns(rows).where(~F.col("column_name").isin(*A.BASE_COLUMNS)).union(always)
    return catalogue.union(added).join(filled, "column_name", "left").select(
        "column_name", "data_type", "added", F.coalesce("filled", F.lit(0)).alias("filled"))


ARCHIVE_SENSOR_MESSAGES_SQL = f"""
WITH o AS (
  SELECT *, CASE WHEN coalesce(json_valid(msg_value), false) THEN msg_value END AS v FROM sensor_messages
  WHERE regexp_matches(topic, '{SENSOR_PATTERN}')
),
a AS (
  SELECT * FROM o WHERE v IS NOT NULL AND json_type(v) = 'OBJECT'
    AND json_type(v, '$.clientId') IS NOT NULL AND json_type(v, '$.clientId') <> 'NULL'
)
SELECT row_number() OVER (ORDER BY offset_id) AS id, offset_id, topic,
       CASE WHEN json_type(v, '$.clientId') = 'VARCHAR' THEN json_extract_string(v, '$.clientId')
            ELSE json_extract(v, '$.clientId')::VARCHAR END AS client_id,
       msg_value AS data, event_time AS received_at
FROM a
"""

EVOLVE_ARCHIVE_COLUMNS_SQL = f"""
WITH a AS ({ARCHIVE_SENSOR_MESSAGES_SQL}),
k AS (SELECT offset_id, unnest(json_keys(data)) AS key FROM a),
l AS (SELECT offset_id, key, lower(key) AS column_name FROM k
      WHERE lower(key) NOT IN (SELECT column_name FROM archive_columns))
SELECT column_name, min(offset_id) AS first_offset,
       arg_min(key, (offset_id, key)) AS first_seen_as
FROM l GROUP BY column_name
"""

ARCHIVE_COLUMNS_AFTER_SQL = f"""
WITH a AS ({ARCHIVE_SENSOR_MESSAGES_SQL}),
k AS (SELECT offset_id, data, unnest(json_keys(data)) AS key FROM a),
f AS (SELECT lower(key) AS column_name, count(DISTINCT offset_id) AS filled FROM k
      WHERE json_type(json_extract(data, '$."' || key || '"')) <> 'NULL' GROUP BY 1),
c AS (SELECT column_name, data_type, false AS added FROM archive_columns
      UNION ALL SELECT column_name, 'jsonb', true FROM ({EVOLVE_ARCHIVE_COLUMNS_SQL}) e)
SELECT column_name, data_type, added, CASE WHEN column_name IN ('id', 'client_id', 'data', 'received_at')
       THEN (SELECT count(*) FROM a) ELSE coalesce(filled, 0) END::BIGINT AS filled
FROM c LEFT JOIN f USING (column_name)
"""
