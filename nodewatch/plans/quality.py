"""Detection quality of scored records: whole table, per client and per count window.

Scored records arrive on the predicted-data topic; the job that watches them
reports support-weighted accuracy, precision, recall and F1 over tumbling
windows of a fixed number of records (1,000 by default), per client or
overall, and hard-prediction binary scores over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodewatch.operators.metrics import binary_metrics, weighted_metrics
from nodewatch.operators.windows import count_window_metrics
from nodewatch.plans.sqlkit import weighted_metrics_sql
from nodewatch.schema import LABEL
from nodewatch.sources.tables import read_table

DEFAULT_WINDOW = 1000
SMALL_TABLE_WINDOW = 50
SMALL_TABLE_ROWS = 10000


def window_size_for(predictions: DataFrame) -> int:
    """1,000 records per window, or 50 for tables under 10,000 rows."""
    return DEFAULT_WINDOW if predictions.count() >= SMALL_TABLE_ROWS else SMALL_TABLE_WINDOW


def window_quality_metrics(spark: SparkSession, data_dir: str, size: int | None = None) -> DataFrame:
    """Weighted metrics over consecutive tumbling windows of usable scored records."""
    preds = read_table(spark, data_dir, "predictions")
    n = size or window_size_for(preds)
    return count_window_metrics(preds, "pred_id", n, LABEL, "prediction").select(
        "window", "first_pred_id", "last_pred_id", "accuracy", "precision", "recall", "f1_score"
    )


def client_window_quality_metrics(
    spark: SparkSession, data_dir: str, size: int | None = None
) -> DataFrame:
    """Per-client weighted metrics over tumbling windows of that client's scored records."""
    preds = read_table(spark, data_dir, "predictions")
    n = size or window_size_for(preds)
    usable = preds.where(F.col("clientId").isNotNull())
    return count_window_metrics(
        usable, "pred_id", n, LABEL, "prediction", partition_by=["clientId"]
    ).select(
        "clientId",
        "window",
        "first_pred_id",
        "last_pred_id",
        "accuracy",
        "precision",
        "recall",
        "f1_score",
    )


def client_prediction_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted detection quality per client over the whole scored table."""
    preds = read_table(spark, data_dir, "predictions").where(F.col("clientId").isNotNull())
    return weighted_metrics(preds, ["clientId"], LABEL, "prediction").select(
        "clientId", "rows", "accuracy", "precision", "recall", "f1_score"
    )


def binary_detection_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, class-1 scores and hard-prediction AUC over all scored records."""
    preds = read_table(spark, data_dir, "predictions")
    return binary_metrics(preds, LABEL, "prediction")


def flagged_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors that the detector has flagged: how often, when, and where they were last seen.

    ``ip_address`` is that of the sensor's latest reading with an address and a
    time, and null for a sensor without one.
    """
    flag = F.col("prediction") == 1
    scored = read_table(spark, data_dir, "predictions").where("sensorId is not null and prediction is not null")
    flagged = scored.groupBy("sensorId").agg(
        F.count("*").alias("records"), F.count_if(flag).alias("flagged"), F.min(F.when(flag, F.col("scored_at"))).alias("first_flagged_at"),
        F.max(F.when(flag, F.col("scored_at"))).alias("last_flagged_at")).where("flagged > 0")
    seen = read_table(spark, data_dir, "readings").where("IP_Address is not null and Timestamp is not null")
    address = seen.groupBy(F.col("Node_ID").alias("sensorId")).agg(F.max_by("IP_Address", F.struct("Timestamp", "reading_id")).alias("ip_address"))
    return flagged.join(address, "sensorId", "left").select(
        "sensorId", "records", "flagged", (F.col("flagged") / F.col("records")).alias("flagged_share"), "first_flagged_at", "last_flagged_at", "ip_address")


FLAGGED_SENSORS_SQL = """
WITH s AS (SELECT sensorId, count(*) AS records, count(*) FILTER (prediction = 1) AS flagged,
                  min(scored_at) FILTER (prediction = 1) AS first_flagged_at, max(scored_at) FILTER (prediction = 1) AS last_flagged_at
           FROM predictions WHERE sensorId IS NOT NULL AND prediction IS NOT NULL GROUP BY sensorId),
a AS (SELECT Node_ID, IP_Address, row_number() OVER (PARTITION BY Node_ID ORDER BY "Timestamp" DESC, reading_id DESC) AS n
      FROM readings WHERE IP_Address IS NOT NULL AND "Timestamp" IS NOT NULL)
SELECT sensorId, records, flagged, flagged / records AS flagged_share, first_flagged_at, last_flagged_at, IP_Address AS ip_address
FROM s LEFT JOIN a ON a.Node_ID = s.sensorId AND a.n = 1 WHERE flagged > 0
"""

_USABLE = "SELECT * FROM predictions WHERE Is_Malicious IS NOT NULL AND prediction IS NOT NULL"
_WINDOW_N = (
    f"(SELECT CASE WHEN count(*) < {SMALL_TABLE_ROWS} THEN {SMALL_TABLE_WINDOW} "
    f"ELSE {DEFAULT_WINDOW} END FROM predictions)"
)

WINDOW_QUALITY_METRICS_SQL = f"""
WITH numbered AS (
  SELECT pred_id, Is_Malicious AS _y, prediction AS _p,
         (row_number() OVER (ORDER BY pred_id) - 1) // {_WINDOW_N} + 1 AS win
  FROM ({_USABLE}) u
),
counts AS (SELECT win, _y, _p, count(*) AS _cnt FROM numbered GROUP BY ALL),
bounds AS (SELECT win, min(pred_id) AS first_pred_id, max(pred_id) AS last_pred_id FROM numbered GROUP BY win),
m AS {weighted_metrics_sql('counts', ['win'])}
SELECT m.win AS "window", first_pred_id, last_pred_id, accuracy, precision, recall, f1_score
FROM m JOIN bounds USING (win)
WHERE m.rows = {_WINDOW_N}
"""

CLIENT_WINDOW_QUALITY_METRICS_SQL = f"""
WITH numbered AS (
  SELECT clientId, pred_id, Is_Malicious AS _y, prediction AS _p,
         (row_number() OVER (PARTITION BY clientId ORDER BY pred_id) - 1) // {_WINDOW_N} + 1 AS win
  FROM ({_USABLE} AND clientId IS NOT NULL) u
),
counts AS (SELECT clientId, win, _y, _p, count(*) AS _cnt FROM numbered GROUP BY ALL),
bounds AS (SELECT clientId, win, min(pred_id) AS first_pred_id, max(pred_id) AS last_pred_id
           FROM numbered GROUP BY clientId, win),
m AS {weighted_metrics_sql('counts', ['clientId', 'win'])}
SELECT m.clientId, m.win AS "window", first_pred_id, last_pred_id, accuracy, precision, recall, f1_score
FROM m JOIN bounds USING (clientId, win)
WHERE m.rows = {_WINDOW_N}
"""

CLIENT_PREDICTION_QUALITY_SQL = f"""
WITH counts AS (
  SELECT clientId, Is_Malicious AS _y, prediction AS _p, count(*) AS _cnt
  FROM ({_USABLE} AND clientId IS NOT NULL) u GROUP BY ALL
)
SELECT clientId, rows, accuracy, precision, recall, f1_score
FROM {weighted_metrics_sql('counts', ['clientId'])} m
"""

BINARY_DETECTION_METRICS_SQL = f"""
WITH c AS (
  SELECT count(*) FILTER (WHERE Is_Malicious = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE Is_Malicious <> 1 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE Is_Malicious = 1 AND prediction <> 1) AS fn,
         count(*) FILTER (WHERE Is_Malicious <> 1 AND prediction <> 1) AS tn
  FROM ({_USABLE}) u
),
s AS (
  SELECT *,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
  FROM c
)
SELECT tp, fp, fn, tn,
       CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
       precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (recall + tn / (tn + fp)) / 2 END AS roc_auc
FROM s
"""
