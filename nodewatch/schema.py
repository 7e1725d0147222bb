"""Column names and Spark schemas of the sensor-reading data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 sensor measures of a reading, in their fixed order.  Positions
# (1-based) in this list are the tie-breakers of every feature ranking.
MEASURES: list[str] = [
    "Packet_Rate",
    "Packet_Drop_Rate",
    "Packet_Duplication_Rate",
    "Data_Throughput",
    "Signal_Strength",
    "SNR",
    "Battery_Level",
    "Energy_Consumption_Rate",
    "Number_of_Neighbors",
    "Route_Request_Frequency",
    "Route_Reply_Frequency",
    "Data_Transmission_Frequency",
    "Data_Reception_Frequency",
    "Error_Rate",
    "CPU_Usage",
    "Memory_Usage",
    "Bandwidth",
]

LABEL = "Is_Malicious"

# Identifier columns of the labelled export that never feed a model.
IDENTIFIERS: list[str] = ["reading_id", "Node_ID", "Timestamp", "IP_Address"]

# Model families compared on every leaderboard, in report order.
MODEL_FAMILIES: list[str] = [
    "random_forest",
    "extra_trees",
    "gradient_boosting",
    "newton_boosting",
    "leafwise_boosting",
]

# Selector topics and the method whose feature sets apply to each.
SELECTOR_TOPICS: dict[str, str] = {
    "lst_sensor_data_topic": "lst",
    "ga_sensor_data_topic": "ga",
    "pso_sensor_data_topic": "pso",
    "dnn_sensor_data_topic": "dnn",
}

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType(), False),
        T.StructField("Node_ID", T.LongType(), False),
        T.StructField("Timestamp", T.TimestampType(), True),
        T.StructField("IP_Address", T.StringType(), True),
        *[T.StructField(m, T.DoubleType(), True) for m in MEASURES],
        T.StructField(LABEL, T.IntegerType(), True),
    ]
)

SENSOR_MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("offset_id", T.LongType(), False),
        T.StructField("topic", T.StringType(), False),
        T.StructField("partition_no", T.IntegerType(), False),
        T.StructField("msg_key", T.StringType(), True),
        T.StructField("msg_value", T.StringType(), True),
        T.StructField("event_time", T.TimestampType(), False),
    ]
)

PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("pred_id", T.LongType(), False),
        T.StructField("sensorId", T.LongType(), True),
        T.StructField("clientId", T.StringType(), True),
        T.StructField(LABEL, T.IntegerType(), True),
        T.StructField("prediction", T.IntegerType(), True),
        T.StructField("scored_at", T.TimestampType(), False),
    ]
)
