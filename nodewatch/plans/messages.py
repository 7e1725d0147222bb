"""Jobs over the message bus: ingest routing, typed parsing, ordinals,
processed forwarding, feature-set attachment and training buffers.

The batch form of each job reads the recorded topic table; the streaming
jobs in ``nodewatch.streaming`` run the same operators per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nodewatch.operators import messages as M
from nodewatch.operators.ordinals import with_ordinal
from nodewatch.schema import LABEL, MEASURES, SELECTOR_TOPICS
from nodewatch.sources.tables import read_table

SENSOR_PATTERN = "^sensor_(train|pred)_"
TRAIN_PATTERN = "^sensor_train_"
PRED_PATTERN = "^sensor_pred_"
BUFFER_SIZE = 5000
SMALL_BUFFER = 50
SMALL_TABLE_ROWS = 10000


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_messages")


def buffer_size_for(messages: DataFrame) -> int:
    """5,000 records, or 50 when the topic table holds fewer than 10,000 records."""
    return BUFFER_SIZE if messages.count() >= SMALL_TABLE_ROWS else SMALL_BUFFER


def ingest_sensor_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate ingest requests, stamp and route accepted payloads, give rejects a reason."""
    return M.validate_and_route(read_table(spark, data_dir, "ingest_requests"))


def parse_sensor_messages(spark: SparkSession, data_dir: str, pattern: str = SENSOR_PATTERN) -> DataFrame:
    """Typed reading fields of records on topics matching ``pattern``."""
    msgs = _messages(spark, data_dir).where(F.col("topic").rlike(pattern))
    return M.parse_readings(msgs)


def message_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense arrival positions per topic (seq) and overall (global_seq)."""
    msgs = _messages(spark, data_dir).select("offset_id", "topic")
    per_topic = with_ordinal(msgs, ["offset_id"], ["topic"], name="seq")
    return with_ordinal(per_topic, ["offset_id"], name="global_seq").select(
        "offset_id", "topic", "seq", "global_seq"
    )


def forward_processed_messages(spark: SparkSession, data_dir: str, pattern: str = TRAIN_PATTERN) -> DataFrame:
    """Every training record whose value is a JSON object, marked processed=true."""
    msgs = M.object_records(_messages(spark, data_dir).where(F.col("topic").rlike(pattern)))
    return msgs.select("offset_id", M.mark_processed(F.col("msg_value")).alias("value"))


def _race_names(feature_sets: DataFrame) -> tuple[int, list[str]] | None:
    """The first race feature set (one small row: an id and a list of names)."""
    row = M.first_race_config(feature_sets).first()
    if row is None:
        return None
    return row["config_id"], list(row["features"])


def extract_vectors(records: DataFrame, config: tuple[int, list[str]] | None) -> DataFrame:
    """``offset_id, config_id, features, label`` for object records under one configuration."""
    if config is None:
        return records.sparkSession.createDataFrame(
            [], "offset_id bigint, config_id bigint, features array<double>, label int"
        )
    config_id, names = config
    objs = M.object_records(records)
    doc = F.col("_doc")
    return objs.select(
        "offset_id",
        F.lit(config_id).cast("bigint").alias("config_id"),
        M.feature_vector_literal(doc, names).alias("features"),
        M.label_of(doc).alias("label"),
    )


def extract_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors and labels of training records under the first race feature set."""
    config = _race_names(read_table(spark, data_dir, "feature_sets"))
    records = _messages(spark, data_dir).where(F.col("topic").rlike(TRAIN_PATTERN))
    return extract_vectors(records, config)


def _selector_method() -> F.Column:
    return F.regexp_extract("topic", r"^(.*)_sensor_data_topic$", 1)


def attach_latest(msgs: DataFrame, feature_sets: DataFrame) -> DataFrame:
    """Selector-topic records with the latest feature set of their method not after them."""
    selector = msgs.where(F.col("topic").isin(*SELECTOR_TOPICS)).withColumn("method", _selector_method())
    configs = feature_sets.where(F.col("channel") != "race")
    attached = M.attach_as_of(
        selector, configs, "method", "event_time", "published_at", ["config_id", "features"], "config_id"
    )
    return attached.withColumn("marked", F.col("config_id").isNotNull())


def attach_latest_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach each selector-topic record's latest feature set of its method."""
    out = attach_latest(_messages(spark, data_dir), read_table(spark, data_dir, "feature_sets"))
    return out.select("offset_id", "topic", "method", "config_id", "features", "marked")


def union_processed_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One processed stream of the four selector topics; records with a set are marked."""
    att = attach_latest(_messages(spark, data_dir), read_table(spark, data_dir, "feature_sets"))
    objs = M.object_records(att)
    value = F.when(F.col("marked"), M.mark_processed(F.col("msg_value"))).otherwise(F.col("msg_value"))
    return objs.select("offset_id", "topic", F.col("marked").alias("processed"), value.alias("value"))


def feature_set_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest published feature set of every selector method."""
    latest = M.latest_per_method(read_table(spark, data_dir, "feature_sets"))
    return latest.select("method", "config_id", "features", "mse", "accuracy")


def bundle_message(bundle: DataFrame) -> DataFrame:
    """One JSON message mapping each method to its features and mse."""
    entry = F.struct(F.col("method"), F.struct("features", "mse"))
    return bundle.agg(F.to_json(F.map_from_entries(F.collect_list(entry))).alias("value"))


def training_buffer_of(vectors: DataFrame, size: int) -> DataFrame:
    """The first ``size`` entering records by offset, numbered 1..size, with the trained flag.

    The size-th smallest offset is found with a bounded top-k, so only the
    buffer's rows are numbered.
    """
    cut = vectors.select("offset_id").orderBy("offset_id").limit(size)
    head = vectors.join(cut, "offset_id", "left_semi")
    numbered = with_ordinal(head, ["offset_id"], name="ordinal", buckets=1)
    full = F.max("ordinal").over(Window.partitionBy()) >= F.lit(size)
    return numbered.select("ordinal", "offset_id", "features", "label", full.alias("trained"))


def training_buffer(spark: SparkSession, data_dir: str, size: int | None = None) -> DataFrame:
    """The first 5,000 training records (50 on small tables) the detector trains on."""
    msgs = _messages(spark, data_dir)
    n = size or buffer_size_for(msgs)
    vectors = extract_feature_vectors(spark, data_dir)
    return training_buffer_of(vectors, n)


def topic_buffers_of(attached: DataFrame, size: int) -> DataFrame:
    """Per selector topic, the first ``size`` marked object records with their attached features."""
    entering = M.object_records(attached.where(F.col("marked")))
    fields = M.as_map(F.col("msg_value"))
    vectors = entering.select(
        "topic",
        "offset_id",
        "config_id",
        M.feature_vector_dynamic(fields, F.col("features")).alias("features"),
        M.label_of(F.col("_doc")).alias("label"),
    )
    numbered = with_ordinal(vectors, ["offset_id"], ["topic"], name="ordinal")
    return numbered.where(F.col("ordinal") <= size).select(
        "topic", "ordinal", "offset_id", "config_id", "features", "label"
    )


def topic_training_buffers(spark: SparkSession, data_dir: str, size: int | None = None) -> DataFrame:
    """A training buffer per selector topic, each record read with its attached feature set."""
    msgs = _messages(spark, data_dir)
    n = size or buffer_size_for(msgs)
    att = attach_latest(msgs, read_table(spark, data_dir, "feature_sets"))
    return topic_buffers_of(att, n)


# ------------------------------------------------------------ reference SQL

_NUM = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"
_INT = "('BIGINT', 'UBIGINT')"


def _num(doc: str, key: str) -> str:
    p = f"'$.\"{key}\"'"
    return f"CASE WHEN json_type({doc}, {p}) IN {_NUM} THEN json_extract({doc}, {p})::DOUBLE END"


def _int(doc: str, key: str, typ: str = "BIGINT") -> str:
    p = f"'$.\"{key}\"'"
    return f"CASE WHEN json_type({doc}, {p}) IN {_INT} THEN json_extract({doc}, {p})::{typ} END"


def _str(doc: str, key: str) -> str:
    p = f"'$.\"{key}\"'"
    return f"CASE WHEN json_type({doc}, {p}) = 'VARCHAR' THEN json_extract_string({doc}, {p}) END"


_OBJ = """(SELECT *, CASE WHEN ok THEN msg_value END AS v FROM (
  SELECT *, coalesce(json_valid(msg_value), false)
            AND coalesce(json_type(CASE WHEN json_valid(msg_value) THEN msg_value END) = 'OBJECT', false) AS ok
  FROM sensor_messages) s)"""

PARSE_SENSOR_MESSAGES_SQL = f"""
SELECT offset_id, topic, ok AS parsed, {_str('v', 'clientId')} AS clientId, {_int('v', 'sensorId')} AS sensorId,
       try_strptime({_str('v', 'DATE_TIME')}, '%Y-%m-%d %H:%M:%S') AS ts,
       {', '.join(f'{_num("v", m)} AS {m}' for m in MEASURES)},
       {_str('v', 'Pinged_IP')} AS Pinged_IP, {_int('v', LABEL, 'INT')} AS Is_Malicious
FROM {_OBJ} o WHERE regexp_matches(topic, '{SENSOR_PATTERN}')
"""

MESSAGE_ORDINALS_SQL = """
SELECT offset_id, topic, row_number() OVER (PARTITION BY topic ORDER BY offset_id) AS seq,
       row_number() OVER (ORDER BY offset_id) AS global_seq
FROM sensor_messages
"""

FORWARD_PROCESSED_MESSAGES_SQL = f"""
SELECT offset_id, json_merge_patch(v, '{{"processed": true}}') AS value
FROM {_OBJ} o WHERE ok AND regexp_matches(topic, '{TRAIN_PATTERN}')
"""

_RACE = """(SELECT config_id, features FROM feature_sets WHERE channel = 'race'
            ORDER BY published_at, config_id LIMIT 1)"""


def _vector_sql(doc: str, names: str) -> str:
    path = "'$.\"' || n || '\"'"
    return (
        f"list_transform({names}, lambda n: CASE WHEN json_type({doc}, {path}) IN {_NUM} "
        f"THEN json_extract({doc}, {path})::DOUBLE END)"
    )


EXTRACT_FEATURE_VECTORS_SQL = f"""
SELECT o.offset_id, r.config_id, {_vector_sql('o.v', 'r.features')} AS features,
       {_int('o.v', LABEL, 'INT')} AS label
FROM {_OBJ} o, {_RACE} r
WHERE o.ok AND regexp_matches(o.topic, '{TRAIN_PATTERN}')
"""

_ATTACHED = f"""(SELECT m.*, regexp_extract(m.topic, '^(.*)_sensor_data_topic$', 1) AS method,
       f.config_id, f.features, f.config_id IS NOT NULL AS marked
FROM {_OBJ.replace('FROM sensor_messages', 'FROM sensor_messages WHERE topic IN (' + ', '.join(f"'{t}'" for t in SELECTOR_TOPICS) + ')')} m
LEFT JOIN (SELECT * FROM feature_sets WHERE channel <> 'race') f
  ON f.method = regexp_extract(m.topic, '^(.*)_sensor_data_topic$', 1) AND f.published_at <= m.event_time
QUALIFY row_number() OVER (PARTITION BY m.offset_id ORDER BY f.published_at DESC NULLS LAST, f.config_id DESC) = 1)"""

ATTACH_LATEST_FEATURE_SET_SQL = f"SELECT offset_id, topic, method, config_id, features, marked FROM {_ATTACHED} a"

UNION_PROCESSED_TOPICS_SQL = f"""
SELECT offset_id, topic, marked AS processed,
       CASE WHEN marked THEN json_merge_patch(v, '{{"processed": true}}') ELSE v END AS value
FROM {_ATTACHED} a WHERE ok
"""

FEATURE_SET_BUNDLE_SQL = """
SELECT method, config_id, features, mse, accuracy FROM feature_sets
QUALIFY row_number() OVER (PARTITION BY method ORDER BY published_at DESC, config_id DESC) = 1
"""

_BUFFER_N = (
    f"(SELECT CASE WHEN count(*) < {SMALL_TABLE_ROWS} THEN {SMALL_BUFFER} ELSE {BUFFER_SIZE} END "
    "FROM sensor_messages)"
)

TRAINING_BUFFER_SQL = f"""
WITH e AS ({EXTRACT_FEATURE_VECTORS_SQL}),
b AS (SELECT row_number() OVER (ORDER BY offset_id) AS ordinal, offset_id, features, label FROM e)
SELECT ordinal, offset_id, features, label, (SELECT count(*) FROM e) >= {_BUFFER_N} AS trained
FROM b WHERE ordinal <= {_BUFFER_N}
"""

TOPIC_TRAINING_BUFFERS_SQL = f"""
WITH a AS (SELECT * FROM {_ATTACHED} x WHERE marked AND ok),
b AS (SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY offset_id) AS ordinal, offset_id, config_id,
             {_vector_sql('v', 'features')} AS features, {_int('v', LABEL, 'INT')} AS label FROM a)
SELECT * FROM b WHERE ordinal <= {_BUFFER_N}
"""

INGEST_SENSOR_REQUESTS_SQL = """
WITH r AS (
  SELECT *, CASE WHEN body IS NULL OR NOT json_valid(body) THEN NULL ELSE body END AS b FROM ingest_requests
),
c AS (
  SELECT *,
    CASE WHEN b IS NULL THEN 'malformed'
         WHEN json_type(b) = 'NULL'
           OR (json_type(b) = 'OBJECT' AND len(json_keys(b)) = 0)
           OR (json_type(b) = 'ARRAY' AND json_array_length(b) = 0)
           OR (json_type(b) = 'BOOLEAN' AND NOT b::BOOLEAN)
           OR (json_type(b) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND b::DOUBLE = 0)
           OR (json_type(b) = 'VARCHAR' AND json_extract_string(b, '$') = '') THEN 'empty'
         WHEN json_type(b) <> 'OBJECT' THEN 'not_object'
         WHEN data_type NOT IN ('train', 'pred') THEN 'bad_type'
    END AS reason
  FROM r
)
SELECT request_id, reason IS NULL AS accepted, reason,
  CASE WHEN reason IS NULL THEN CASE WHEN data_type = 'train' THEN 'sensor_train_' ELSE 'sensor_pred_' END || client_id END AS topic,
  CASE WHEN reason IS NULL THEN '{"sensorId": ' || coalesce(json_extract(b, '$.sensorId')::VARCHAR, 'null') || '}' END AS msg_key,
  CASE WHEN reason IS NULL THEN json_merge_patch(b, json_object('clientId', client_id,
        'DATE_TIME', strftime(requested_at, '%Y-%m-%d %H:%M:%S'))) END AS msg_value
FROM c
"""
