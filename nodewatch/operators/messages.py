"""Operators over message-bus records: typed parsing, feature vectors,
processed marking, feature-set attachment and ingest validation.

Records keep their JSON text; fields are read through the variant type so
numbers, integers and strings are told apart exactly, and open payloads keep
every key they carry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nodewatch.functions import json as J
from nodewatch.schema import LABEL, MEASURES

DATE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def as_map(text: Column | str) -> Column:
    """JSON object text as ``map<string, variant>`` (null unless it is an object)."""
    return F.from_json(F.col(text) if isinstance(text, str) else text, "map<string,variant>")


def object_records(msgs: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Records whose value parses to a JSON object, with the parsed variant as ``_doc``."""
    doc = J.parse(value_col)
    return msgs.withColumn("_doc", doc).where(J.is_object(F.col("_doc")))


def parse_readings(msgs: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Typed reading fields of each record; all null when the value is not a JSON object."""
    doc = F.col("_doc")
    ok = F.col("parsed")

    def typed(c: Column) -> Column:
        return F.when(ok, c)

    parsed = msgs.withColumn("_doc", J.parse(value_col)).withColumn("parsed", J.is_object(doc))
    return parsed.select(
        "offset_id",
        "topic",
        "parsed",
        typed(J.string_field(doc, "clientId")).alias("clientId"),
        typed(J.integer_field(doc, "sensorId")).alias("sensorId"),
        typed(
            F.try_to_timestamp(J.string_field(doc, "DATE_TIME"), F.lit(DATE_TIME_FORMAT))
        ).alias("ts"),
        *[typed(J.number_field(doc, m)).alias(m) for m in MEASURES],
        typed(J.string_field(doc, "Pinged_IP")).alias("Pinged_IP"),
        typed(J.integer_field(doc, LABEL).try_cast("int")).alias(LABEL),
    )


def feature_vector_literal(doc: Column, names: Sequence[str]) -> Column:
    """array<double> of the named top-level JSON numbers (null for absent, null or string)."""
    return F.array(*[J.number_field(doc, n) for n in names]).cast("array<double>")


def feature_vector_dynamic(fields: Column, names: Column) -> Column:
    """array<double> for per-row name lists, looked up in a ``map<string, variant>``."""

    def one(n: Column) -> Column:
        v = F.element_at(fields, n)
        t = F.schema_of_variant(v)
        is_num = (t == "BIGINT") | (t == "DOUBLE") | (t == "FLOAT") | t.startswith("DECIMAL")
        return F.when(is_num, F.try_variant_get(v, "$", "double"))

    return F.transform(names, one).cast("array<double>")


def label_of(doc: Column) -> Column:
    """Is_Malicious when it is a JSON integer, else null."""
    return J.integer_field(doc, LABEL).try_cast("int")


def mark_processed(value: Column) -> Column:
    """The JSON object text with key ``processed`` set to true (added or replaced)."""
    fields = as_map(value)
    kept = F.map_filter(fields, lambda k, v: k != F.lit("processed"))
    return F.to_json(F.map_concat(kept, F.create_map(F.lit("processed"), F.parse_json(F.lit("true")))))


def first_race_config(feature_sets: DataFrame, channel: str = "race") -> DataFrame:
    """The race-channel feature set published first (ties by smaller config_id): one row or none."""
    race = feature_sets.where(F.col("channel") == channel)
    return race.agg(
        F.min_by(F.struct("config_id", "features"), F.struct("published_at", "config_id")).alias("c")
    ).where(F.col("c").isNotNull()).select("c.config_id", "c.features")


def latest_per_method(feature_sets: DataFrame) -> DataFrame:
    """Each method's latest feature set by published_at, ties by larger config_id."""
    cols = ["config_id", "features", "mse", "accuracy", "published_at", "channel"]
    return feature_sets.groupBy("method").agg(
        F.max_by(F.struct(*cols), F.struct("published_at", "config_id")).alias("c")
    ).select("method", *[F.col(f"c.{c}").alias(c) for c in cols])


def attach_as_of(
    records: DataFrame,
    configs: DataFrame,
    key: str,
    record_time: str,
    config_time: str,
    config_cols: Sequence[str],
    tie_col: str,
    grain: str = "hour",
) -> DataFrame:
    """Left as-of join: each record gets the latest config of its key with time ≤ its time.

    Ties at equal config time go to the larger ``tie_col``.  Records and
    configs are unioned and scanned per (key, time slice of ``grain``) so a
    hot key is spread over its slices; the config in force at the start of
    each slice is carried from a small per-(key, slice) table.  No side is
    assumed small and no pairs are enumerated.
    """
    payload = F.struct(*[F.col(c) for c in config_cols]).alias("_cfg")
    rec_type = F.struct(*[F.col(c) for c in records.columns])
    cfg_rows = configs.select(
        F.col(key).alias("_key"),
        F.col(config_time).alias("_t"),
        F.lit(0).alias("_kind"),
        F.col(tie_col).cast("double").alias("_tie"),
        payload,
        F.lit(None).cast(records.select(rec_type.alias("r")).schema["r"].dataType).alias("_rec"),
    )
    rec_rows = records.select(
        F.col(key).alias("_key"),
        F.col(record_time).alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("double").alias("_tie"),
        F.lit(None).cast(cfg_rows.schema["_cfg"].dataType).alias("_cfg"),
        rec_type.alias("_rec"),
    )
    both = cfg_rows.unionByName(rec_rows).withColumn("_day", F.date_trunc(grain, "_t"))

    # Config in force at the end of each (key, day) that has configs.
    day_last = both.where(F.col("_kind") == 0).groupBy("_key", "_day").agg(
        F.max_by("_cfg", F.struct("_t", "_tie")).alias("_day_cfg")
    )
    # Every (key, day) that holds records, with the last config of an earlier day.
    rec_days = both.where(F.col("_kind") == 1).select("_key", "_day").distinct()
    days = rec_days.join(day_last, ["_key", "_day"], "full_outer")
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(
        "_key", "_day", F.last("_day_cfg", ignorenulls=True).over(earlier).alias("_carried")
    )

    within = Window.partitionBy("_key", "_day").orderBy("_t", "_kind", "_tie").rowsBetween(
        Window.unboundedPreceding, 0
    )
    scanned = both.withColumn("_in_day", F.last("_cfg", ignorenulls=True).over(within)).where(
        F.col("_kind") == 1
    )
    out = scanned.join(carried, ["_key", "_day"], "left").withColumn(
        "_att", F.coalesce("_in_day", "_carried")
    )
    return out.select(
        *[F.col(f"_rec.{c}").alias(c) for c in records.columns],
        *[F.col(f"_att.{c}").alias(c) for c in config_cols],
    )


INGEST_TYPES = ("train", "pred")
TOPIC_PREFIX = {"train": "sensor_train_", "pred": "sensor_pred_"}


def validate_and_route(
    requests: DataFrame,
    topic_prefix: dict[str, str] = TOPIC_PREFIX,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Check, stamp and route ingest requests; columns named in ``keep`` come along.

    reason, first failing check: 'malformed' (null or invalid JSON), 'empty'
    ({}, [], null, false, 0 or ""), 'not_object', 'bad_type' (data_type not
    exactly train or pred).  Accepted rows get the per-client topic, the
    sensor key and the payload stamped with clientId and DATE_TIME.
    """
    doc = J.parse("body")
    t = F.schema_of_variant(F.col("_doc"))
    text = F.to_json(F.col("_doc"))
    is_zero = (
        (t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL")
    ) & (F.try_variant_get(F.col("_doc"), "$", "double") == 0)
    empty = (t == "OBJECT<>") | (text == "[]") | (t == "VOID") | (text == "false") | is_zero | (text == '""')
    reason = (
        F.when(F.col("body").isNull() | F.col("_doc").isNull(), F.lit("malformed"))
        .when(empty, F.lit("empty"))
        .when(~t.startswith("OBJECT<"), F.lit("not_object"))
        .when(~F.col("data_type").isin(*INGEST_TYPES), F.lit("bad_type"))
    )
    staged = requests.withColumn("_doc", doc).withColumn("reason", reason)
    accepted = F.col("reason").isNull()
    prefix = F.when(F.col("data_type") == "train", F.lit(topic_prefix["train"])).otherwise(
        F.lit(topic_prefix["pred"])
    )
    sensor = J.field(F.col("_doc"), "sensorId")
    key = F.concat(F.lit('{"sensorId": '), F.coalesce(F.to_json(sensor), F.lit("null")), F.lit("}"))
    head = F.to_json(
        F.struct(
            F.col("client_id").alias("clientId"),
            F.date_format(F.to_utc_timestamp("requested_at", F.current_timezone()), DATE_TIME_FORMAT).alias("DATE_TIME"),
        )
    )
    rest = F.to_json(
        F.map_filter(as_map("body"), lambda k, v: ~k.isin("clientId", "DATE_TIME"))
    )
    value = F.when(rest == "{}", head).otherwise(
        F.concat(F.expr("substring(_head, 1, length(_head) - 1)"), F.lit(","), F.expr("substring(_rest, 2)"))
    )
    return (
        staged.withColumn("_head", head)
        .withColumn("_rest", rest)
        .select(
            "request_id",
            accepted.alias("accepted"),
            "reason",
            F.when(accepted, F.concat(prefix, F.col("client_id"))).alias("topic"),
            F.when(accepted, key).alias("msg_key"),
            F.when(accepted, value).alias("msg_value"),
            *keep,
        )
    )
