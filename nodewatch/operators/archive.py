"""Archive table of sensor documents and its additive schema evolution.

The archive keeps one row per usable record: a serial id, the client, the
whole JSON document and the arrival time.  Top-level payload keys it has not
seen become new nullable JSON columns (names compared in lower case); columns
are never dropped or retyped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nodewatch.functions import json as J
from nodewatch.operators import messages as M


#: Columns that every archived record fills.
BASE_COLUMNS = ("id", "client_id", "data", "received_at")


def client_of(doc: Column) -> Column:
    """clientId as text: a JSON string unquoted, any other value as its JSON text."""
    v = J.field(doc, "clientId")
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string")).otherwise(
        F.to_json(v)
    )


def classify(msgs: DataFrame) -> DataFrame:
    """Add ``_doc`` and ``reason``: null for archivable records, else why they are quarantined."""
    doc = J.parse("msg_value")
    staged = msgs.withColumn("_doc", doc)
    cid = J.field(F.col("_doc"), "clientId")
    reason = (
        F.when(~J.is_object(F.col("_doc")), F.lit("unparsable"))
        .when(cid.isNull() | (F.schema_of_variant(cid) == "VOID"), F.lit("missing_client"))
    )
    return staged.withColumn("reason", reason)


def archive_rows(classified: DataFrame) -> DataFrame:
    """Archivable records as archive rows, without the serial id."""
    ok = classified.where(F.col("reason").isNull())
    return ok.select(
        "offset_id",
        "topic",
        client_of(F.col("_doc")).alias("client_id"),
        F.col("msg_value").alias("data"),
        F.col("event_time").alias("received_at"),
    )


def new_columns(archived_values: DataFrame, existing: DataFrame) -> DataFrame:
    """Lower-cased top-level keys not yet archive columns, with first offset and spelling.

    ``archived_values`` has ``offset_id`` and ``data``; ``existing`` has
    ``column_name``.  The catalogue of columns is small, so the anti join
    broadcasts it.
    """
    keys = archived_values.select(
        "offset_id", F.explode(F.json_object_keys("data")).alias("key")
    ).withColumn("column_name", F.lower("key"))
    fresh = keys.join(F.broadcast(existing.select("column_name")), "column_name", "left_anti")
    return fresh.groupBy("column_name").agg(F.min(F.struct("offset_id", "key")).alias("_f")).select(
        "column_name", F.col("_f.offset_id").alias("first_offset"), F.col("_f.key").alias("first_seen_as")
    )


def filled_columns(archived_values: DataFrame) -> DataFrame:
    """Per lower-cased top-level key, the records that have a value other than JSON null under any of its spellings."""
    values = F.map_filter(M.as_map("data"), lambda k, v: ~F.is_variant_null(v))
    keys = archived_values.select(F.explode(F.array_distinct(F.transform(F.map_keys(values), F.lower))).alias("column_name"))
    return keys.groupBy("column_name").agg(F.count("*").alias("filled"))


def fill_columns(archive: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add one JSON text column per evolved name, filled from the document's matching key."""
    fields = M.as_map(F.col("data"))

    def matches(name: str):
        return lambda k, v: F.lower(k) == F.lit(name)

    out = archive
    for name in names:
        hits = F.map_values(F.map_filter(fields, matches(name)))
        out = out.withColumn(name, F.to_json(F.try_element_at(hits, F.lit(1))))
    return out
