"""Parse each payload once, leniently, into every field any table declares.

The payload is read as one JSON object the way the lake has always read it:
single-quoted strings are accepted, text after the first complete object is
ignored, the last of duplicate keys wins, and a number, boolean, array or object
found where text is declared is kept as its compact JSON text. A declared object
that holds something else becomes NULL without touching its siblings.

One ``from_json`` with the union of the typed tables' schemas serves routing and
all four flatteners, so a record that lands in several tables is parsed once.
Catalyst prunes the parse schema to the fields a query actually reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.times import record_time_ms
from eventlake.operators.tables import union_schema
from eventlake.sources.records import payload_text

PAYLOAD = "payload"


def parse_payload(json_text: Column, schema: T.StructType | None = None) -> Column:
    """The payload struct of a JSON text column (NULL for NULL or empty text)."""
    return F.from_json(json_text, schema or union_schema())


def payload_field(*path: str) -> Column:
    """A leaf of the parsed payload, by path."""
    col = F.col(PAYLOAD)
    for part in path:
        col = col.getField(part)
    return col


def keyed_records(records: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """Records with payload text, envelope texts, the parsed payload and the event type.

    Output columns: ``topic, partition, offset, key, timestamp, json_data,
    topic_offset, topic_time_ms, payload, event_type``. One row per input row.
    """
    return records.select(
        "topic",
        "partition",
        "offset",
        "key",
        "timestamp",
        payload_text(F.col("value")).alias("json_data"),
    ).transform(lambda df: with_payload(df, schema))


def with_payload(df: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """Add envelope texts, parsed payload and event type to a frame with ``json_data``."""
    out = df
    if "topic_offset" not in df.columns:
        out = out.withColumn("topic_offset", F.col("offset").cast("string"))
    if "topic_time_ms" not in df.columns:
        out = out.withColumn("topic_time_ms", record_time_ms(F.col("timestamp")).cast("string"))
    if schema is not None and "eventType" not in schema.fieldNames():
        schema = T.StructType(schema.fields + [T.StructField("eventType", T.StringType())])
    out = out.withColumn(PAYLOAD, parse_payload(F.col("json_data"), schema))
    return out.withColumn("event_type", payload_field("eventType"))


def event_types(records: DataFrame) -> DataFrame:
    """``topic, partition, offset, event_type``: the top-level event type of each record."""
    from eventlake.operators.tables import schema_of_paths

    schema = schema_of_paths([(("eventType",), "string")])
    return keyed_records(records, schema).select("topic", "partition", "offset", "event_type")
