"""Log records: the rows a streaming log reader delivers, and the envelope built on them.

A record has the column layout of Spark's Kafka source (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``). The same
layout can come from a live subscription or from a Parquet table of delivered
records; every downstream job takes either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.times import (
    epoch_ms_date,
    format_epoch_ms,
    normalize_time,
    record_time_ms,
    topic_date,
)

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

RECORD_KEY = ["topic", "partition", "offset"]


def read_records(spark: SparkSession, path: str, topics: list[str] | None = None) -> DataFrame:
    """Batch read of delivered records; a topic list becomes a filter pushed to the scan."""
    df = spark.read.schema(RECORD_SCHEMA).parquet(path)
    return subscribe(df, topics) if topics is not None else df


def read_record_stream(
    spark: SparkSession,
    path: str,
    topics: list[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of record files with the declared record schema (no inference)."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(path)
    return subscribe(df, topics) if topics is not None else df


def read_log_stream(
    spark: SparkSession,
    topics: list[str],
    client_options: dict[str, str],
    starting_offsets: str | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to the topics on a live log (Kafka source); one stream for all topics.

    ``client_options`` are passed through unchanged (keys already prefixed ``kafka.``).
    Commits to a consumer group are not used: progress lives in the query checkpoint.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("subscribe", ",".join(topics))
        .options(**client_options)
    )
    if starting_offsets:
        reader = reader.option("startingOffsets", starting_offsets)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*[f.name for f in RECORD_SCHEMA.fields])


def subscribe(records: DataFrame, topics: list[str]) -> DataFrame:
    """Keep records of the subscribed topics only, compared exactly (no trimming)."""
    return records.where(F.col("topic").isin(list(topics)))


def payload_text(value: Column) -> Column:
    """The payload as UTF-8 text: NULL stays NULL, zero bytes give empty text."""
    return value.cast("string")


def envelope(records: DataFrame) -> DataFrame:
    """``topic, partition, json_data, offset, topic_time``: payload text, offset text, epoch ms text."""
    return records.select(
        "topic",
        "partition",
        payload_text(F.col("value")).alias("json_data"),
        F.col("offset").cast("string").alias("offset"),
        record_time_ms(F.col("timestamp")).cast("string").alias("topic_time"),
    )


def record_time_columns(ms_text: Column) -> tuple[Column, Column]:
    """(formatted record time, partition date) from epoch-millisecond text."""
    return normalize_time(ms_text), topic_date(ms_text)


def record_time_columns_from_ts(ts: Column) -> tuple[Column, Column]:
    """Same as :func:`record_time_columns`, straight from a timestamp (no text round trip).

    Equal to the text rule for every non-negative epoch millisecond; earlier times fall
    back to the text rule.
    """
    ms = record_time_ms(ts)
    text = ms.cast("string")
    fmt = F.when(ms >= 0, format_epoch_ms(ms)).otherwise(normalize_time(text))
    date = F.when(ms >= 0, epoch_ms_date(ms)).otherwise(topic_date(text))
    return fmt, date
