"""Record-level jobs: delivery completeness, replays, retries, producer volumes.

These read the record layout directly (plus the event type where routes
matter). Aggregations group on skewed keys (one producer tenant carries a large
share of the feed); they are all built from algebraic aggregates that Spark
combines map-side before the shuffle, so a hot key costs one partial row per
task, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.operators.parse import keyed_records
from eventlake.operators.routing import ROUTE_NAMES, UNROUTABLE, Routes
from eventlake.operators.tables import paths_schema
from eventlake.operators.views import distinct_records, record_date
from eventlake.sources.records import RECORD_KEY, payload_text, record_time_columns_from_ts


def dedupe_replayed(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset) with that record's columns and its copy count."""
    return records.groupBy(*RECORD_KEY).agg(
        F.first("key").alias("key"),
        F.first("value").alias("value"),
        F.first("timestamp").alias("timestamp"),
        F.count(F.lit(1)).alias("copies"),
    ).select("topic", "partition", "offset", "key", "value", "timestamp", "copies")


def offset_gaps(records: DataFrame) -> DataFrame:
    """Per (topic, partition): offset range received, distinct offsets, offsets never seen."""
    unique = records.select(*RECORD_KEY).distinct()
    return (
        unique.groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count(F.lit(1)).alias("records"),
        )
        .withColumn(
            "missing", F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")
        )
    )


def retry_duplicates(records: DataFrame) -> DataFrame:
    """Records whose key and payload repeat an earlier record of the same partition.

    Content is compared through a SHA-256 digest of the payload plus the key (NULL keys
    equal), so the shuffles carry digests instead of payloads. The earliest offset of
    each content comes from a map-side-combined ``min``, so one content repeated
    millions of times (a tombstone, an empty object) stays a single partial row per task.
    """
    base = distinct_records(
        records.where(F.col("value").isNotNull() & (F.length("value") > 0)).select(
            *RECORD_KEY,
            "timestamp",
            "key",
            F.sha2(F.col("value"), 256).alias("digest"),
        )
    )
    first = (
        base.groupBy("topic", "partition", "key", "digest")
        .agg(F.min(F.struct("offset", "timestamp")).alias("first"), F.count(F.lit(1)).alias("records"))
        .where("records > 1")  # most contents occur once and need no join
        .alias("f")
    )
    b = base.alias("b")
    joined = b.join(
        first,
        (F.col("b.topic") == F.col("f.topic"))
        & (F.col("b.partition") == F.col("f.partition"))
        & F.col("b.key").eqNullSafe(F.col("f.key"))
        & (F.col("b.digest") == F.col("f.digest")),
    )
    return joined.where(F.col("b.offset") > F.col("f.first.offset")).select(
        F.col("b.topic").alias("topic"),
        F.col("b.partition").alias("partition"),
        F.col("b.offset").alias("offset"),
        F.col("f.first.offset").alias("original_offset"),
        (F.unix_millis(F.col("b.timestamp")) - F.unix_millis(F.col("f.first.timestamp"))).alias(
            "delay_ms"
        ),
    )


def tenant(records_key_col: str = "key"):
    """Producer tenant: the record key as UTF-8 text (NULL key stays NULL)."""
    return payload_text(F.col(records_key_col))


def route_flags(routes: Routes):
    """Per-record 0/1 columns for every route and for ``unroutable``."""
    flags = [F.when(routes.condition(r), 1).otherwise(0).alias(r) for r in ROUTE_NAMES]
    flags.append(F.when(F.col("event_type").isNull(), 1).otherwise(0).alias(UNROUTABLE))
    return flags


def tenant_daily_volume(records: DataFrame, routes: Routes) -> DataFrame:
    """Distinct records per (tenant, record date), with counts per route reached."""
    keyed = keyed_records(records, paths_schema())
    rows = distinct_records(
        keyed.select(
            *RECORD_KEY,
            tenant().alias("tenant"),
            record_date().alias("topic_date"),
            *route_flags(routes),
        )
    )
    return rows.groupBy("tenant", "topic_date").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.sum(r).cast("bigint").alias(r) for r in (*ROUTE_NAMES, UNROUTABLE)],
    ).select(
        "tenant",
        "topic_date",
        "records",
        "closed",
        "review",
        "review_cases",
        "default",
        "unroutable",
    )


def top_tenants(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest tenants per topic by distinct records, with their share of the topic."""
    rows = distinct_records(records.select(*RECORD_KEY, tenant().alias("tenant")))
    per_tenant = rows.groupBy("topic", "tenant").agg(F.count(F.lit(1)).alias("records"))
    totals = per_tenant.groupBy("topic").agg(F.sum("records").alias("topic_records"))
    w = Window.partitionBy("topic").orderBy(F.col("records").desc(), F.col("tenant").asc())
    ranked = (
        per_tenant.where(F.col("tenant").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
    )
    return ranked.join(totals, "topic").select(
        "topic",
        F.col("rank").cast("int").alias("rank"),
        "tenant",
        "records",
        (F.col("records") / F.col("topic_records")).alias("share"),
    )


def archive_search(records: DataFrame, text: str) -> DataFrame:
    """Archive rows of distinct records whose raw payload contains ``text`` literally."""
    fmt, date = record_time_columns_from_ts(F.col("timestamp"))
    hits = records.select(
        *RECORD_KEY, "timestamp", payload_text(F.col("value")).alias("json_data")
    ).where(F.col("json_data").contains(text))
    return distinct_records(hits).select(
        "topic",
        "partition",
        F.col("offset").cast("string").alias("topic_offset"),
        "json_data",
        fmt.alias("topic_time"),
        date.alias("topic_date"),
    )


def event_type_inventory(records: DataFrame, routes: Routes) -> DataFrame:
    """Per distinct event type (NULL included): records, first and last seen, routes reached."""
    rows = distinct_records(
        keyed_records(records, paths_schema()).select(*RECORD_KEY, "timestamp", "event_type")
    )
    agg = rows.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return agg.withColumn("routes", F.array_sort(routes.matched()))


def route_preview(records: DataFrame, routes: Routes, n: int = 20) -> DataFrame:
    """Per topic, the first ``n`` closed rows and review-route rows by offset (then partition).

    A top-``n`` per topic: the rank filter lets Spark keep only ``n`` rows per topic in
    every task before the shuffle, so the preview never gathers a whole topic.
    """
    from eventlake.functions.tokens import card_token
    from eventlake.operators.parse import payload_field

    keyed = keyed_records(records, paths_schema("tid.id"))
    closed = keyed.where(routes.condition("closed")).select(
        "topic",
        F.lit("closed").alias("preview"),
        "partition",
        "offset",
        "event_type",
        card_token(payload_field("tid", "id")).alias("token"),
        F.lit(None).cast("string").alias("payload"),
    )
    review = keyed.where(routes.condition("review")).select(
        "topic",
        F.lit("review").alias("preview"),
        "partition",
        "offset",
        "event_type",
        F.lit(None).cast("string").alias("token"),
        F.col("json_data").alias("payload"),
    )
    both = closed.unionByName(review)
    w = Window.partitionBy("topic", "preview").orderBy("offset", "partition")
    return (
        both.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(
            "topic",
            "preview",
            F.col("rank").cast("int").alias("rank"),
            "partition",
            "offset",
            "event_type",
            "token",
            "payload",
        )
    )
