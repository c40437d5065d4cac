"""Runnable jobs over a folder of input tables, one function per job.

Each function takes a session and the folder holding the input tables
(``activity_records``, ``committed_offsets``, ``partition_offsets``,
``job_settings`` as Parquet) and returns a DataFrame. Jobs that write tables put
them in a fresh folder under the session's checkpoint folder and return what
they read back, so a caller sees exactly what a reader of the lake would see.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


from eventlake import settings as settings_mod
from eventlake.functions.times import event_date, normalize_time, topic_date
from eventlake.functions.tokens import sha256_upper_token
from eventlake.operators import backlog, offsets, records as record_ops, reviews, risk, sketches, status_history, windows
from eventlake.operators.flatten import Transforms, flatten
from eventlake.operators.parse import event_types, keyed_records, payload_field
from eventlake.operators.routing import SPECS, Routes, exclude_tagged, fanout, route_rows
from eventlake.operators.tables import CLOSED, paths_schema, schema_of_paths
from eventlake.operators.views import distinct_records, review_rows
from eventlake.plans import load as lake
from eventlake.session import new_work_dir
from eventlake.settings import Settings, resolve_settings
from eventlake.sinks.parquet import append_partitioned, balance_by_date, read_partitioned
from eventlake.sources.records import (
    RECORD_KEY,
    envelope,
    read_records,
    record_time_columns_from_ts,
)

ARCHIVE_SEARCH_TEXT = "4929180000731162"
INVESTIGATED_CARDS = ("4929180000731162", "5412770000093358", "4556010000284417")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_records(spark, table_path(folder, "activity_records"))


def load_settings(spark: SparkSession, folder: str) -> Settings:
    return Settings.from_frame(spark.read.parquet(table_path(folder, "job_settings")))


def present_topics(records: DataFrame, settings: Settings) -> list[str]:
    """The subscribed topics and all others that the records hold, so that no record is left out."""
    found = {row["topic"] for row in records.select("topic").distinct().collect()}
    return [*dict.fromkeys(settings.topics), *sorted(found.difference(settings.topics))]


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, Settings, Routes]:
    settings = load_settings(spark, folder)
    return load_records(spark, folder), settings, Routes.from_settings(settings)


# ---------------------------------------------------------------------------
# Settings


def settings_resolve(spark: SparkSession, folder: str) -> DataFrame:
    raw = spark.read.parquet(table_path(folder, "job_settings"))
    Settings.from_frame(raw)  # fails, naming the key, on a configuration that empties tables
    return resolve_settings(raw)


def output_paths(spark: SparkSession, folder: str) -> DataFrame:
    return settings_mod.output_paths(spark, load_settings(spark, folder))


def source_options(spark: SparkSession, folder: str) -> DataFrame:
    return settings_mod.source_options(spark, load_settings(spark, folder))


# ---------------------------------------------------------------------------
# Envelope, event type, routes


def record_envelope(spark: SparkSession, folder: str) -> DataFrame:
    return envelope(load_records(spark, folder))


def event_type_extract(spark: SparkSession, folder: str) -> DataFrame:
    return event_types(load_records(spark, folder))


def _route(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        records, _, routes = _inputs(spark, folder)
        return route_rows(keyed_records(records, paths_schema()), routes, name)

    job.__name__ = f"route_{name}"
    job.__doc__ = f"Records on the {name} route, in record form with the event type."
    return job


route_closed = _route("closed")
route_review = _route("review")
route_review_cases = _route("review_cases")
route_default = _route("default")


def route_fanout(spark: SparkSession, folder: str) -> DataFrame:
    records, _, routes = _inputs(spark, folder)
    return fanout(keyed_records(records, paths_schema()), routes)


def exclude_tagged_records(spark: SparkSession, folder: str) -> DataFrame:
    records, settings, _ = _inputs(spark, folder)
    env = records.select(
        "topic",
        "partition",
        "offset",
        F.col("value").cast("string").alias("json_data"),
        F.unix_millis("timestamp").cast("string").alias("topic_time"),
    )
    return exclude_tagged(env, settings.exclude_tags)


# ---------------------------------------------------------------------------
# Flattened tables


def _flatten(table: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        records, _, routes = _inputs(spark, folder)
        keyed = keyed_records(records, SPECS[table].schema())
        return flatten(keyed.where(routes.condition(table)), SPECS[table])

    job.__name__ = f"flatten_{table}"
    job.__doc__ = f"The {table} table: one flattened row per record on the {table} route."
    return job


flatten_closed = _flatten("closed")
flatten_default = _flatten("default")
flatten_review = _flatten("review")
flatten_review_cases = _flatten("review_cases")


def flatten_custom_transform(spark: SparkSession, folder: str) -> DataFrame:
    """The closed table with an upper-case SHA-256 token and times kept as read."""
    records, _, routes = _inputs(spark, folder)
    keyed = keyed_records(records, CLOSED.schema())
    transforms = Transforms(token=sha256_upper_token, time=lambda c: c)
    return flatten(keyed.where(routes.condition("closed")), CLOSED, transforms)


# ---------------------------------------------------------------------------
# Column jobs on the feed


def _payload_time_rows(records: DataFrame) -> DataFrame:
    keyed = keyed_records(records, schema_of_paths([(("timestamp",), "string")]))
    return distinct_records(
        keyed.select(*RECORD_KEY, "timestamp", payload_field("timestamp").alias("raw_time"))
    )


def normalize_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    rows = _payload_time_rows(load_records(spark, folder)).where(F.col("raw_time").isNotNull())
    return rows.select(*RECORD_KEY, "raw_time", normalize_time(F.col("raw_time")).alias("time_stamp"))


def derive_topic_date(spark: SparkSession, folder: str) -> DataFrame:
    rows = _payload_time_rows(load_records(spark, folder))
    return rows.select(
        *RECORD_KEY,
        topic_date(F.unix_millis("timestamp").cast("string")).alias("topic_date"),
        topic_date(F.col("raw_time")).alias("payload_date"),
    )


def derive_event_date(spark: SparkSession, folder: str) -> DataFrame:
    rows = _payload_time_rows(load_records(spark, folder))
    return rows.select(*RECORD_KEY, "raw_time", event_date(F.col("raw_time")).alias("event_date"))


# ---------------------------------------------------------------------------
# Record-level jobs


def dedupe_replayed_records(spark: SparkSession, folder: str) -> DataFrame:
    return record_ops.dedupe_replayed(load_records(spark, folder))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return record_ops.offset_gaps(load_records(spark, folder))


def retry_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return record_ops.retry_duplicates(load_records(spark, folder))


def top_tenants_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    return record_ops.top_tenants(load_records(spark, folder), 10)


def tenant_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    records, _, routes = _inputs(spark, folder)
    return record_ops.tenant_daily_volume(records, routes)


def archive_payload_search(spark: SparkSession, folder: str) -> DataFrame:
    return record_ops.archive_search(load_records(spark, folder), ARCHIVE_SEARCH_TEXT)


def event_type_inventory(spark: SparkSession, folder: str) -> DataFrame:
    records, _, routes = _inputs(spark, folder)
    return record_ops.event_type_inventory(records, routes)


def route_preview(spark: SparkSession, folder: str) -> DataFrame:
    records, _, routes = _inputs(spark, folder)
    return record_ops.route_preview(records, routes, 20)


# ---------------------------------------------------------------------------
# Quality


# ---------------------------------------------------------------------------
# Reviews and cards


def _with_routes(fn):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        records, _, routes = _inputs(spark, folder)
        return fn(records, routes)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


analyst_daily_workload = _with_routes(reviews.analyst_daily_workload)
review_outcomes_by_tenant = _with_routes(reviews.review_outcomes_by_tenant)
case_amounts_by_currency = _with_routes(reviews.case_amounts_by_currency)
top_merchants_by_cases = _with_routes(reviews.top_merchants_by_cases)
rule_hit_counts = _with_routes(reviews.rule_hit_counts)
incident_list_summary = _with_routes(reviews.incident_list_summary)
open_case_backlog = _with_routes(backlog.open_case_backlog)
analyst_sessions = _with_routes(windows.analyst_sessions)
failed_login_windows = _with_routes(windows.failed_login_windows)
hourly_event_rates = _with_routes(windows.hourly_event_rates)
approx_distinct_cards_daily = _with_routes(sketches.approx_distinct_cards_daily)
approx_duration_quantiles = _with_routes(sketches.approx_duration_quantiles)


def rule_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    """How often each fraud rule's past cases proved risky, against all decided cases."""
    history = read_records(spark, table_path(folder, "case_history"))
    return reviews.rule_effectiveness(history, Routes.from_settings(load_settings(spark, folder)))


def _with_history(fn):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        history = read_records(spark, table_path(folder, "case_history"))
        return fn(history, Routes.from_settings(load_settings(spark, folder)))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


score_cutoffs = _with_history(risk.score_cutoffs)
card_compromise_points = _with_history(risk.card_compromise_points)


def case_risk_features(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows for risk models from past and recent review cases, without looking ahead."""
    records, _, routes = _inputs(spark, folder)
    history = read_records(spark, table_path(folder, "case_history"))
    return risk.case_risk_features(records.unionByName(history), routes)


def review_status_model(spark: SparkSession, folder: str) -> DataFrame:
    from eventlake.operators import model

    records, _, routes = _inputs(spark, folder)
    return model.review_status_model(records, routes)


def review_state_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Review state merged topic feed by topic feed into a state table."""
    records, settings, routes = _inputs(spark, folder)
    rows = reviews.review_state_rows(records, routes)
    try:
        state = reviews.review_state_table(spark, new_work_dir(spark, "review-state"))
        for topic in present_topics(records, settings):
            state.merge(topic, reviews.review_state_batch(rows.where(F.col("topic") == topic)))
        return reviews.review_state_view(state.rows())
    finally:
        rows.unpersist()


def card_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each card's review statuses as periods, merged topic feed by topic feed into a stored table."""
    records, settings, routes = _inputs(spark, folder)
    rows = review_rows(records, routes, ["entity_id_sha", "review_status"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        table = status_history.status_table(spark, new_work_dir(spark, "status-history"))
        for topic in present_topics(records, settings):
            table.merge(topic, status_history.status_batch(rows.where(F.col("topic") == topic)))
        return status_history.status_periods(table.rows())
    finally:
        rows.unpersist()


def masked_review_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Masked review-case export, written partitioned by date and read back."""
    records, settings, routes = _inputs(spark, folder)
    rows = reviews.masked_review_cases(records, routes)
    path = new_work_dir(spark, "masked-review-cases")
    append_partitioned(balance_by_date(rows), path)
    schema = rows.schema
    ordered = T.StructType([f for f in schema.fields if f.name != "topic_date"] + [schema["topic_date"]])
    back = read_partitioned(spark, path, ordered)
    return back.select(*rows.columns)


# ---------------------------------------------------------------------------
# Offsets


def _offset_tables(spark: SparkSession, folder: str):
    commits = spark.read.parquet(table_path(folder, "committed_offsets"))
    partitions = spark.read.parquet(table_path(folder, "partition_offsets"))
    return commits, partitions


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    return offsets.consumer_lag(*_offset_tables(spark, folder))


def consumer_group_takeover(spark: SparkSession, folder: str) -> DataFrame:
    """Where a live reader takes over from the consumer group of the settings, per partition."""
    settings = load_settings(spark, folder)
    return offsets.takeover_offsets(*_offset_tables(spark, folder), settings["group_id"], settings.topics)


# ---------------------------------------------------------------------------
# The lake: batch loads, rebuilds, writes


def activity_lake_load(spark: SparkSession, folder: str) -> DataFrame:
    """Batch load of all records into the five tables per topic; rows per table and date."""
    records, settings, _ = _inputs(spark, folder)
    root = new_work_dir(spark, "lake")
    lake.load_lake(records, settings, root)
    return lake.lake_counts(spark, settings, root)


def lake_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Load the lake, then reconcile each stored table against the archive per topic and date."""
    records, settings, _ = _inputs(spark, folder)
    root = new_work_dir(spark, "lake-reconcile")
    lake.load_lake(records, settings, root)
    return lake.reconcile_lake(spark, settings, root)


def resume_from_committed_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Load only records at or after the old consumer group's last committed positions."""
    records, settings, _ = _inputs(spark, folder)
    commits, partitions = _offset_tables(spark, folder)
    starts = offsets.start_offsets(commits, partitions, settings["group_id"])
    root = new_work_dir(spark, "lake-takeover")
    lake.load_lake(offsets.records_from(records, starts), settings, root)
    return lake.lake_counts(spark, settings, root)


def rebuild_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the typed tables from the archive alone; rows per rebuilt table and date."""
    records, settings, _ = _inputs(spark, folder)
    root = new_work_dir(spark, "lake-archive")
    lake.load_lake(records, settings, root, lake.LoadOptions())
    target = new_work_dir(spark, "lake-rebuilt")
    lake.rebuild_from_archive(spark, settings, root, target)
    return lake.lake_counts(spark, settings, target, ("closed", "review", "review_cases", "default"))


def compact_write(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and data files per (topic, table, date) of one batch write into empty folders."""
    records, settings, _ = _inputs(spark, folder)
    root = new_work_dir(spark, "lake-compact")
    lake.load_lake(records, settings, root)
    return lake.lake_files(spark, settings, root)


def partitioned_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the closed table of each topic partitioned by date and read it back."""
    records, settings, routes = _inputs(spark, folder)
    keyed = keyed_records(records, CLOSED.schema())
    rows = flatten(keyed.where(routes.condition("closed")), CLOSED)
    root = new_work_dir(spark, "closed-append")
    parts = []
    for topic in present_topics(records, settings):
        path = settings.table_path(topic, "closed", root)
        append_partitioned(
            balance_by_date(rows.where(F.col("topic") == topic).drop("topic")), path
        )
        parts.append(
            read_partitioned(spark, path, CLOSED.output_schema()).select(
                F.lit(topic).alias("topic"), "*"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def raw_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record, repeated rows kept, appended to its topic's archive and read back."""
    records, settings, _ = _inputs(spark, folder)
    fmt, date = record_time_columns_from_ts(F.col("timestamp"))
    rows = records.select(
        "topic",
        F.col("value").cast("string").alias("json_data"),
        F.col("offset").cast("string").alias("topic_offset"),
        fmt.alias("topic_time"),
        date.alias("topic_date"),
    )
    root = new_work_dir(spark, "archive")
    parts = []
    clustered = balance_by_date(rows, "topic").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for topic in present_topics(records, settings):
            path = settings.table_path(topic, "archive", root)
            append_partitioned(clustered.where(F.col("topic") == topic).drop("topic"), path)
            parts.append(
                read_partitioned(spark, path, lake.output_schema("archive")).select(
                    F.lit(topic).alias("topic"), "*"
                )
            )
    finally:
        clustered.unpersist()
    return reduce(DataFrame.unionByName, parts)

