"""Time-window jobs over record time: analyst sessions, failed-login alerts, hourly rates.

The same functions serve batch and the streaming jobs (which apply them to
partial results per micro-batch, see :mod:`eventlake.streaming.jobs`).
Windows are aligned to whole UTC boundaries because timestamps are instants;
the session time zone does not move them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.operators.parse import keyed_records
from eventlake.operators.routing import Routes
from eventlake.operators.tables import paths_schema
from eventlake.operators.views import distinct_records, typed_rows
from eventlake.sources.records import RECORD_KEY


def default_rows(records: DataFrame, routes: Routes, columns: list[str]) -> DataFrame:
    return typed_rows(records, routes, "default", columns)


def analyst_sessions(records: DataFrame, routes: Routes, gap: str = "30 minutes") -> DataFrame:
    """Sessions of UI activity per user: a gap longer than ``gap`` starts a new session."""
    rows = default_rows(records, routes, ["user_name"]).where(F.col("user_name").isNotNull())
    return sessions_of(rows, gap)


def sessions_of(rows: DataFrame, gap: str, key: str = "user_name") -> DataFrame:
    """Gap-based sessions of ``rows`` (``key``, ``timestamp``), exact and safe for hot keys.

    1. Session windows per (key, UTC day): a busy user's events are spread over as many
       groups as days. Spark merges an event into a session when it lies within the gap
       of the previous one, a gap of exactly ``gap`` included.
    2. Fragments that touch midnight are stitched: per key, ordered by start, a fragment
       continues the previous session when it starts within ``gap`` of the latest end
       so far. This window runs over fragments (at most a few per user and day), not
       over events.
    """
    day = F.floor(F.unix_seconds(F.col("timestamp")) / 86400)
    fragments = rows.groupBy(key, day.alias("_day"), F.session_window("timestamp", gap)).agg(
        F.min("timestamp").alias("start"),
        F.max("timestamp").alias("end"),
        F.count(F.lit(1)).alias("events"),
    )
    w = Window.partitionBy(key).orderBy("start", "end")
    prior_end = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = fragments.withColumn(
        "_new",
        F.when(
            prior_end.isNull() | (F.col("start") > prior_end + F.expr(f"INTERVAL {gap}")), 1
        ).otherwise(0),
    )
    numbered = starts.withColumn(
        "_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(key, "_session").agg(
        F.min("start").alias("session_start"),
        F.max("end").alias("session_end"),
        F.sum("events").alias("events"),
    ).select(key, "session_start", "session_end", "events")


def failed_logins(records: DataFrame, routes: Routes, event_type: str = "loginFailed") -> DataFrame:
    rows = default_rows(records, routes, ["user_name", "event_type"])
    return rows.where((F.col("event_type") == event_type) & F.col("user_name").isNotNull())


def window_counts(rows: DataFrame, keys: list[str], size: str, name: str) -> DataFrame:
    """Counts per keys and tumbling window of record time."""
    return (
        rows.groupBy(*keys, F.window("timestamp", size).alias("w"))
        .agg(F.count(F.lit(1)).alias(name))
        .select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), name)
    )


def failed_login_windows(
    records: DataFrame, routes: Routes, size: str = "10 minutes", threshold: int = 3
) -> DataFrame:
    counts = window_counts(failed_logins(records, routes), ["user_name"], size, "failures")
    return counts.where(F.col("failures") >= threshold)


def fanout_rows(records: DataFrame, routes: Routes) -> DataFrame:
    """Distinct records with every route they reach (``unroutable`` for no event type)."""
    keyed = keyed_records(records, paths_schema())
    rows = distinct_records(
        keyed.select(*RECORD_KEY, "timestamp", routes.matched().alias("routes"))
    )
    return rows.select(*RECORD_KEY, "timestamp", F.explode("routes").alias("route"))


def hourly_event_rates(records: DataFrame, routes: Routes) -> DataFrame:
    counts = window_counts(fanout_rows(records, routes), ["topic", "route"], "1 hour", "records")
    return counts.drop("window_end")
