"""Builders of small record tables for tests. All payloads here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from eventlake.sources.records import RECORD_SCHEMA

BASE_TIME = dt.datetime(2025, 3, 2, 3, 4, 5, 678000, tzinfo=dt.timezone.utc)


def records_df(spark, payloads, topic="t1", start_offset=0, times=None, keys=None, partition=0):
    rows = []
    for i, p in enumerate(payloads):
        value = None if p is None else (p if isinstance(p, bytes) else p.encode("utf-8"))
        ts = times[i] if times else BASE_TIME + dt.timedelta(minutes=i)
        key = (keys[i].encode() if keys and keys[i] is not None else None)
        rows.append((key, value, topic, partition, start_offset + i, ts, 0))
    return spark.createDataFrame(rows, RECORD_SCHEMA)


SETTINGS_ROWS = [
    ("topics", "t1,t2", "job"),
    ("basePath", "/lake/", "job"),
    ("ClosedType", "Closed", "job"),
    ("ReviewType", "Review", "job"),
    ("ReviewCaseType", "ReviewCase", "job"),
    ("ClosedPath", "/closed", "job"),
    ("ReviewPath", "/review", "job"),
    ("ReviewCasePath", "/reviewCases", "job"),
    ("DefaultPath", "/default", "job"),
    ("TagName", "loginFailed", "job"),
    ("ChargeTagName", "sandboxId", "job"),
    ("BATCH_INVL", "5", "job"),
    ("group_id", "g1", "job"),
    ("bootstrap.servers", "a:1", "job"),
    ("bootstrap.servers", "b:2", "ssl"),
]


def settings_df(spark, rows=SETTINGS_ROWS):
    return spark.createDataFrame(rows, "setting string, value string, source string")
