"""State tables merged batch by batch, and lookups of single cards in the lake. All records are made up."""

from __future__ import annotations

import random
from pathlib import Path
from unittest import mock

import brute
import pytest
from compare import assert_same_rows, rows_of_spark
from pyspark.sql import functions as F

from eventlake.operators.running import over_earlier
from eventlake.operators.status_history import status_batch, status_periods, status_table
from eventlake.sinks import state as state_tables
from eventlake.sinks.parquet import append_partitioned
from eventlake.sinks.state import KeyedState

DAY = "2025-03-{:02d} 10:{:02d}:00"


def _reviews(spark, rows):
    """Review rows from (day, minute, card, status), numbered by offset."""
    data = [("t", 0, i, DAY.format(day, minute), card, status) for i, (day, minute, card, status) in enumerate(rows)]
    df = spark.createDataFrame(data, "topic string, partition int, offset bigint, time string, entity_id_sha string, review_status string")
    return df.withColumn("timestamp", F.to_timestamp("time"))


REVIEWS = [(1, 0, "a", "Risk "), (1, 5, "a", "risk"), (2, 0, "a", None), (3, 0, "a", "risk"), (1, 0, "b", "new"), (3, 1, "b", " "), (3, 1, "b", "new"), (2, 2, None, "x")]
PERIODS = [
    ("a", "risk", DAY.format(1, 0), DAY.format(2, 0), 2),
    ("a", "unknown", DAY.format(2, 0), DAY.format(3, 0), 1),
    ("a", "risk", DAY.format(3, 0), None, 1),
    ("b", "new", DAY.format(1, 0), None, 3),
]


def _periods(table):
    return rows_of_spark(status_periods(table.rows()).withColumns({c: F.date_format(c, "yyyy-MM-dd HH:mm:ss") for c in ("valid_from", "valid_to")}))


def test_late_records_correct_stored_periods(spark, tmp_path):
    rows = _reviews(spark, REVIEWS)
    table = status_table(spark, str(tmp_path))
    for batch in ("offset in (0, 3, 6)", "offset in (1, 4, 5, 7)", "offset = 2", "offset > 100"):
        for _ in range(2):  # a batch merged again changes nothing
            table.merge(batch, status_batch(rows.where(batch)))
    assert_same_rows(_periods(table), PERIODS)
    assert_same_rows(_periods(status_table(spark, str(tmp_path))), PERIODS)


def test_merge_rewrites_only_the_buckets_of_a_batch(spark, tmp_path):
    rows = _reviews(spark, REVIEWS)
    table = status_table(spark, str(tmp_path))
    table.merge("all", status_batch(rows))
    before = set(table.rows().inputFiles())
    table.merge("one day", status_batch(_reviews(spark, [(2, 30, "c", "new")])))
    after = set(table.rows().inputFiles())
    assert len(before) == 3 and len(before & after) == 2


def test_interrupted_merge_can_be_repeated(spark, tmp_path):
    rows = _reviews(spark, REVIEWS)
    table = status_table(spark, str(tmp_path))
    table.merge("first", status_batch(rows.where("offset < 4")))
    with mock.patch.object(state_tables, "write_text_file", side_effect=RuntimeError("made-up crash")), pytest.raises(RuntimeError):
        table.merge("second", status_batch(rows.where("offset >= 4")))
    again = status_table(spark, str(tmp_path))
    again.merge("second", status_batch(rows.where("offset >= 4")))
    assert_same_rows(_periods(again), PERIODS)


def test_empty_state_has_no_periods(spark, tmp_path):
    table = status_table(spark, str(tmp_path))
    table.merge("none", status_batch(_reviews(spark, REVIEWS).where("false")))
    assert _periods(table) == []


def test_earlier_rows_across_stretches(spark):
    made = random.Random(3)
    rows = [(made.choice(["a", "b", None]), made.randrange(40), made.randrange(5)) for _ in range(200)]
    df = spark.createDataFrame(rows, "key string, at bigint, n int").withColumn("part", F.floor(F.col("at") / 7))
    found = over_earlier(df, ["key"], "part", "at", {"total": "n"}, {"last": "at"}).select("key", "at", "n", "total", "last")
    expected = []
    for key, at, n in rows:
        earlier = [(a, m) for k, a, m in rows if k == key and key is not None and a < at]
        expected.append((key, at, n, sum(m for _, m in earlier), max((a for a, _ in earlier), default=None)))
    assert_same_rows(rows_of_spark(found), expected)


def _rows_read(df):
    """Rows that the scan of a collected DataFrame gave to Spark, after Parquet's own filters."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()


def test_many_numbered_batches_leave_few_files(spark, tmp_path):
    counts = KeyedState(spark, str(tmp_path), ("name",), F.lit(0), n=F.sum)
    for number in range(12):
        batch = spark.createDataFrame([("a", 1), ("b", number)], "name string, n bigint")
        counts.merge("stream", batch, number)
        counts.merge("stream", batch, number)  # as after a crash between the merge and the stream's own progress
    assert_same_rows(rows_of_spark(counts.rows()), [("a", 12), ("b", 66)])
    assert len(list(tmp_path.rglob("*.parquet"))) == 2
