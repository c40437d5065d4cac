"""Where a live reader takes over from a consumer group. All positions are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from eventlake.operators.offsets import starting_offsets, takeover_offsets

EARLY, LATE = dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 2)


def test_takeover_positions(spark):
    commits = spark.createDataFrame(
        [
            ("g", "a", 0, 50, EARLY), ("g", "a", 0, 40, LATE), ("g", "a", 0, 45, LATE),  # latest commit, larger offset
            ("g", "a", 1, 5, LATE),  # no longer retained
            ("g", "a", 2, 101, LATE),  # beyond the log
            ("h", "a", 3, 70, LATE),  # another group
            ("g", "a", 4, 7, LATE),  # no snapshot
            ("g", "a", 5, 100, LATE), ("g", "a", 5, 100, LATE),  # at the end, committed twice
            ("g", "b", 0, 50, LATE),  # another topic
        ],
        "group_id string, topic string, partition int, next_offset bigint, committed_at timestamp",
    )
    partitions = spark.createDataFrame(
        [("a", p, 10, 100) for p in (0, 1, 2, 3, 5)] + [("b", 0, 10, 100)],
        "topic string, partition int, earliest_offset bigint, latest_offset bigint",
    )
    starts = takeover_offsets(commits, partitions, "g", ["a"])
    assert {tuple(r) for r in starts.collect()} == {
        ("a", 0, 45, True), ("a", 1, 10, False), ("a", 2, 10, False), ("a", 3, 10, False), ("a", 4, 7, True), ("a", 5, 100, True),
    }
    assert json.loads(starting_offsets(starts)) == {"a": {"0": 45, "1": 10, "2": 10, "3": 10, "4": 7, "5": 100}}
