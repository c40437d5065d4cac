"""Consumer positions on the log: lag per group and the start offsets of a takeover.

A group commits many times per partition; its position is the next offset of
its latest commit (ties on commit time take the larger offset). Both jobs join
per-partition tables whose size is the number of partitions times groups.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_commits(commits: DataFrame) -> DataFrame:
    """``group_id, topic, partition, committed, last_commit`` from a commit log."""
    latest = F.max(F.struct("committed_at", "next_offset"))
    return (
        commits.groupBy("group_id", "topic", "partition")
        .agg(latest.alias("c"))
        .select(
            "group_id",
            "topic",
            "partition",
            F.col("c.next_offset").alias("committed"),
            F.col("c.committed_at").alias("last_commit"),
        )
    )


def consumer_lag(commits: DataFrame, partitions: DataFrame) -> DataFrame:
    snapshot = partitions.dropDuplicates(["topic", "partition"])
    joined = latest_commits(commits).join(snapshot, ["topic", "partition"])
    lag = F.col("latest_offset") - F.greatest("committed", "earliest_offset")
    return joined.select(
        "group_id",
        "topic",
        "partition",
        "committed",
        "latest_offset",
        F.greatest(lag, F.lit(0)).cast("bigint").alias("lag"),
        "last_commit",
    )


def start_offsets(commits: DataFrame, partitions: DataFrame, group_id: str) -> DataFrame:
    """Per (topic, partition): where a takeover of ``group_id`` starts reading.

    The group's latest committed position, or the earliest retained offset where the
    group never committed.
    """
    mine = latest_commits(commits.where(F.col("group_id") == group_id)).select(
        "topic", "partition", "committed"
    )
    snapshot = partitions.dropDuplicates(["topic", "partition"]).select(
        "topic", "partition", "earliest_offset"
    )
    return snapshot.join(mine, ["topic", "partition"], "full").select(
        "topic",
        "partition",
        F.coalesce("committed", "earliest_offset").alias("start_offset"),
    )


def takeover_offsets(commits: DataFrame, partitions: DataFrame, group_id: str, topics: list[str]) -> DataFrame:
    """Per (topic, partition) of the topics: where a live reader takes over from ``group_id``.

    That is the group's position, if the log still holds it. Where it doesn't, or where the group
    never committed, reading starts at the earliest retained offset, so that no record is skipped.
    ``resumed`` tells whether the position was used. A partition without a snapshot starts at its position.
    """
    wanted = F.col("topic").isin(topics)
    mine = latest_commits(commits.where((F.col("group_id") == group_id) & wanted))
    snapshot = partitions.where(wanted).dropDuplicates(["topic", "partition"])
    held = F.col("committed").isNotNull() & F.coalesce(
        F.col("committed").between(F.col("earliest_offset"), F.col("latest_offset")), F.lit(True)
    )
    return snapshot.join(mine, ["topic", "partition"], "full").select(
        "topic",
        "partition",
        F.when(held, F.col("committed")).otherwise(F.col("earliest_offset")).alias("start_offset"),
        held.alias("resumed"),
    )


def starting_offsets(starts: DataFrame) -> str:
    """Start offsets as the ``startingOffsets`` text of the log source: one entry per partition of the log.

    The source reads it only when its query starts without a checkpoint.
    """
    by_topic: dict[str, dict[str, int]] = {}
    for row in starts.select("topic", "partition", "start_offset").collect():
        by_topic.setdefault(row["topic"], {})[str(row["partition"])] = row["start_offset"]
    return json.dumps(by_topic)


def records_from(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after their partition's start offset; a partition without one is read whole.

    ``starts`` has one row per partition of the log; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    return records.join(starts, ["topic", "partition"], "left").where(
        F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))
    ).drop("start_offset")
