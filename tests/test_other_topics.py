"""Records of topics that the settings don't name are kept by every job that owes all records."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlake.operators.graph import connected_components
from eventlake.operators.offsets import records_from
from eventlake.plans import queries


@pytest.fixture(scope="module")
def folders(spark, sf001, tmp_path_factory):
    """The smallest tables, and a copy in which all records come again under a topic of their own."""
    folder = str(tmp_path_factory.mktemp("topics"))
    spark.read.parquet(f"{sf001}/job_settings.parquet").write.parquet(f"{folder}/job_settings.parquet")
    records = spark.read.parquet(f"{sf001}/activity_records.parquet")
    again = records.withColumn("topic", F.concat(F.lit("other."), "topic"))
    records.unionByName(again).write.parquet(f"{folder}/activity_records.parquet")
    return sf001, folder


def test_partition_without_start_is_read_whole(spark):
    records = spark.createDataFrame([("a", 0, 1), ("a", 0, 5), ("b", 0, 1)], "topic string, partition int, offset bigint")
    starts = spark.createDataFrame([("a", 0, 3)], "topic string, partition int, start_offset bigint")
    assert sorted(tuple(r) for r in records_from(records, starts).collect()) == [("a", 0, 5), ("b", 0, 1)]


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1000)] + [(5000, 5001)], "a bigint, b bigint")
    found = {r["node"]: r["component"] for r in connected_components(edges, "a", "b").collect()}
    assert found == {i: 0 for i in range(1001)} | {5000: 5000, 5001: 5000}
