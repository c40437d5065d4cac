"""The lake load: batch, stream, replays, restarts and file counts."""

from __future__ import annotations

import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from eventlake.operators.flatten import flatten
from eventlake.operators.parse import keyed_records
from eventlake.operators.routing import SPECS, Routes
from eventlake.operators.views import record_date
from eventlake.plans import load as lake
from eventlake.plans import queries as q
from eventlake.settings import Settings
from records import records_df, settings_df


def expected_counts(records, settings: Settings):
    """Rows per (topic, table, date) computed straight from the records, without the writers."""
    routes = Routes.from_settings(settings)
    keyed = keyed_records(records.where(F.col("topic").isin(settings.topics))).dropDuplicates(
        ["topic", "partition", "offset"]
    )
    per_route = keyed.select(
        "topic", record_date().alias("topic_date"), F.explode(routes.matched()).alias("table_name")
    ).where(F.col("table_name") != "unroutable")
    archive = keyed.select("topic", record_date().alias("topic_date"), F.lit("archive").alias("table_name"))
    both = per_route.unionByName(archive)
    return both.groupBy("topic", "table_name", "topic_date").agg(F.count(F.lit(1)).alias("rows"))


@pytest.fixture(scope="module")
def load_counts(spark, sf001):
    return rows_of_spark(q.activity_lake_load(spark, sf001))


def test_batch_load_counts(spark, sf001, load_counts):
    settings = q.load_settings(spark, sf001)
    expected = expected_counts(q.load_records(spark, sf001), settings)
    assert_same_rows(load_counts, rows_of_spark(expected.select("topic", "table_name", "topic_date", "rows")), "load")


def test_one_file_per_date(spark, sf001):
    out = q.compact_write(spark, sf001).collect()
    for r in out:
        if r["table_name"] == "default":
            assert 1 <= r["files"] <= math.ceil(r["rows"] / lake.DEFAULT_ROW_CAP)
        else:
            assert r["files"] == 1, r


def test_rebuild_from_archive_matches_load(spark, sf001, load_counts):
    rebuilt = rows_of_spark(q.rebuild_from_archive(spark, sf001))
    typed = [r for r in load_counts if r[1] != "archive"]
    assert_same_rows(rebuilt, typed, "rebuild")


# Payloads and card numbers made up for the test.
PAYLOADS = [
    '{"eventType":"incidentClosed","tid":{"id":"4111111111111111"},"timestamp":"2025-03-01T10:00:00Z"}',
    '{"eventType":"entityReviewCase","entity":{"id":"4111111111111111"},"user":"a1"}',
    '{"eventType":"pageView","username":"a1"}',
    "not json",
    '{"eventType":"entityReview","entity":{"id":"5500000000000004"}}',
    None,
    '{"eventType":"ReviewCaseClosed","tid":{"id":"1"},"entity":{"id":"1"}}',
]


def _inbox(spark, tmp_path: Path, one_file_per_record: bool):
    """Records of two topics plus a replayed copy, staged as stream input files."""
    a = records_df(spark, PAYLOADS, topic="t1")
    b = records_df(spark, PAYLOADS[:3], topic="t2", start_offset=100)
    copy = records_df(spark, PAYLOADS[:1], topic="t1")  # same (topic, partition, offset) as a's first
    everything = a.unionByName(b).unionByName(copy)
    inbox = str(tmp_path / "inbox")
    if one_file_per_record:
        for i, row in enumerate(everything.collect()):
            spark.createDataFrame([row], everything.schema).write.mode("append").parquet(inbox)
    else:
        everything.coalesce(1).write.parquet(inbox)
    return everything, inbox


def test_written_columns_equal_flattened_ones(spark, sf001, tmp_path):
    settings, records = q.load_settings(spark, sf001), q.load_records(spark, sf001)
    lake.load_lake(records, settings, str(tmp_path / "lake"))
    lake.rebuild_from_archive(spark, settings, str(tmp_path / "lake"), str(tmp_path / "rebuilt"))
    keyed, routes = keyed_records(records.dropDuplicates(["topic", "partition", "offset"])), Routes.from_settings(settings)
    for name, spec in SPECS.items():
        rows = flatten(keyed.where(routes.condition(name)), spec, keep=("topic",))
        for topic in settings.topics:
            expected = rows_of_spark(rows.where(F.col("topic") == topic).select(*spec.columns))
            for root in ("lake", "rebuilt"):
                table = lake.read_lake_table(spark, settings, topic, name, str(tmp_path / root))
                assert_same_rows(rows_of_spark(table.select(*spec.columns)), expected, f"{root} {topic} {name}")


def test_replayed_batch_replaces_its_rows(spark, tmp_path):
    settings = Settings.from_frame(settings_df(spark))
    records = records_df(spark, PAYLOADS, topic="t1")
    root = str(tmp_path / "lake")
    for _ in range(2):
        lake.write_lake(lake.prepare(records), settings, root, batch_id="ck-000000000001")
    lake.write_lake(lake.prepare(records), settings, root, batch_id="other-000000000001")
    archive = lake.read_lake_table(spark, settings, "t1", "archive", root)
    assert archive.count() == 2 * len(PAYLOADS)  # once per batch id, never per replay


def test_reconciliation_flags_an_unbalanced_table(spark, tmp_path):
    settings = Settings.from_frame(settings_df(spark))
    records = records_df(spark, PAYLOADS, topic="t1")
    root = str(tmp_path / "lake")
    lake.load_lake(records, settings, root)
    before = lake.reconcile_lake(spark, settings, root).collect()
    assert before and all(r["balanced"] for r in before)
    # Append one made-up extra row to the closed table of the first date.
    extra = lake.read_lake_table(spark, settings, "t1", "closed", root).limit(1)
    rows = extra.collect()
    spark.createDataFrame(rows, extra.schema).write.mode("append").partitionBy("topic_date").parquet(
        settings.table_path("t1", "closed", root)
    )
    after = {r["topic_date"]: r["balanced"] for r in lake.reconcile_lake(spark, settings, root).collect()}
    assert after[rows[0]["topic_date"]] is False
