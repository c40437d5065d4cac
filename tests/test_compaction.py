"""Merging of streamed files, and delivered records as ranges, with records made up for the tests."""

from __future__ import annotations

from pathlib import Path

import pytest
from compare import assert_same_rows, rows_of_spark
from eventlake.plans import load as lake
from eventlake.settings import TABLE_NAMES
from eventlake.sinks import parquet as sink

#: Made up for the tests: one record for each table, and one that reaches only the archive.
PAYLOADS = [
    '{"eventType":"IncidentClosed","tid":{"id":"4000","type":"card","tenant":"x"}}',
    '{"eventType":"Review","entity":{"id":"4001"},"rules":["a","b"]}',
    '{"eventType":"ReviewCase","entity":{"id":"4002"}}',
    "not json",
]


def _tables(spark, settings, root):
    return {
        (topic, table): rows_of_spark(lake.read_lake_table(spark, settings, topic, table, root)) for topic in settings.topics for table in TABLE_NAMES
    }


def _assert_equal(one, other, what):
    for key in one:
        assert_same_rows(one[key], other[key], f"{what}: {key}")


@pytest.mark.parametrize("crash_in", ["finish_rewrite", "write_text_file"])
def test_readers_find_old_or_new_rows_after_a_crash(spark, tmp_path, monkeypatch, crash_in):
    path, schema = str(tmp_path / "table"), spark.createDataFrame([], "n int, topic_date string").schema
    spark.createDataFrame([(1, "2025-01-01"), (2, "2025-01-02"), (3, "2025-01-03")], schema).write.partitionBy("topic_date").parquet(path)
    new = spark.createDataFrame([(7, "2025-01-01"), (8, "2025-01-01")], schema)

    def crash(*_):
        raise RuntimeError("made-up crash")

    def found():
        return sorted(tuple(r) for r in sink.read_partitioned(spark, path, schema).collect())

    real = sink.finish_rewrite
    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        # Before the note is written, or after it and before any file is replaced.
        patched.setattr(sink, crash_in, crash if crash_in == "write_text_file" else lambda *a: real(*a) if sink._unfinished(*a) is None else crash())
        sink.replace_dates(spark, path, new, {"2025-01-01": 1, "2025-01-02": 1})
    old, rewritten = [(1, "2025-01-01"), (2, "2025-01-02"), (3, "2025-01-03")], [(3, "2025-01-03"), (7, "2025-01-01"), (8, "2025-01-01")]
    assert found() == (old if crash_in == "write_text_file" else rewritten)
    sink.finish_rewrite(spark, path)
    assert found() == (old if crash_in == "write_text_file" else rewritten)
