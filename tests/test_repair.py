"""Repair of tables with doubled rows. The records are made up for the test."""

from __future__ import annotations

from unittest import mock

import pytest

from compare import assert_same_rows, rows_of_spark
from eventlake.plans import load, repair
from eventlake.settings import Settings
from eventlake.sinks import parquet
from records import SETTINGS_ROWS, records_df, settings_df


def test_repair_survives_a_crash_and_keeps_genuine_rows(spark, tmp_path):
    settings = Settings.from_frame(settings_df(spark, [("topics", "t1", "job"), *SETTINGS_ROWS[1:]]))
    root, once = str(tmp_path / "doubled"), str(tmp_path / "once")
    payloads = ['{"eventType":"Closed","tid":{"id":"c1"}}', '{"eventType":"Closed","tid":{"id":"c2"}}', None]
    # The other partition repeats offsets, with other payloads at the same times.
    other = records_df(spark, ['{"eventType":"Closed","tid":{"id":"c3"}}'], partition=1)
    records = records_df(spark, payloads).union(other)
    load.load_lake(records, settings, once)
    load.write_lake(load.parsed_records(records.union(records_df(spark, payloads[:2]))), settings, root)

    with mock.patch.object(parquet, "new_work_dir", side_effect=RuntimeError("crash")):
        with pytest.raises(RuntimeError):
            repair.repair_lake(spark, settings, root)
    assert load.read_lake_table(spark, settings, "t1", "closed", root).count() == 5  # nothing replaced so far

    repair.repair_lake(spark, settings, root)  # finishes what the crash left
    for table in ("archive", "closed", "default"):
        repaired, clean = (rows_of_spark(load.read_lake_table(spark, settings, "t1", table, r)) for r in (root, once))
        assert_same_rows(repaired, clean, table)
    again = repair.repair_lake(spark, settings, root).collect()
    assert {(r["table_name"], r["rows_before"], r["rows_after"]) for r in again} == {("archive", 4, 4), ("closed", 3, 3)}
