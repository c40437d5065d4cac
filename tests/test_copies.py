"""Copies are found without moving the other rows. The rows are made up for the test."""

from __future__ import annotations

from unittest import mock

import pytest
from compare import assert_same_rows, rows_of_spark
from records import records_df

from eventlake.operators import copies
from eventlake.plans import load
from eventlake.sinks import parquet


@pytest.mark.parametrize("most", [0, copies.MOST_HASHES])
def test_copies_go_and_all_other_rows_stay(spark, most):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (1, None), (None, None), (None, None), (None, None)], "n int, text string")
    with mock.patch.object(copies, "MOST_HASHES", most):
        assert_same_rows(rows_of_spark(copies.without_copies(rows, rows.columns)), rows_of_spark(rows.distinct()), "distinct")
        gone = spark.createDataFrame([(1, "a"), (None, None), (2, "x")], rows.schema)
        assert_same_rows(rows_of_spark(copies.without_rows(rows, gone)), rows_of_spark(rows.exceptAll(gone)), "taken out")


def test_records_without_copies_are_not_shuffled(spark, tmp_path):
    path = str(tmp_path / "records")
    records_df(spark, ["one", "two", None]).repartition(16).write.option("maxRecordsPerFile", 1).parquet(path)
    with mock.patch.object(load, "spread", lambda records: records):
        plan = load.prepare(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_replaced_dates_hold_no_larger_files_than_allowed(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.range(10).selectExpr("id", "'2025-01-01' topic_date")
    parquet.append_partitioned(rows, path)
    parquet.replace_dates(spark, path, spark.read.schema(rows.schema).parquet(path), {"2025-01-01": 3}, rows_per_file=4)
    sizes = [row["count"] for row in spark.read.parquet(path).selectExpr("input_file_name() file").groupBy("file").count().collect()]
    assert sum(sizes) == 10 and max(sizes) <= 4 and len(sizes) <= 6
