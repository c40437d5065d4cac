"""Analysis jobs against the plain-Python model, on the smallest and the odd tables."""

from __future__ import annotations

import pytest

import brute
from compare import assert_same_rows, rows_of_spark, _norm
from eventlake.plans import queries as q


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return str(data_dir / request.param)


@pytest.fixture(scope="module")
def records(folder):
    return brute.load_records(folder)


@pytest.mark.parametrize("name", ["rule_effectiveness", "score_cutoffs", "card_compromise_points"])
def test_history_job_matches_model(spark, folder, name):
    actual = rows_of_spark(getattr(q, name)(spark, folder))
    expected = [tuple(_norm(v) for v in row) for row in getattr(brute, name)(brute.load_records(folder, "case_history"))]
    assert actual
    assert_same_rows(actual, expected, name)


def test_risk_features_match_model(spark, folder, records):
    actual = rows_of_spark(q.case_risk_features(spark, folder))
    expected = brute.case_risk_features(records + brute.load_records(folder, "case_history"))
    assert_same_rows(actual, [tuple(_norm(v) for v in row) for row in expected], "case_risk_features")


@pytest.mark.parametrize("table", ["closed", "default", "review", "review_cases"])
def test_flattened_tables_match_model(spark, folder, records, table):
    from eventlake.operators.routing import SPECS

    actual = rows_of_spark(getattr(q, f"flatten_{table}")(spark, folder))
    expected = [tuple(_norm(v) for v in row) for row in brute.flatten(records, table, SPECS[table])]
    assert_same_rows(actual, expected, table)


def test_fanout_and_event_types(spark, folder, records):
    assert_same_rows(rows_of_spark(q.route_fanout(spark, folder)), brute.route_fanout(records), "fanout")
    assert_same_rows(rows_of_spark(q.event_type_extract(spark, folder)), brute.event_type_extract(records), "types")


@pytest.mark.parametrize("name", ["closed", "review", "review_cases", "default"])
def test_route_selections(spark, folder, records, name):
    actual = rows_of_spark(getattr(q, f"route_{name}")(spark, folder))
    assert_same_rows(actual, brute.route_rows(records, name), name)


def test_masked_export(spark, folder, records):
    from eventlake.operators.tables import REVIEW_CASES

    expected = [tuple(_norm(v) for v in row) for row in brute.masked_review_cases(records, REVIEW_CASES)]
    assert_same_rows(rows_of_spark(q.masked_review_cases(spark, folder)), expected, "masked")


def test_partitioned_append_reads_back_closed_rows(spark, folder, records):
    from eventlake.operators.tables import CLOSED

    expected = [tuple(_norm(v) for v in row) for row in brute.flatten(records, "closed", CLOSED)]
    assert_same_rows(rows_of_spark(q.partitioned_append(spark, folder)), expected, "append")


def test_takeover_loads_from_committed_positions(spark, folder, records):
    settings = brute.load_settings(folder)
    starts = brute.committed_starts(folder, settings["group_id"])
    kept = [r for r in records if (r["topic"], r["partition"]) in starts and r["offset"] >= starts[(r["topic"], r["partition"])]]
    expected = brute.lake_counts(kept, settings["topics"].split(","))
    assert_same_rows(rows_of_spark(q.resume_from_committed_offsets(spark, folder)), expected, "takeover")
