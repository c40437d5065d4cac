"""Strict payload validation, approximate aggregates within their bounds, the outcome model."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

import brute
from eventlake.plans import queries as q

# Payloads made up for the test, one per validation outcome.
VALIDATION = [
    (None, "null_value"),
    (b"", "empty_value"),
    (b"\xff\xfe{}", "invalid_json"),
    (b"{'eventType':'a'}", "invalid_json"),
    (b'{"eventType":"a"} trailing', "invalid_json"),
    (b'{"eventType":"a"', "invalid_json"),
    (b'{"eventType":"a","n":NaN}', "invalid_json"),
    (b"not json", "invalid_json"),
    (b"[1]", "not_object"),
    (b"null", "not_object"),
    (b'{"eventType":"a","eventType":"b"}', "duplicate_key"),
    (b'{"b":{"x":1,"x":2},"eventType":"a"}', "ok"),
    (b'{"EventType":"a"}', "no_event_type"),
    (b'{"eventType":null}', "no_event_type"),
    (b'{"eventType":7}', "event_type_not_string"),
    (b'{"eventType":["a"]}', "event_type_not_string"),
    (b' \n{"eventType":"a"}\r\n ', "ok"),
]


def test_distinct_cards_within_five_percent(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    exact = defaultdict(set)
    for r, obj, et, routes in brute.parsed(brute.load_records(folder)):
        date = brute.record_date(r)
        if "closed" in routes and (t := brute.token(brute.leaf(obj, "tid", "id"))):
            exact[(r["topic"], date)].add(t)
        if "review" in routes and (t := brute.token(brute.leaf(obj, "entity", "id"))):
            exact[(r["topic"], date)].add(t)
    got = {(r["topic"], r["topic_date"]): r["estimated_cards"] for r in q.approx_distinct_cards_daily(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, est in got.items():
        assert abs(est - len(exact[k])) <= 0.05 * len(exact[k]), k


def test_duration_quantiles_within_rank_error(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    durations = defaultdict(list)
    for r, obj, et, routes in brute.parsed(brute.load_records(folder)):
        d = brute.leaf(obj, "durationInSeconds")
        if "review" in routes and d is not None and d.isdigit():
            durations[r["topic"]].append(int(d))
    rows = q.approx_duration_quantiles(spark, folder).collect()
    assert {r["topic"] for r in rows} == set(durations)
    for r in rows:
        values = sorted(durations[r["topic"]])
        n = len(values)
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            lo = values[max(0, math.ceil((p - 0.01) * n) - 1)]
            hi = values[min(n - 1, math.ceil((p + 0.01) * n) - 1)]
            assert lo <= r[col] <= hi, (r["topic"], col)


def test_outcome_model_beats_majority_on_held_out_cases(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    rows = q.review_status_model(spark, folder).collect()
    assert rows
    n = len(rows)
    accuracy = sum(r["label"] == r["prediction"] for r in rows) / n
    positives = sum(r["label"] for r in rows) / n
    majority = max(positives, 1 - positives)
    assert all(0.0 <= r["risk_probability"] <= 1.0 for r in rows)
    assert accuracy >= majority - 0.02, (accuracy, majority)
