"""Routing by event type and the four flattened tables, on invented payloads."""

from __future__ import annotations

import decimal
import hashlib

import pytest
from pyspark.sql import functions as F

from eventlake.functions.tokens import sha256_upper_token
from eventlake.operators.flatten import Transforms, flatten
from eventlake.operators.parse import keyed_records
from eventlake.operators.routing import SPECS, Routes, fanout
from eventlake.operators.tables import CLOSED, DEFAULT, REVIEW, REVIEW_CASES
from eventlake.settings import Settings, SettingsError
from records import SETTINGS_ROWS, records_df, settings_df

ROUTES = Routes("Closed", "Review", "ReviewCase")

# Payloads made up for the test, dirty shapes included.
ROUTING = [
    ('{"eventType":"incidentClosed"}', ["closed"]),
    ('{"eventType":"entityReview"}', ["review"]),
    ('{"eventType":"entityReviewCase"}', ["review", "review_cases"]),
    ('{"eventType":"ReviewCaseClosed"}', ["closed", "review", "review_cases"]),
    ('{"eventType":"incidentclosed"}', ["default"]),
    ('{"eventType":"pageView","comment":"Closed"}', ["default"]),
    ('{"eventType":""}', ["default"]),
    ('{"eventType":7}', ["default"]),
    ('{"eventType":["entityReview"]}', ["review"]),
    ('{"eventType":" entityReview "}', ["review"]),
    ("{'eventType':'entityReview'}", ["review"]),
    ('{"eventType":"pageView"} trailing', ["default"]),
    ('{"eventType":"a","eventType":"incidentClosed"}', ["closed"]),
    ('{"EventType":"incidentClosed"}', ["unroutable"]),
    ('{"originatingEvent":{"eventType":"entityReview"}}', ["unroutable"]),
    ('{"eventType":"incidentClosed"', ["unroutable"]),
    ('{"eventType":null}', ["unroutable"]),
    ("not json", ["unroutable"]),
    ("[]", ["unroutable"]),
    ("null", ["unroutable"]),
    ("", ["unroutable"]),
    (None, ["unroutable"]),
]


def test_routes_are_substrings_and_not_exclusive(spark):
    df = records_df(spark, [p for p, _ in ROUTING])
    got = (
        fanout(keyed_records(df), ROUTES)
        .groupBy("offset")
        .agg(F.array_sort(F.collect_list("route")).alias("r"))
        .orderBy("offset")
        .collect()
    )
    assert [sorted(r["r"]) for r in got] == [sorted(e) for _, e in ROUTING]


def test_every_record_is_default_matched_or_unroutable(spark):
    df = records_df(spark, [p for p, _ in ROUTING])
    rows = fanout(keyed_records(df), ROUTES).collect()
    by_offset = {}
    for r in rows:
        by_offset.setdefault(r["offset"], set()).add(r["route"])
    assert len(by_offset) == len(ROUTING)
    for routes in by_offset.values():
        if "default" in routes or "unroutable" in routes:
            assert len(routes) == 1


# A review case made up for the test (card and account numbers are invented).
CASE = (
    '{"severity": "high", "financialValue": "99.95", "durationInSeconds": 120, "rules": ["r3", 5],'
    ' "eventType": "entityReviewCase", "modelOutputs": {"m1": 91}, "tags": ["new"], "score": 87,'
    ' "riskReasons": ["geo"], "comment": "called holder", "reviewStatus": "risk",'
    ' "originatingEvent": {"eventId": "e-1", "schemaVersion": 3, "bin": "411111",'
    ' "cardType": {"product": "classic", "reloadable": false, "fundingSource": "credit"},'
    ' "merchant": {"merchantId": "m-1", "city": "Springfield", "countryCode": "US", "street": "1 Main St",'
    ' "postalCode": "00001", "name": "Shop One", "state": "OH"}, "networkDecline": "N",'
    ' "eventType": "payment", "mcc": "5411", "accountNumber": "acct-1", "transactionId": "tx-1",'
    ' "expDate": "1230", "mop": "VI", "transactionType": "sale", "tenantHierarchy": {"pgId": "pg-1", "orgId": "org-1"},'
    ' "issuerCountryId": "840", "processedTransactionId": "ptx-1", "eventTime": "2024-01-01T23:04:05-05:00",'
    ' "tenantId": "tenant-3", "internalAmount": {"baseValue": 10000, "currency": "EUR", "value": 0.123456785,'
    ' "baseCurrency": "USD"}, "_metadata": {"execution": {"expectResponse": true}, "tenantGroupId": "tg-1",'
    ' "systemEventId": "se-1", "receivedTime": "1704168245100"}},'
    ' "incidentListId": "list-3", "originalEventType": "authorisation", "user": "analyst3",'
    ' "entity": {"id": "4111111111111111", "type": "card", "tenant": "t3"}, "timestamp": "2024-01-02T09:00:00Z"}'
)


def test_review_case_row(spark):
    df = records_df(spark, [CASE])
    row = flatten(keyed_records(df), REVIEW_CASES).collect()[0].asDict()
    assert row["rules"] == '["r3",5]'
    assert row["duration_in_seconds"] == "120"
    assert row["oe_card_type_reloadable"] == "false"
    assert row["oe_internal_amount_base_value"] is None  # 10000 does not fit decimal(12,8)
    assert row["oe_internal_amount_value"] == decimal.Decimal("0.12345679")
    assert row["oe_internal_amount_currency"] == "EUR"  # siblings survive
    assert row["oe_event_time"] == "2024-01-01 23:04:05-05:00"
    assert row["oe_metadata_received_time"] == "2024-01-02 04:04:05.100"
    assert row["entity_id_sha"].startswith("411111c8c965")
    assert row["time_stamp"] == "2024-01-02 09:00:00"
    assert row["topic_time"] == "2025-03-02 03:04:05.678"
    assert row["topic_date"] == "2025-03-02"
    assert row["oe_tenant_hierarchy_pgId"] == "pg-1"


def test_declared_object_holding_text_nulls_only_its_leaves(spark):
    df = records_df(spark, ['{"eventType":"entityReview","entity":"4111","user":"u1","timestamp":null}'])
    row = flatten(keyed_records(df), REVIEW).collect()[0].asDict()
    assert row["entity_id"] is None and row["entity_id_sha"] is None
    assert row["user"] == "u1" and row["time_stamp"] is None


@pytest.mark.parametrize("spec", [CLOSED, DEFAULT, REVIEW, REVIEW_CASES])
def test_table_columns_and_types(spark, spec):
    out = flatten(keyed_records(records_df(spark, ["{}"])), spec)
    assert out.columns == ["topic", *spec.columns]
    assert len(spec.columns) == {"closed": 9, "default": 12, "review": 20, "review_cases": 57}[spec.name]
    amounts = [f.name for f in out.schema.fields if f.dataType.typeName() == "decimal"]
    assert amounts == (
        ["oe_internal_amount_base_value", "oe_internal_amount_value"] if spec is REVIEW_CASES else []
    )


def test_flatten_plan_has_no_python_and_no_shuffle(spark):
    df = records_df(spark, [CASE])
    plan = flatten(keyed_records(df).where(ROUTES.condition("review_cases")), SPECS["review_cases"])
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in text
    assert "Python" not in text and "ArrowEval" not in text


def test_settings_resolve_and_validation(spark):
    s = Settings.from_frame(settings_df(spark))
    assert s["bootstrap.servers"] == "b:2"
    assert s.topics == ["t1", "t2"]
    assert s.table_path("t1", "archive") == "/lake/t1/topicValue"
    bad = [r for r in SETTINGS_ROWS if r[0] != "ReviewCaseType"] + [("ReviewCaseType", "", "job")]
    with pytest.raises(SettingsError, match="ReviewCaseType"):
        Settings.from_frame(settings_df(spark, bad))


def test_same_named_columns_mean_the_same_across_tables():
    seen = {}
    for spec in (CLOSED, DEFAULT, REVIEW, REVIEW_CASES):
        for leaf in spec.leaves:
            meaning = (leaf.path, leaf.dtype, leaf.via)
            assert seen.setdefault(leaf.name, meaning) == meaning, leaf.name


def test_custom_token_and_time_rules(spark):
    # Made up for the test: a padded card id and a time that the usual rules would rewrite.
    df = records_df(spark, ['{"eventType":"incidentClosed","tid":{"id":" 4000 "},"timestamp":"2025-03-01T10:00:00Z"}'])
    transforms = Transforms(token=sha256_upper_token, time=lambda c: c)
    row = flatten(keyed_records(df, CLOSED.schema()).where(ROUTES.condition("closed")), CLOSED, transforms).first()
    assert row["tid_id_sha"] == hashlib.sha256(b"4000").hexdigest().upper()
    assert row["time_stamp"] == "2025-03-01T10:00:00Z"
