"""Card token and time rules on edge vectors, and the token against a plain-Python digest."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlake.functions.times import event_date, normalize_time, topic_date
from eventlake.functions.tokens import card_token

# Identifiers made up for the test (well-known test card numbers and short oddities).
TOKENS = [
    ("4111111111111111", "411111c8c965a31263f047d99254460bed7ef36256154b3287b5e0c04ed72dfc257636"),
    ("1234567890123456", "123456c40cbf52c591d02ba6b8bce59d9e95502548a6ec82f63391d9791bf0efbafcd1"),
    ("\t1234567890123456 ", "123456c40cbf52c591d02ba6b8bce59d9e95502548a6ec82f63391d9791bf0efbafcd1"),
    ("12345", "123451c2ddcc64a5bbe8182d6c8c7e67661c4c08939950ee9cd1e1b6a9ab8a888e0df"),
    ("39", "39b918943df0962bc7a1824c0555a389347b4febdc7cf9d1254406d80ce44e3f9"),
    ("abcde fghij klm", "abcdeffba7b3aa8b5c3d1bb24cbd7afe5dad361d8a62dbf0ab5334146ead758e5b605"),
    ("7", "7e7042ac7d09c7bc41c8cfa5749e41858f6980643bc0db1a83cc793d3e24d3f77"),
    ("", "e7042ac7d09c7bc41c8cfa5749e41858f6980643bc0db1a83cc793d3e24d3f77"),
    (None, None),
]

# (input, normalised time, partition date, event date); None where no value results.
TIMES = [
    ("2024-01-02T03:04:05.678Z", "2024-01-02 03:04:05.678", "2024-01-02", "2024-01-02"),
    ("2024-01-02T03:04:05.000Z", "2024-01-02 03:04:05.000", "2024-01-02", "2024-01-02"),
    ("2024-01-02T23:04:05-05:00", "2024-01-02 23:04:05-05:00", "2024-01-02", "2024-01-02"),
    ("2024-01-02 03:04:05", "2024-01-02 03:04:05", "2024-01-02", "2024-01-02"),
    ("2024-01-02 03:04:05 UTC", "2024-01-02 03:04:05 U C", "2024-01-02 03:04:05 U", "2024-01-02"),
    ("1704164645678", "2024-01-02 03:04:05.678", "2024-01-02", "1704164645"),
    ("1704164645100", "2024-01-02 03:04:05.100", "2024-01-02", "1704164645"),
    ("1704164645000", "2024-01-02 03:04:05", "2024-01-02", "1704164645"),
    ("1710037800000", "2024-03-10 02:30:00", "2024-03-10", "1710037800"),
    ("1704164645", "1970-01-20 17:22:44.645", "1970-01-20", "1704164645"),
    ("0", "1970-01-01 00:00:00", "1970-01-01", None),
    ("-1", "-1", None, None),
    ("2024-01-02T", None, "2024-01-02", "2024-01-02"),
    (" 12 ", None, None, None),
    ("abc", None, None, None),
    ("", None, None, None),
    ("T", None, None, None),
    ("+1704164645000", "2024-01-02 03:04:05", "2024-01-02", "+170416464"),
    ("0001704164645000", "2024-01-02 03:04:05", "2024-01-02", "0001704164"),
    ("253402300799999", "9999-12-31 23:59:59.999", "9999-12-31", "2534023007"),
    ("253402300800000", None, None, "2534023008"),
    (None, None, " ", " "),
]


def test_card_token_vectors(spark):
    df = spark.createDataFrame([(i,) for i, _ in TOKENS], "id string")
    got = [r[0] for r in df.select(card_token(F.col("id"))).collect()]
    assert got == [t for _, t in TOKENS]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_time_vectors(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t[0],) for t in TIMES], "s string")
        got = df.select(
            normalize_time(F.col("s")), topic_date(F.col("s")), event_date(F.col("s"))
        ).collect()
        assert [tuple(r) for r in got] == [t[1:] for t in TIMES]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _python_token(card_id: str) -> str:
    strip = "".join(chr(c) for c in range(0x21))
    c = card_id.strip(strip)
    prefix = c[:6].rstrip(strip)
    salted = "00000" if len(c) < 2 else (c + c[2:12]).rstrip(strip)
    digest = hashlib.sha256(salted.encode("utf-8")).hexdigest().lstrip("0")
    return prefix + digest


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(min_codepoint=0, max_codepoint=0x2FF), max_size=24), min_size=1, max_size=20))
def test_card_token_matches_python(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = [r[0] for r in df.select(card_token(F.col("id"))).collect()]
    assert got == [_python_token(i) for i in ids]
