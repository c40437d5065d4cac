"""Sessions and windows on invented analyst activity, including a session across midnight."""

from __future__ import annotations

import datetime as dt

from eventlake.operators.routing import Routes
from eventlake.operators.windows import analyst_sessions, failed_login_windows
from records import records_df

ROUTES = Routes("Closed", "Review", "ReviewCase")
UTC = dt.timezone.utc


def at(h, m, day=1, s=0):
    return dt.datetime(2025, 3, day, h, m, s, tzinfo=UTC)


def test_sessions_across_midnight_and_exact_gap(spark):
    # Made-up UI events of two analysts.
    times = [at(23, 50), at(0, 10, 2), at(0, 40, 2), at(1, 10, 2, 1), at(9, 0), at(9, 0)]
    users = ["ana", "ana", "ana", "ana", "bo", "bo"]
    payloads = [f'{{"eventType":"pageView","username":"{u}"}}' for u in users]
    df = records_df(spark, payloads, times=times)
    got = sorted(tuple(r) for r in analyst_sessions(df, ROUTES).collect())
    naive = lambda t: t.astimezone(UTC).replace(tzinfo=None)
    assert [(u, naive(s), naive(e), n) for u, s, e, n in got] == [
        ("ana", naive(at(23, 50)), naive(at(0, 40, 2)), 3),
        ("ana", naive(at(1, 10, 2, 1)), naive(at(1, 10, 2, 1)), 1),
        ("bo", naive(at(9, 0)), naive(at(9, 0)), 2),
    ]


def test_failed_login_windows_are_aligned(spark):
    times = [at(10, 0), at(10, 4), at(10, 9, s=59), at(10, 10), at(10, 11), at(10, 19)]
    payloads = ['{"eventType":"loginFailed","username":"cy"}'] * 6
    df = records_df(spark, payloads, times=times)
    got = [(r["window_start"].hour, r["window_start"].minute, r["failures"]) for r in failed_login_windows(df, ROUTES).collect()]
    assert sorted(got) == [(10, 0, 3), (10, 10, 3)]
