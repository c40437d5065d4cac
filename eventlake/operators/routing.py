"""Routing of records to the typed tables by their top-level event type.

A route matches when the event type contains its pattern as a literal,
case-sensitive substring. Routes are independent, not first-match: with patterns
``Review`` and ``ReviewCase`` every review case is also a review. The default
route takes records whose event type is present but matches none of the three
patterns. A record without a readable event type reaches no typed table and
only the raw archive keeps it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.operators.tables import CLOSED, DEFAULT, REVIEW, REVIEW_CASES, TableSpec

ROUTE_NAMES = ("closed", "review", "review_cases", "default")
UNROUTABLE = "unroutable"


@dataclass(frozen=True)
class Routes:
    """The three route patterns; the default route is derived from them."""

    closed: str
    review: str
    review_cases: str

    def __post_init__(self) -> None:
        for name in ("closed", "review", "review_cases"):
            value = getattr(self, name)
            if value is None or value == "":
                raise ValueError(f"route pattern for {name!r} is missing or empty")

    @classmethod
    def from_settings(cls, settings) -> Routes:
        p = settings.patterns
        return cls(p["closed"], p["review"], p["review_cases"])

    def condition(self, route: str, event_type: Column | None = None) -> Column:
        """Predicate of one route over the event type column."""
        et = F.col("event_type") if event_type is None else event_type
        if route == "default":
            # One predicate, so that a filter which Spark merges with the parse holds the parse once.
            return ~et.rlike("|".join(re.escape(p) for p in (self.closed, self.review, self.review_cases)))
        return et.contains(getattr(self, route))

    def matched(self, event_type: Column | None = None) -> Column:
        """Array of the route names a record reaches; ``[unroutable]`` for a NULL event type."""
        et = F.col("event_type") if event_type is None else event_type
        hits = F.array_compact(
            F.array(*[F.when(self.condition(r, et), F.lit(r)) for r in ROUTE_NAMES])
        )
        return F.when(et.isNull(), F.array(F.lit(UNROUTABLE))).otherwise(hits)


SPECS: dict[str, TableSpec] = {
    "closed": CLOSED,
    "review": REVIEW,
    "review_cases": REVIEW_CASES,
    "default": DEFAULT,
}


def route(keyed: DataFrame, routes: Routes, name: str) -> DataFrame:
    """Rows of one route; repeated rows stay repeated."""
    return keyed.where(routes.condition(name))


def route_rows(keyed: DataFrame, routes: Routes, name: str) -> DataFrame:
    """Route output in record form: ``topic, partition, offset, json_data, topic_time, event_type``."""
    return route(keyed, routes, name).select(
        "topic",
        "partition",
        "offset",
        "json_data",
        F.col("topic_time_ms").alias("topic_time"),
        "event_type",
    )


def fanout(keyed: DataFrame, routes: Routes) -> DataFrame:
    """One row per record and route reached, ``unroutable`` for a NULL event type."""
    return keyed.select(
        "topic", "partition", "offset", F.explode(routes.matched()).alias("route")
    )


def exclude_tagged(df: DataFrame, tags: list[str], text: str = "json_data") -> DataFrame:
    """Drop rows whose raw text mentions any tag anywhere (keys, values, comments) or is NULL."""
    cond = F.col(text).isNotNull()
    for tag in tags:
        cond = cond & ~F.col(text).contains(tag)
    return df.where(cond)


def unroutable_reason(value: Column, json_text: Column) -> Column:
    """Why a record with no event type reaches no table; NULL for routable records."""
    keys = F.json_object_keys(json_text)
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(F.length(value) == 0, F.lit("empty_value"))
        .when(keys.isNull(), F.lit("not_object"))
        .otherwise(F.lit("no_event_type"))
    )
