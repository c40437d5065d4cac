"""Flatten parsed payloads into a typed table's fixed columns.

One generic flattener serves every table: it walks the table's leaves in
order, applies the leaf's column job (token or time) and appends the envelope
columns ``topic_offset``, ``topic_time`` and ``topic_date``. The token, time and
date jobs are parameters, each a function from one text column to another, so a
caller can swap them (for instance a different token) without touching the
table layout. The defaults are the lake's own rules. One row in, one row out.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.times import normalize_time, topic_date
from eventlake.functions.tokens import card_token
from eventlake.operators.parse import payload_field
from eventlake.operators.tables import TableSpec

ColumnJob = Callable[[Column], Column]


@dataclass(frozen=True)
class Transforms:
    token: ColumnJob = card_token
    time: ColumnJob = normalize_time
    date: ColumnJob = topic_date


DEFAULT_TRANSFORMS = Transforms()


def leaf_columns(spec: TableSpec, transforms: Transforms = DEFAULT_TRANSFORMS) -> list[Column]:
    cols = []
    for leaf in spec.leaves:
        value = payload_field(*leaf.path)
        if leaf.via == "token":
            value = transforms.token(value)
        elif leaf.via == "time":
            value = transforms.time(value)
        cols.append(value.alias(leaf.name))
    return cols


def envelope_columns(transforms: Transforms = DEFAULT_TRANSFORMS) -> list[Column]:
    ms = F.col("topic_time_ms")
    return [
        F.col("topic_offset"),
        transforms.time(ms).alias("topic_time"),
        transforms.date(ms).alias("topic_date"),
    ]


def flatten(
    keyed: DataFrame,
    spec: TableSpec,
    transforms: Transforms = DEFAULT_TRANSFORMS,
    keep: tuple[str, ...] = ("topic",),
) -> DataFrame:
    """The table's columns, in declared order, prefixed by the ``keep`` columns."""
    return keyed.select(
        *[F.col(c) for c in keep], *leaf_columns(spec, transforms), *envelope_columns(transforms)
    )
