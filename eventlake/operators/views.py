"""Typed rows over distinct records: the shared input of the analysis jobs.

Delivered records can repeat (a replayed delivery copies a whole record), so
analysis counts each (topic, partition, offset) once. Copies are exact, so the
payload is parsed and projected to the few columns a job needs *before*
de-duplicating: the shuffle that removes copies then carries small rows rather
than payloads, and it is keyed on the record identity, which no producer key
or tenant can skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.operators.flatten import DEFAULT_TRANSFORMS, Transforms, flatten
from eventlake.operators.parse import keyed_records
from eventlake.operators.routing import SPECS, Routes

RECORD_COLUMNS = ("topic", "partition", "offset", "timestamp")


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset) of a frame that holds these columns.

    Copies are exact, so they agree in all columns. Comparing whole rows lets Spark aggregate by
    hash, where picking one row per key would sort.
    """
    return df.distinct()


def typed_rows(
    records: DataFrame,
    routes: Routes,
    table: str,
    columns: list[str] | None = None,
    distinct: bool = True,
    transforms: Transforms = DEFAULT_TRANSFORMS,
) -> DataFrame:
    """Rows of one typed table with the record identity and time, optionally de-duplicated.

    Columns: ``topic, partition, offset, timestamp, on_review_cases`` and the table's
    columns (or just ``columns``).
    """
    spec = SPECS[table] if columns is None else SPECS[table].subset(columns)
    keyed = keyed_records(records, spec.schema())
    rows = flatten(
        keyed.where(routes.condition(table)).withColumn(
            "on_review_cases", routes.condition("review_cases")
        ),
        spec,
        transforms,
        keep=(*RECORD_COLUMNS, "on_review_cases"),
    )
    if columns is not None:
        wanted = [*RECORD_COLUMNS, "on_review_cases"] + [c for c in columns if c not in RECORD_COLUMNS]
        rows = rows.select(*wanted)
    return distinct_records(rows) if distinct else rows


def review_rows(records: DataFrame, routes: Routes, columns: list[str] | None = None) -> DataFrame:
    """Rows of the review table (review cases included) over distinct records."""
    return typed_rows(records, routes, "review", columns)


def case_rows(records: DataFrame, routes: Routes, columns: list[str] | None = None) -> DataFrame:
    """Rows of the review_cases table over distinct records."""
    return typed_rows(records, routes, "review_cases", columns)


def record_date(ts_col: str = "timestamp"):
    """UTC ``yyyy-MM-dd`` of a record timestamp, as the lake's partition date."""
    from eventlake.sources.records import record_time_columns_from_ts

    return record_time_columns_from_ts(F.col(ts_col))[1]
