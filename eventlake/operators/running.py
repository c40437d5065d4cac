"""Aggregates over all earlier rows of a key that no frequent key can pile into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def hour_of(micros: Column) -> Column:
    """The hour that a time in microseconds falls into, as a number."""
    return F.floor(micros / F.lit(HOUR_MICROS)).cast("bigint")


def day_number(time: str) -> Column:
    """The UTC day of a timestamp, as a number."""
    return F.floor(F.unix_seconds(time) / F.lit(86_400))


def over_earlier(rows: DataFrame, keys: list[str], part: str, order: str, sums: dict[str, str] | None = None, latest: dict[str, str] | None = None) -> DataFrame:
    """Adds sums and latest values over the rows of the same key whose ``order`` is smaller.

    ``part`` cuts a key's rows into successive stretches of ``order``, a whole number. Each stretch is sorted by itself; what lies
    in the stretches before comes from one row for each of them. Rows of equal order don't see each other.
    ``sums`` and ``latest`` map a new column to the column it is taken from. The latest value is the greatest, so it
    must grow with ``order``, as a struct led by the order does. A null key has no earlier rows: its sums are 0.
    """
    sums, latest = sums or {}, latest or {}
    within = Window.partitionBy(*keys, part).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = [F.sum(col).alias(f"_{new}") for new, col in sums.items()] + [F.max(col).alias(f"_{new}") for new, col in latest.items()]
    parts = rows.where(" and ".join(f"`{key}` is not null" for key in keys)).groupBy(*keys, part).agg(*totals)
    parts = parts.select(
        *keys,
        part,
        *[F.sum(f"_{new}").over(before).alias(f"_{new}") for new in sums],
        *[F.max(f"_{new}").over(before).alias(f"_{new}") for new in latest],
    )
    near = rows.withColumns({new: F.sum(col).over(within) for new, col in sums.items()} | {new: F.max(col).over(within) for new, col in latest.items()})
    known = F.lit(True)
    for key in keys:
        known = known & F.col(key).isNotNull()
    zero = F.lit(0)
    added = {new: F.when(known, F.coalesce(new, zero) + F.coalesce(f"_{new}", zero)).otherwise(zero) for new in sums}
    added |= {new: F.when(known, F.coalesce(new, f"_{new}")) for new in latest}
    return near.join(parts, [*keys, part], "left").withColumns(added).select(*rows.columns, *added)
