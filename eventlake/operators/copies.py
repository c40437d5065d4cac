"""Copies among wide rows, found without moving the rows.

Few rows of a table are copies. Comparing rows by a hash finds them with a shuffle of one number per row; only rows whose
hash was found are then moved and compared exactly. All others stay in the task that reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import new_work_dir
from eventlake.sources.records import RECORD_KEY

#: Hashes that are sent to all tasks at most. Beyond that, all rows are compared exactly.
MOST_HASHES = 2_000_000
_ROWS_PER_TASK = 100_000


def changed_where_found(rows: DataFrame, columns: list[str], hashes: DataFrame, change) -> DataFrame:
    """``rows`` after ``change``, which concerns only rows whose hash over ``columns`` is among ``hashes``."""
    found = new_work_dir(rows.sparkSession, "row-hashes")
    hashes.toDF("_hash").write.parquet(found)
    stored = rows.sparkSession.read.schema("_hash bigint").parquet(found)
    count = stored.count()
    if count == 0:
        return rows
    if count > MOST_HASHES:
        return change(rows)
    same = F.xxhash64(*columns) == F.col("_hash")
    changed = change(rows.join(F.broadcast(stored), same, "left_semi")).coalesce(count // _ROWS_PER_TASK + 1)
    return rows.join(F.broadcast(stored), same, "left_anti").unionByName(changed)


def repeated_hashes(rows: DataFrame, columns: list[str] = RECORD_KEY) -> DataFrame:
    """The hashes over ``columns`` that more than one row has."""
    return rows.groupBy(F.xxhash64(*columns).alias("_hash")).count().where("count > 1").select("_hash")


def without_copies(rows: DataFrame, columns: list[str] = RECORD_KEY) -> DataFrame:
    """One row for each combination of values in ``columns``, as ``dropDuplicates`` gives."""
    return changed_where_found(rows, columns, repeated_hashes(rows, columns), lambda found: found.dropDuplicates(list(columns)))


def without_rows(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """``rows`` without those of ``gone``, each taken out as often as it is given, as ``exceptAll`` gives."""
    gone = gone.select(*rows.columns)
    hashes = gone.select(F.xxhash64(*gone.columns)).distinct()
    return changed_where_found(rows, rows.columns, hashes, lambda found: found.exceptAll(gone))
