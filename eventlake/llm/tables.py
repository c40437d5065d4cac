"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.session import new_work_dir

#: Rows up to which a narrow table (a few dozen bytes a row) is broadcast.
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The table written once to the shared work folder and read back.

    Later steps then start from files that survive lost executors, and Spark knows their size.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Marks a stored narrow table for broadcast if its counted rows are few; else leaves the join to Spark."""
    return F.broadcast(df) if df.count() <= rows else df


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The function for Arrow batches, which at its end gives back memory that Arrow keeps: Python workers outlive their tasks."""

    @wraps(run)
    def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return tidied


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text"):
    return F.coalesce(F.col(column), F.lit(""))
