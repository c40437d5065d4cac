"""Tables that keep one row per key and take in new rows batch by batch.

A table lies in buckets of its keys. Merging a batch reads and rewrites only the buckets that hold keys
of the batch; the files of all others stay. Each bucket has two folders that take turns, so its old rows stay until the
merge after the next one. A small ledger names the turn that counts and the batches merged so far. It is replaced last and in one
step: after a crash readers find the old state, and the merge can be repeated. Only one job may merge at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.session import read_text_file, write_text_file


class KeyedState:
    """Aggregates per key over all batches merged so far.

    ``bucket`` derives a row's bucket from its key: a whole number or a plain text. ``aggregates`` gives for each
    further column the function that combines its values, such as ``F.sum`` for counts.
    """

    def __init__(self, spark: SparkSession, path: str, key: tuple[str, ...], bucket: Column, **aggregates: Callable[[str], Column]):
        self.spark, self.path, self.key, self.bucket, self.aggregates = spark, path.rstrip("/"), key, bucket, aggregates
        found = json.loads(read_text_file(spark, self._ledger) or "{}")
        self._turns: dict[str, int] = found.get("turns", {})
        self._merged: dict[str, int] = found.get("merged", {})
        self._schema = T.StructType.fromJson(found["schema"]) if "schema" in found else None

    @property
    def _ledger(self) -> str:
        return f"{self.path}/_ledger"

    def _read(self, buckets) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(*[f"{self.path}/bucket={b}/turn={self._turns[b]}" for b in buckets])

    def _combine(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.key).agg(*[combine(name).alias(name) for name, combine in self.aggregates.items()])

    def merge(self, source: str, batch: DataFrame, number: int = 0) -> None:
        """Take in a batch with the columns of the table; one that was merged before changes nothing.

        Batches of one source come in the order of their numbers, so only the last number is kept.
        """
        if number <= self._merged.get(source, -1):
            return
        rows = self._combine(batch).persist()
        try:
            touched = [str(row["bucket"]) for row in rows.select(self.bucket.alias("bucket")).distinct().collect()]
            stored = [b for b in touched if b in self._turns]
            state = self._combine(rows.unionByName(self._read(stored))) if stored else rows
            turns = {b: 1 - self._turns.get(b, 1) for b in touched}
            if touched:
                turn = F.col("bucket").cast("string").isin([b for b in touched if turns[b]]).cast("int")
                placed = state.withColumn("bucket", self.bucket).withColumn("turn", turn).hint("rebalance", F.col("bucket"))
                writer = placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                writer.partitionBy("bucket", "turn").parquet(self.path)
        finally:
            rows.unpersist()
        turns, merged = self._turns | turns, self._merged | {source: number}
        write_text_file(self.spark, self._ledger, json.dumps({"turns": turns, "merged": merged, "schema": rows.schema.jsonValue()}))
        self._turns, self._merged, self._schema = turns, merged, rows.schema

    def rows(self, schema: str | None = None) -> DataFrame:
        """All keys with their aggregates; before the first batch no rows, of the given schema."""
        if self._turns:
            return self._read(self._turns)
        return self.spark.createDataFrame([], schema or self._schema)
