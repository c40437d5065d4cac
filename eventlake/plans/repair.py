"""Repair of lake tables in which replayed batches doubled rows.

A loader that appends a batch again after a failure leaves every row of it twice. Rows that
are equal in all columns are copies, and one of them stays. Rows that differ anywhere are all genuine,
even with equal offsets, which repeat across partitions.

Only dates that hold copies are rewritten, each as a whole, so a repair can be interrupted and
repeated (see :func:`eventlake.sinks.parquet.replace_dates`).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.copies import without_copies
from eventlake.plans.load import lake_counts, read_lake_table
from eventlake.session import new_work_dir
from eventlake.settings import TABLE_NAMES, Settings
from eventlake.sinks.parquet import finish_rewrite, replace_dates


def date_stats(spark: SparkSession, settings: Settings, root: str | None = None) -> DataFrame:
    """Per ``topic, table_name, topic_date``: ``rows_before``, and whether it may hold ``copies``.

    Rows are compared by a hash, so a date without copies may rarely be named too, never the reverse.
    """
    scans = [
        read_lake_table(spark, settings, topic, table, root).select(
            F.lit(topic).alias("topic"), F.lit(table).alias("table_name"), "topic_date", F.xxhash64("*").alias("row")
        )
        for topic in dict.fromkeys(settings.topics)
        for table in TABLE_NAMES
    ]
    keys = ["topic", "table_name", "topic_date"]
    return (
        reduce(DataFrame.unionByName, scans)
        .groupBy(*keys, "row")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*keys)
        .agg(F.sum("n").alias("rows_before"), (F.max("n") > 1).alias("copies"))
    )


def repair_lake(spark: SparkSession, settings: Settings, root: str | None = None) -> DataFrame:
    """Repair the five tables of every topic in place; rows per table and date before and after.

    For tables of batch loads: streamed tables replace replayed batches themselves.
    """
    tables = [(topic, table) for topic in dict.fromkeys(settings.topics) for table in TABLE_NAMES]
    for topic, table in tables:
        finish_rewrite(spark, settings.table_path(topic, table, root))
    report = new_work_dir(spark, "repair-report")
    stats = date_stats(spark, settings, root)
    stats.write.parquet(report)
    before = spark.read.schema(stats.schema).parquet(report)
    found = before.where("copies").groupBy("topic", "table_name").agg(F.collect_list("topic_date").alias("dates")).collect()

    def rewrite(row) -> None:
        rows = read_lake_table(spark, settings, row["topic"], row["table_name"], root).where(F.col("topic_date").isin(row["dates"]))
        replace_dates(spark, settings.table_path(row["topic"], row["table_name"], root), without_copies(rows, rows.columns), dict.fromkeys(row["dates"], 1))

    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(rewrite, found))
    after = lake_counts(spark, settings, root).withColumnRenamed("rows", "rows_after")
    return before.drop("copies").join(after, ["topic", "table_name", "topic_date"])
