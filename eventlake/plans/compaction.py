"""Merging of the small files that a stream's batches leave in each table and date.

Each date with more files than its rows need is replaced as a whole, so an interrupted run can be repeated,
and readers find the old files or the new ones. Run it while the stream is stopped: the stream knows by itself which
batches it has finished, and never writes the rows of those again, wherever they lie by then. A batch that was
interrupted is left alone until the stream has finished it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.plans.load import lake_files, read_lake_table
from eventlake.session import new_work_dir
from eventlake.settings import TABLE_NAMES, Settings
from eventlake.sinks.parquet import BATCH_COLUMN, finish_rewrite, replace_dates
from eventlake.streaming.delivered import DeliveredRecords, batch_key, stream_id

#: Rows in a file at most.
ROWS_PER_FILE = 1_000_000
#: Rows that a task reads at least. Each task writes a file for every date that it finds, so many tasks would only make as many small files again.
_ROWS_PER_TASK = 100_000


def compact_lake(spark: SparkSession, settings: Settings, root: str | None, checkpoint: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Merge the files of all tables that the stream with this checkpoint writes; rows and files per table and date.

    No file holds more than ``rows_per_file`` rows, and a date has at most twice as many files as that needs. Dates that an interrupted batch has reached are left as they are
    until the stream has finished it. Running it again changes nothing.
    """
    for topic in dict.fromkeys(settings.topics):
        for table in TABLE_NAMES:
            finish_rewrite(spark, settings.table_path(topic, table, root))
    batch = F.regexp_extract("file", f"{BATCH_COLUMN}={batch_key(stream_id(spark, checkpoint), r'(\d+)')}", 1)
    report = new_work_dir(spark, "compaction")
    found = lake_files(spark, settings, root, F.max(batch.try_cast("bigint")).alias("batch"))
    found.withColumn("wanted", F.ceil(F.col("rows") / rows_per_file).cast("int")).write.parquet(report)
    before = spark.read.parquet(report)
    finished = DeliveredRecords(spark, checkpoint).last_finished()
    crowded = F.col("files") > F.when(F.col("wanted") == 1, 1).otherwise(2 * F.col("wanted"))
    dates = before.where(crowded & (F.coalesce("batch", F.lit(-1)) <= finished))
    dates = dates.groupBy("topic", "table_name").agg(
        F.map_from_entries(F.collect_list(F.struct("topic_date", "wanted"))).alias("files"), F.sum("rows").alias("rows")
    )

    def merge(row) -> None:
        rows = read_lake_table(spark, settings, row["topic"], row["table_name"], root).where(F.col("topic_date").isin(list(row["files"])))
        rows = rows.coalesce(row["rows"] // _ROWS_PER_TASK + 1)
        replace_dates(spark, settings.table_path(row["topic"], row["table_name"], root), rows, row["files"], rows_per_file=rows_per_file)

    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(merge, dates.collect()))
    keys = ["topic", "table_name", "topic_date"]
    after = lake_files(spark, settings, root).withColumnRenamed("files", "files_after")
    return after.join(before.select(*keys, F.col("files").alias("files_before")), keys).select(*keys, "rows", "files_before", "files_after")
