"""Date-partitioned Parquet tables of the lake: append, idempotent batch overwrite, read back.

Every table is a folder partitioned by ``topic_date`` so readers prune dates.
Writers expect their input already clustered by date (see
:func:`cluster_by_date`), so each date folder receives one file per write (or
``files_per_date`` files when a large backfill needs more parallelism), and a
row cap per file bounds file size where many files are allowed.

Streaming writes add a ``load_batch`` level under the date and overwrite exactly
the (date, batch) folders of the batch they write, so a replayed micro-batch
replaces its own earlier output instead of adding to it. Readers drop that
column and read with the declared schema, so ``topic_date`` stays text.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.session import hadoop_fs, new_work_dir, path_exists, read_text_file, write_text_file

BATCH_COLUMN = "load_batch"

#: Columns that readers look single values up by. Their Bloom filters, as small as the distinct values allow,
#: let a reader skip row groups; where all values fit a dictionary, Parquet uses that instead.
LOOKUP_COLUMNS = ("tid_id_sha", "entity_id_sha")


def _write_options(df: DataFrame) -> dict[str, str]:
    """Zstandard files, half as large as the default's for payload texts, with filters on the lookup columns."""
    found = {f"parquet.bloom.filter.enabled#{name}": "true" for name in LOOKUP_COLUMNS if name in df.columns}
    return {"compression": "zstd"} | found | ({"parquet.bloom.filter.adaptive.enabled": "true"} if found else {})


def date_salt(files_per_date: int, *key: str) -> Column:
    """Deterministic bucket of a record within its date; copies of a record share it."""
    if files_per_date <= 1:
        return F.lit(0)
    return F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(files_per_date))


def date_cluster_keys(files_per_date: int = 1, extra: tuple[str, ...] = ("topic",)) -> list[str]:
    """Columns that place a row: (topic, topic_date), plus a salt bucket for several files per date."""
    keys = [*extra, "topic_date"]
    return keys + ["_date_bucket"] if files_per_date > 1 else keys


def cluster_by_date(
    df: DataFrame,
    files_per_date: int = 1,
    key: tuple[str, ...] = ("partition", "offset"),
    extra: tuple[str, ...] = ("topic",),
) -> DataFrame:
    """Hash-cluster rows by (topic, topic_date[, salt]): one shuffle, then one file per date per task."""
    out = df
    if files_per_date > 1:
        out = out.withColumn("_date_bucket", date_salt(files_per_date, *key))
    return out.repartition(*[F.col(c) for c in date_cluster_keys(files_per_date, extra)])


def balance_by_date(df: DataFrame, *extra: str) -> DataFrame:
    """Rows of a date together, but a large date spread over several tasks by its measured size."""
    return df.hint("rebalance", *[F.col(name) for name in (*extra, "topic_date")])


def append_partitioned(
    df: DataFrame,
    path: str,
    max_records_per_file: int | None = None,
    mode: str = "append",
) -> None:
    """Write ``df`` (which holds ``topic_date``) to ``path`` partitioned by date."""
    writer = df.drop("_date_bucket").write.mode(mode).options(**_write_options(df)).partitionBy("topic_date")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.parquet(path)


def overwrite_batch(
    df: DataFrame,
    path: str,
    batch_id: str,
    max_records_per_file: int | None = None,
) -> None:
    """Write one batch so that writing the same batch id again replaces it.

    Uses dynamic partition overwrite on (topic_date, load_batch): only the folders of
    this batch are replaced, rows of other batches and of older checkpoints stay.
    """
    writer = (
        df.drop("_date_bucket")
        .withColumn(BATCH_COLUMN, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**_write_options(df))
        .partitionBy("topic_date", BATCH_COLUMN)
    )
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.parquet(path)


def overwrite_dates(df: DataFrame, path: str, max_records_per_file: int | None = None) -> None:
    """Replace the dates that ``df`` holds; all others stay."""
    writer = df.drop("_date_bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer = writer.options(**_write_options(df)).option("maxRecordsPerFile", str(max_records_per_file or 0))
    writer.partitionBy("topic_date").parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table with its declared schema; an absent folder reads as no rows."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    with_batch = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.StringType())])
    df = spark.read.schema(with_batch).option("basePath", path).parquet(path).select(*schema.names)
    if note := _unfinished(spark, path):  # the new rows count from the moment the note is there
        rewritten = spark.read.schema(schema).parquet(note["rows"])
        df = df.where(~F.col("topic_date").isin(list(note["files"]))).unionByName(rewritten.select(*schema.names))
    return df


# ---------------------------------------------------------------------------
# Replacing whole dates

#: Names the new rows of dates that are being replaced, in a table's folder.
_NOTE = "_rewrite"
#: The batch folder of dates that were replaced in a table written batch by batch.
REWRITTEN = "rewritten"


def _note(spark: SparkSession, path: str) -> dict:
    return json.loads(read_text_file(spark, f"{path}/{_NOTE}") or "{}")


def _unfinished(spark: SparkSession, path: str) -> dict | None:
    note = _note(spark, path)
    return note if "rows" in note else None


def _by_batch(spark: SparkSession, path: str, date: str) -> bool:
    """Whether a date's files lie in folders of batches."""
    fs, folder = hadoop_fs(spark, f"{path}/topic_date={date}")
    return fs.exists(folder) and any(str(found.getPath().getName()).startswith(f"{BATCH_COLUMN}=") for found in fs.listStatus(folder))


def replace_dates(
    spark: SparkSession, path: str, rows: DataFrame, files: dict[str, int], change: str | None = None, rows_per_file: int = 0
) -> None:
    """Put ``rows`` in place of all rows of the given dates, each date written by so many tasks.

    A task writes one file, or several when it has more than ``rows_per_file`` rows. No rows are shuffled for that.

    The rows are first written aside. From when a note in the table's folder names that place, readers take
    them from there, until the old files are replaced. So after a crash at any point they find
    the old rows or the new ones, and the next write to the table finishes what was begun. No other
    job may write to these dates meanwhile. A date may be left without rows. If the table's last change has
    the name ``change``, nothing happens, so a job that was interrupted can do all its changes again.
    """
    finish_rewrite(spark, path)
    if not files or (change and _note(spark, path).get("change") == change):
        return
    aside = new_work_dir(spark, "rewritten-dates")
    rows.write.option("compression", "zstd").partitionBy("topic_date").parquet(aside)
    note = {"rows": aside, "files": files, "schema": rows.schema.jsonValue(), "by_batch": _by_batch(spark, path, next(iter(files))), "change": change, "rows_per_file": rows_per_file}
    write_text_file(spark, f"{path}/{_NOTE}", json.dumps(note))
    finish_rewrite(spark, path)


def finish_rewrite(spark: SparkSession, path: str) -> None:
    """Replace the files of all dates that a table's note names; without such a note nothing happens."""
    note = _unfinished(spark, path)
    if not note:
        return
    rows = spark.read.schema(T.StructType.fromJson(note["schema"])).parquet(note["rows"])

    def replace(date: str) -> None:
        of_date = rows.where(F.col("topic_date") == date).drop("topic_date")
        of_date = of_date.coalesce(note["files"][date])
        if note["by_batch"]:
            writer = of_date.withColumn(BATCH_COLUMN, F.lit(REWRITTEN)).write.partitionBy(BATCH_COLUMN)
        else:
            writer = of_date.write
        writer = writer.mode("overwrite").options(**_write_options(of_date)).option("maxRecordsPerFile", str(note.get("rows_per_file", 0)))
        writer.parquet(f"{path}/topic_date={date}")

    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(replace, note["files"]))
    write_text_file(spark, f"{path}/{_NOTE}", json.dumps({"change": note["change"]}))
