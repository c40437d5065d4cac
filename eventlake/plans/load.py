"""Load log records into the lake: raw archive plus four typed tables per topic.

Plan of one load (batch or one micro-batch):

1. Copies are found by a hash of the record identity (topic, partition, offset). Only they are
   shuffled; payloads without a copy stay where they are read.
2. Each payload is parsed once, with the columns of all requested tables, spread over
   all tasks; that flat batch is persisted.
3. For each topic, the archive and every route's rows are clustered by date and written
   to ``basePath + topic + suffix``: only finished rows meet in one task per date, which
   gives one file per date per table. The writes are independent jobs and run concurrently.

The persisted batch is released in ``finally``. Lost executors only cost a
recomputation of their cached blocks from the short scan-and-parse lineage.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.copies import without_copies
from eventlake.operators.flatten import (
    DEFAULT_TRANSFORMS,
    Transforms,
    envelope_columns,
    leaf_columns,
)
from eventlake.operators.parse import with_payload
from eventlake.operators.routing import ROUTE_NAMES, SPECS, Routes
from eventlake.operators.tables import ARCHIVE_SCHEMA, ENVELOPE_COLUMNS
from eventlake.settings import TABLE_NAMES, Settings
from eventlake.sinks.parquet import (
    append_partitioned,
    balance_by_date,
    cluster_by_date,
    finish_rewrite,
    overwrite_batch,
    overwrite_dates,
    read_partitioned,
)
from eventlake.sources.records import payload_text, record_time_columns_from_ts, subscribe

DEFAULT_ROW_CAP = 1_000_000


@dataclass(frozen=True)
class LoadOptions:
    files_per_date: int = 1
    default_row_cap: int = DEFAULT_ROW_CAP
    max_parallel_writes: int = 8
    transforms: Transforms = DEFAULT_TRANSFORMS
    # Where the parsed batch is kept while its tables are written; DISK_ONLY suits very
    # large batches, though bounded micro-batches (``backfill_lake``) are the better fix.
    storage_level: StorageLevel = field(default_factory=lambda: StorageLevel.MEMORY_AND_DISK)


def prepare(records: DataFrame) -> DataFrame:
    """De-duplicated, parsed records ready for the table writers.

    Columns: ``topic, partition, offset, timestamp, key, json_data, topic_offset,
    topic_time_ms, topic_time, topic_date, payload, event_type``.
    """
    return parsed_records(without_copies(spread(records.select("topic", "partition", "offset", "timestamp", "key", "value"))))


def spread(records: DataFrame) -> DataFrame:
    """Records that lie in so few files that most cores would idle while they are parsed, dealt out to all cores."""
    cores = records.sparkSession.sparkContext.defaultParallelism
    return records.repartition(cores) if 2 * records.rdd.getNumPartitions() <= cores else records


def parsed_records(records: DataFrame) -> DataFrame:
    """Parsed records as :func:`prepare` gives them, repeated ones kept."""
    fmt, date = record_time_columns_from_ts(F.col("timestamp"))
    return with_payload(
        records.withColumn("json_data", payload_text(F.col("value")))
        .drop("value")
        .withColumn("topic_time", fmt)
        .withColumn("topic_date", date)
    )


def wide_rows(
    prepared: DataFrame,
    routes: Routes,
    transforms: Transforms = DEFAULT_TRANSFORMS,
    tables: tuple[str, ...] = TABLE_NAMES,
) -> DataFrame:
    """Every column of the given tables, each computed once, plus a flag per route.

    Columns of the same name share their payload path and column job across tables
    (``event_type``, ``time_stamp``, ``entity_id_sha``...), so one flat row serves all
    five writers: a write is then a filter on its route flag and a column selection.
    """
    return prepared.select(
        "topic",
        "json_data",
        F.col("topic_time").alias("_archive_time"),
        F.col("topic_date").alias("_archive_date"),
        *envelope_columns(transforms),
        *_typed_columns(routes, transforms, tuple(name for name in tables if name != "archive")),
    )


def _typed_columns(routes: Routes, transforms: Transforms, tables: tuple[str, ...]) -> list[Column]:
    """The payload columns of the typed tables, each once, and a flag per route."""
    columns: dict[str, Column] = {}
    for spec in (SPECS[name] for name in tables):
        for leaf, col in zip(spec.leaves, leaf_columns(spec, transforms)):
            columns.setdefault(leaf.name, col)
    return [*columns.values(), *[routes.condition(name).alias(f"_on_{name}") for name in tables]]


def archive_rows(wide: DataFrame) -> DataFrame:
    """Archive layout: untouched payload text, offset text, formatted time and date."""
    return wide.select(
        "topic",
        "json_data",
        "topic_offset",
        F.col("_archive_time").alias("topic_time"),
        F.col("_archive_date").alias("topic_date"),
    )


def table_rows(wide: DataFrame, table: str) -> DataFrame:
    """One typed table's rows: its route flag as filter, its columns in declared order."""
    return wide.where(F.col(f"_on_{table}")).select("topic", *SPECS[table].columns)


def output_schema(table: str):
    return ARCHIVE_SCHEMA if table == "archive" else SPECS[table].output_schema()


def _present_topics(prepared: DataFrame) -> list[str]:
    """The topics that have rows: few, and all of them are written."""
    return sorted(r[0] for r in prepared.select("topic").distinct().collect())


def write_lake(
    prepared: DataFrame,
    settings: Settings,
    root: str | None = None,
    batch_id: str | None = None,
    options: LoadOptions = LoadOptions(),
    tables: tuple[str, ...] = TABLE_NAMES,
) -> None:
    """Write the five tables of every topic present; append, or replace one batch id."""
    routes = Routes.from_settings(settings)
    wide = wide_rows(prepared, routes, options.transforms, tables).persist(options.storage_level)
    try:
        jobs = []
        for topic in _present_topics(wide):
            of_topic = wide.where(F.col("topic") == F.lit(topic))
            for table in tables:
                rows = (
                    archive_rows(of_topic) if table == "archive" else table_rows(of_topic, table)
                ).drop("topic")
                many = table == "default"  # the others have one file for each date
                rows = balance_by_date(rows) if many else cluster_by_date(rows, options.files_per_date, ("topic_offset",), ())
                cap = options.default_row_cap if many else None
                jobs.append((rows, settings.table_path(topic, table, root), cap))

        def run(job):
            rows, path, cap = job
            finish_rewrite(rows.sparkSession, path)
            if batch_id is None:
                append_partitioned(rows, path, max_records_per_file=cap)
            else:
                overwrite_batch(rows, path, batch_id, max_records_per_file=cap)

        with ThreadPoolExecutor(max_workers=max(1, options.max_parallel_writes)) as pool:
            list(pool.map(run, jobs))
    finally:
        wide.unpersist()


def read_lake_table(
    spark: SparkSession, settings: Settings, topic: str, table: str, root: str | None = None
) -> DataFrame:
    return read_partitioned(spark, settings.table_path(topic, table, root), output_schema(table))


def lake_counts(
    spark: SparkSession,
    settings: Settings,
    root: str | None = None,
    tables: tuple[str, ...] = TABLE_NAMES,
) -> DataFrame:
    """Rows per (topic, table_name, topic_date), read back from the written tables.

    Only the date partition column is read (Parquet footers, no data pages); the scans
    are unioned first so a single aggregation serves all tables.
    """
    scans = [
        read_lake_table(spark, settings, topic, table, root).select(
            F.lit(topic).alias("topic"), F.lit(table).alias("table_name"), "topic_date"
        )
        for topic in dict.fromkeys(settings.topics)
        for table in tables
    ]
    return (
        reduce(DataFrame.unionByName, scans)
        .groupBy("topic", "table_name", "topic_date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def lake_files(spark: SparkSession, settings: Settings, root: str | None = None, *more: Column) -> DataFrame:
    """Rows and data files per (topic, table_name, topic_date), as readers of the tables see them.

    ``more`` are further aggregates, of the column ``file`` with each row's file.
    """
    scans = [
        read_lake_table(spark, settings, topic, table, root).select(
            F.lit(topic).alias("topic"), F.lit(table).alias("table_name"), "topic_date", F.input_file_name().alias("file")
        )
        for topic in dict.fromkeys(settings.topics)
        for table in TABLE_NAMES
    ]
    return (
        reduce(DataFrame.unionByName, scans)
        .groupBy("topic", "table_name", "topic_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("file").alias("files"), *more)
    )


def load_lake(
    records: DataFrame,
    settings: Settings,
    root: str | None = None,
    options: LoadOptions = LoadOptions(),
) -> None:
    """Batch load of all subscribed records into the five tables per topic."""
    prepared = prepare(subscribe(records, settings.topics))
    write_lake(prepared, settings, root, options=options)


def rebuild_from_archive(
    spark: SparkSession,
    settings: Settings,
    root: str | None = None,
    target_root: str | None = None,
    options: LoadOptions = LoadOptions(),
) -> None:
    """Rebuild the four typed tables of every topic from its raw archive alone.

    The archive keeps the payload, the offset text, the formatted record time and the
    date; those are all the typed tables need. Each rebuilt table is overwritten date by
    date (dynamic partition overwrite), so dates absent from the archive stay untouched.
    """
    routes = Routes.from_settings(settings)
    target_root = root if target_root is None else target_root
    topics = list(dict.fromkeys(settings.topics))
    archives = [read_lake_table(spark, settings, topic, "archive", root).withColumn("topic", F.lit(topic)) for topic in topics]
    keyed = rebuild_keyed(reduce(DataFrame.unionByName, archives))
    flat = keyed.select("topic", *ENVELOPE_COLUMNS, *_typed_columns(routes, options.transforms, tuple(SPECS))).persist(options.storage_level)

    def write(job: tuple[str, str]) -> None:
        topic, table = job
        rows = table_rows(flat.where(F.col("topic") == topic), table).drop("topic")
        rows = cluster_by_date(rows, options.files_per_date, ("topic_offset",), ())
        overwrite_dates(rows, settings.table_path(topic, table, target_root), options.default_row_cap if table == "default" else None)

    try:
        with ThreadPoolExecutor(max_workers=max(1, options.max_parallel_writes)) as pool:
            list(pool.map(write, [(topic, table) for topic in topics for table in SPECS]))
    finally:
        flat.unpersist()


def rebuild_keyed(archive: DataFrame) -> DataFrame:
    """Archive rows with the parsed payload, parsed once for all tables."""
    base = archive.where(F.col("json_data").isNotNull())
    return with_payload(base.withColumn("topic_time_ms", F.lit(None).cast("string")))


def flatten_from_archive(
    keyed: DataFrame, routes: Routes, spec: TableSpec, transforms: Transforms = DEFAULT_TRANSFORMS
) -> DataFrame:
    """Typed rows from archive rows: the archive's time and date are kept as they are."""
    return keyed.where(routes.condition(spec.name)).select(
        *leaf_columns(spec, transforms), "topic_offset", "topic_time", "topic_date"
    )


def reconcile_lake(spark: SparkSession, settings: Settings, root: str | None = None) -> DataFrame:
    """Per (topic, date) of the stored lake: table row counts against the archive.

    The archive's payloads are routed again (event type only) to count records that
    should be in a typed table, in default, or in none. ``balanced`` holds when every
    archived row is in default, in at least one matched table, or unroutable, and each
    typed table holds exactly the archive rows routed to it.
    """
    from eventlake.operators.parse import with_payload
    from eventlake.operators.tables import schema_of_paths

    routes = Routes.from_settings(settings)
    stored = (
        lake_counts(spark, settings, root)
        .groupBy("topic", "topic_date")
        .pivot("table_name", list(TABLE_NAMES))
        .agg(F.sum("rows"))
    )
    key_only = schema_of_paths([(("eventType",), "string")])
    archives = reduce(
        DataFrame.unionByName,
        [
            read_lake_table(spark, settings, topic, "archive", root).select(
                F.lit(topic).alias("topic"), "json_data", "topic_offset", "topic_date"
            )
            for topic in dict.fromkeys(settings.topics)
        ],
    )
    routed = with_payload(
        archives.withColumn("topic_time_ms", F.lit(None).cast("string")), key_only
    ).select(
        "topic",
        "topic_date",
        *[F.when(routes.condition(r), 1).otherwise(0).alias(f"_{r}") for r in ROUTE_NAMES],
        F.when(F.col("event_type").isNull(), 1).otherwise(0).alias("_unroutable"),
    )
    expected = routed.groupBy("topic", "topic_date").agg(
        *[F.sum(f"_{r}").alias(f"expected_{r}") for r in ROUTE_NAMES],
        F.sum("_unroutable").alias("unroutable"),
        F.sum(F.greatest("_closed", "_review", "_review_cases")).alias("matched"),
    )
    out = stored.join(expected, ["topic", "topic_date"], "full").fillna(0)
    balanced = (F.col("archive") == F.col("default") + F.col("matched") + F.col("unroutable"))
    for r in ("closed", "review", "review_cases", "default"):
        balanced = balanced & (F.col(r) == F.col(f"expected_{r}"))
    return out.select(
        "topic",
        "topic_date",
        *[F.col(t).cast("bigint").alias(t) for t in TABLE_NAMES],
        F.col("matched").cast("bigint").alias("matched"),
        F.col("unroutable").cast("bigint").alias("unroutable"),
        balanced.alias("balanced"),
    )
