"""Backlog of review cases: when each case opens and closes, counted per topic and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.operators.routing import Routes
from eventlake.operators.views import case_rows, record_date, typed_rows


def case_spans(records: DataFrame, routes: Routes) -> DataFrame:
    """Cases by their dates: ``topic, opened_on, closed_on`` (NULL while open) and ``cases``.

    A case closes at the first closure of its card, on any topic, at or after its opening. The
    latest closure of each day tells on which day that is, so a card brings one entry per day to
    the join, however many closures it has.
    """
    cases = case_rows(records, routes, ["entity_id_sha"]).where("entity_id_sha is not null")
    closures = (
        typed_rows(records, routes, "closed", ["tid_id_sha"])
        .where("tid_id_sha is not null")
        .groupBy(F.col("tid_id_sha").alias("entity_id_sha"), record_date().cast("date").alias("day"))
        .agg(F.max("timestamp").alias("latest"))
        .groupBy("entity_id_sha")
        .agg(F.collect_list(F.struct("day", "latest")).alias("closures"))
    )
    later = F.filter("closures", lambda c: c["latest"] >= F.col("timestamp"))
    return (
        cases.join(closures, "entity_id_sha", "left")
        .select(
            "topic",
            record_date().cast("date").alias("opened_on"),
            F.array_min(F.transform(later, lambda c: c["day"])).alias("closed_on"),
        )
        .groupBy("topic", "opened_on", "closed_on")
        .agg(F.count(F.lit(1)).alias("cases"))
    )


def open_case_backlog(records: DataFrame, routes: Routes) -> DataFrame:
    """Per topic and day: cases opened, closed and still open at its end, and the oldest open one's date.

    Days run from the topic's first case to the last record of all topics, without gaps.
    """
    spans = case_spans(records, routes)
    last_day = records.agg(F.max(record_date().cast("date")).alias("day")).scalar()
    moves = spans.select(
        "topic", F.col("opened_on").alias("day"), F.col("cases").alias("opened"), F.lit(0).alias("closed")
    ).union(spans.where("closed_on is not null").select("topic", "closed_on", F.lit(0), "cases"))
    per_day = moves.groupBy("topic", "day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    days = (
        spans.groupBy("topic")
        .agg(F.min("opened_on").alias("first_day"))
        .withColumn("last_day", last_day)
        .select("topic", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    )
    # Of the cases opened on one day, the last to close shows until when that day is represented.
    kept_open = (
        spans.groupBy("topic", "opened_on")
        .agg(F.max(F.coalesce("closed_on", F.lit("9999-12-31").cast("date"))).alias("until"))
        .withColumn("last_day", last_day)
        .withColumn("until", F.least(F.date_sub("until", 1), F.col("last_day")))
        .where("until >= opened_on")
        .select("topic", "opened_on", F.explode(F.sequence("opened_on", "until")).alias("day"))
        .groupBy("topic", "day")
        .agg(F.min("opened_on").alias("oldest_open"))
    )
    so_far = Window.partitionBy("topic").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        days.join(per_day, ["topic", "day"], "left")
        .join(kept_open, ["topic", "day"], "left")
        .fillna(0, ["opened", "closed"])
        .withColumn("open_at_end", F.sum(F.col("opened") - F.col("closed")).over(so_far))
        .select("topic", "day", "opened", "closed", "open_at_end", "oldest_open")
    )
