"""Each card's review status over time, as periods that other events can be joined to.

The stored table has one row for each card and moment with reviews: the status that holds from then on. Periods are derived
from it on reading, so a late record splits or joins them wherever it falls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.reviews import normalized_status
from eventlake.operators.running import day_number, hour_of, over_earlier
from eventlake.sinks.state import KeyedState


def status_table(spark: SparkSession, path: str) -> KeyedState:
    """The stored statuses, by day: a batch of new records rewrites few days, whatever cards it names."""
    return KeyedState(spark, path, ("card_token", "valid_from"), day_number("valid_from"), latest=F.max, reviews=F.sum)


def status_batch(rows: DataFrame) -> DataFrame:
    """Review rows in the form that the table merges; rows without a card token have no place in it."""
    status = F.struct("topic", "partition", "offset", normalized_status().alias("status"))
    return (
        rows.where("entity_id_sha is not null")
        .groupBy(F.col("entity_id_sha").alias("card_token"), F.col("timestamp").alias("valid_from"))
        .agg(F.max(status).alias("latest"), F.count(F.lit(1)).alias("reviews"))
    )


def status_periods(moments: DataFrame) -> DataFrame:
    """Successive equal statuses of a card as one period, which ends where the card's next one begins.

    The last period has no end. ``reviews`` counts the card's reviews within the period.
    """
    at = F.unix_micros("valid_from")
    timed = moments.select("card_token", "valid_from", F.col("latest.status").alias("status"), "reviews", at.alias("at"), hour_of(at).alias("hour"))
    timed = timed.withColumn("seen", F.struct("at", "status"))
    with_last = over_earlier(timed, ["card_token"], "hour", "at", {"before": "reviews"}, {"last": "seen"})
    starts = with_last.where("last is null or last.status != status").select("card_token", "valid_from", "status", "before", "at")
    # Read backwards, the period that begins next is the latest one so far.
    back = starts.select("*", (-F.col("at")).alias("back"), (-hour_of(F.col("at"))).alias("back_hour"))
    back = back.withColumn("start", F.struct("back", "valid_from", "before"))
    totals = moments.groupBy("card_token").agg(F.sum("reviews").alias("total"))
    return (
        over_earlier(back, ["card_token"], "back_hour", "back", latest={"next": "start"})
        .join(totals, "card_token")
        .select(
            "card_token",
            "status",
            "valid_from",
            F.col("next.valid_from").alias("valid_to"),
            (F.coalesce("next.before", "total") - F.col("before")).cast("bigint").alias("reviews"),
        )
    )
