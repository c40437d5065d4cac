"""Approximate aggregates: distinct cards per day and review-duration quantiles.

Both use Spark's mergeable sketches (HyperLogLog++ and the Greenwald-Khanna
quantile summary), which combine map-side, so the shuffle carries one small
sketch per group and task whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.tokens import card_token
from eventlake.operators.parse import keyed_records, payload_field
from eventlake.operators.routing import Routes
from eventlake.operators.tables import paths_schema
from eventlake.operators.views import record_date, review_rows

# Relative standard deviation of the distinct-count sketch: 1%, so a 5% bound holds
# at five standard deviations.
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error at most 1/QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_cards_daily(records: DataFrame, routes: Routes) -> DataFrame:
    """Estimated distinct card tokens per (topic, record date) in closed and review events.

    Repeated deliveries cannot change a distinct count, so no de-duplication shuffle
    is needed before the sketch.
    """
    keyed = keyed_records(records, paths_schema("tid.id", "entity.id"))
    tokens = F.array_compact(
        F.array(
            F.when(routes.condition("closed"), card_token(payload_field("tid", "id"))),
            F.when(routes.condition("review"), card_token(payload_field("entity", "id"))),
        )
    )
    rows = keyed.where(routes.condition("closed") | routes.condition("review")).select(
        "topic", record_date().alias("topic_date"), F.explode(tokens).alias("token")
    )
    return rows.groupBy("topic", "topic_date").agg(
        F.approx_count_distinct("token", DISTINCT_RSD).cast("double").alias("estimated_cards")
    )


def approx_duration_quantiles(records: DataFrame, routes: Routes) -> DataFrame:
    rows = review_rows(records, routes, ["duration_in_seconds"]).where(
        F.col("duration_in_seconds").rlike("^[0-9]+\\z")
    )
    q = F.percentile_approx(
        F.col("duration_in_seconds").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return rows.groupBy("topic").agg(q.alias("q")).select(
        "topic",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )
