"""Analysts' review work: workload, outcomes, amounts, merchants, rules, incident lists.

All of these start from review rows (reviews and review cases) or case rows over
distinct records, and aggregate with map-side combinable aggregates, so a busy
analyst, tenant or incident list does not pile its rows into one task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.operators.routing import Routes
from eventlake.operators.views import case_rows, review_rows
from eventlake.sinks.state import KeyedState

DIGITS = "^[0-9]+\\z"


def digits_value(col: str):
    """A text column as a whole number when it holds only ASCII digits, else NULL."""
    return F.when(F.col(col).rlike(DIGITS), F.col(col).try_cast("decimal(38,0)"))


def analyst_daily_workload(records: DataFrame, routes: Routes) -> DataFrame:
    rows = review_rows(
        records, routes, ["user", "topic_date", "duration_in_seconds", "incident_list_id"]
    ).where(F.col("user").isNotNull())
    return rows.groupBy("user", "topic_date").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(F.col("on_review_cases"), 1)).alias("cases"),
        F.coalesce(F.sum(digits_value("duration_in_seconds")), F.lit(0))
        .cast("bigint")
        .alias("duration_seconds"),
        F.countDistinct("incident_list_id").alias("incident_lists"),
    )


def strip_space(col):
    """Text without surrounding white space."""
    return F.regexp_replace(col, "^\\s+|\\s+\\z", "")


def normalized_status(col: str = "review_status"):
    """Review status with surrounding white space removed and lower-cased; ``unknown`` if empty."""
    s = F.lower(strip_space(F.col(col)))
    return F.when(s.isNull() | (s == ""), F.lit("unknown")).otherwise(s)


def review_outcomes_by_tenant(records: DataFrame, routes: Routes) -> DataFrame:
    rows = review_rows(records, routes, ["entity_tenant", "topic_date", "review_status"])
    return (
        rows.select("entity_tenant", "topic_date", normalized_status().alias("status"))
        .groupBy("entity_tenant", "topic_date", "status")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )


def case_amounts_by_currency(records: DataFrame, routes: Routes) -> DataFrame:
    rows = case_rows(
        records, routes, ["topic_date", "oe_internal_amount_currency", "oe_internal_amount_value"]
    )
    cur = F.upper(strip_space(F.col("oe_internal_amount_currency")))
    value = F.col("oe_internal_amount_value")
    return (
        rows.select("topic_date", F.when(cur != "", cur).alias("currency"), value.alias("v"))
        .groupBy("topic_date", "currency")
        .agg(
            F.count(F.lit(1)).alias("cases"),
            F.count("v").alias("valued"),
            F.sum("v").cast("decimal(22,8)").alias("total_value"),
            F.min("v").alias("min_value"),
            F.max("v").alias("max_value"),
        )
    )


def top_merchants_by_cases(records: DataFrame, routes: Routes, k: int = 20) -> DataFrame:
    rows = case_rows(
        records, routes, ["oe_merchant_merchant_id", "entity_id_sha", "oe_internal_amount_value"]
    ).where(F.col("oe_merchant_merchant_id").isNotNull())
    per_merchant = rows.groupBy("topic", F.col("oe_merchant_merchant_id").alias("merchant_id")).agg(
        F.count(F.lit(1)).alias("cases"),
        F.countDistinct("entity_id_sha").alias("cards"),
        F.sum("oe_internal_amount_value").cast("decimal(22,8)").alias("total_value"),
    )
    w = Window.partitionBy("topic").orderBy(F.col("cases").desc(), F.col("merchant_id").asc())
    return (
        per_merchant.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("topic", F.col("rank").cast("int").alias("rank"), "merchant_id", "cases", "cards", "total_value")
    )


def rule_names(col: str = "rules"):
    """The distinct string elements of a JSON array of rules; other elements are ignored."""
    strings = F.transform(
        F.from_json(F.col(col), "array<variant>"),
        lambda e: F.when(F.schema_of_variant(e) == "STRING", F.variant_get(e, "$", "string")),
    )
    return F.array_distinct(F.array_compact(strings))


def rule_effectiveness(records: DataFrame, routes: Routes) -> DataFrame:
    """Per rule: its decided cases, how many proved risky, and how that compares with all decided cases.

    ``only_catch`` counts the risky cases on which no other rule fired.
    """
    decided = (
        case_rows(records, routes, ["review_status", "rules"])
        .select(normalized_status().alias("status"), rule_names().alias("names"))
        .where(F.col("status").isin("risk", "no-risk"))
        .select((F.col("status") == "risk").cast("int").alias("risk"), "names")
    )
    risk_share = decided.agg(F.avg("risk").alias("share")).scalar()
    return (
        decided.select("risk", (F.size("names") == 1).alias("alone"), F.explode("names").alias("rule"))
        .groupBy("rule")
        .agg(
            F.count(F.lit(1)).alias("fired"),
            F.sum("risk").alias("risky"),
            F.count(F.when((F.col("risk") == 1) & F.col("alone"), 1)).alias("only_catch"),
        )
        .withColumn("precision", F.col("risky") / F.col("fired"))
        .withColumn("share", risk_share)
        .select(
            "rule",
            "fired",
            "risky",
            "precision",
            F.when(F.col("share") > 0, F.col("precision") / F.col("share")).alias("lift"),
            "only_catch",
        )
    )


def rule_hit_counts(records: DataFrame, routes: Routes) -> DataFrame:
    """Rows per (record date, rule) whose rules array carries the rule (once per row)."""
    rows = review_rows(records, routes, ["topic_date", "rules"])
    return (
        rows.select("topic_date", F.explode(rule_names()).alias("rule"))
        .groupBy("topic_date", "rule")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def incident_list_summary(records: DataFrame, routes: Routes) -> DataFrame:
    rows = review_rows(records, routes, ["incident_list_id", "entity_id_sha", "user"]).where(
        F.col("incident_list_id").isNotNull()
    )
    return rows.groupBy("incident_list_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(F.col("on_review_cases"), 1)).alias("cases"),
        F.countDistinct("entity_id_sha").alias("cards"),
        F.countDistinct("user").alias("analysts"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


MASKED_COLUMNS_DROPPED = ("entity_id", "oe_account_number", "oe_exp_date")


def masked_review_cases(records: DataFrame, routes: Routes) -> DataFrame:
    """Review-case rows without clear card data; the token stays as the card join key."""
    from eventlake.operators.tables import REVIEW_CASES

    cols = [c for c in REVIEW_CASES.columns if c not in MASKED_COLUMNS_DROPPED]
    return case_rows(records, routes).select("topic", *cols)


# ---------------------------------------------------------------------------
# Review state, merged batch by batch

STATE_KEY = ("incident_list_id", "entity_id_sha")


def review_state_batch(rows: DataFrame) -> DataFrame:
    """Per-key state of one batch of review rows: the latest row and the row count."""
    latest = F.max(
        F.struct(
            "timestamp",
            "topic",
            "partition",
            "offset",
            "review_status",
            "user",
            "event_type",
        )
    )
    return (
        rows.where(F.col("incident_list_id").isNotNull() & F.col("entity_id_sha").isNotNull())
        .groupBy(*STATE_KEY)
        .agg(latest.alias("latest"), F.count(F.lit(1)).alias("reviews"))
    )


def review_state_view(state: DataFrame) -> DataFrame:
    return state.select(
        *STATE_KEY,
        F.col("latest.review_status").alias("review_status"),
        F.col("latest.user").alias("user"),
        F.col("latest.event_type").alias("event_type"),
        F.col("latest.timestamp").alias("last_time"),
        F.col("reviews").cast("bigint").alias("reviews"),
    )


def review_state_table(spark: SparkSession, path: str, buckets: int = 64) -> KeyedState:
    """The stored review state; ``buckets`` must stay the same for the life of the table."""
    return KeyedState(spark, path, STATE_KEY, F.pmod(F.xxhash64(*STATE_KEY), F.lit(buckets)), latest=F.max, reviews=F.sum)


def review_state_rows(records: DataFrame, routes: Routes) -> DataFrame:
    return review_rows(
        records, routes, ["incident_list_id", "entity_id_sha", "review_status", "user", "event_type"]
    ).persist(StorageLevel.MEMORY_AND_DISK)

