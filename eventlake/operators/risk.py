"""What past review cases tell about risk: features, alert thresholds and places where cards were stolen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.operators.graph import written
from eventlake.operators.reviews import normalized_status
from eventlake.operators.routing import Routes
from eventlake.operators.running import hour_of, over_earlier
from eventlake.operators.views import case_rows
from eventlake.sources.records import RECORD_KEY

JSON_NUMBER = r"^-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?\z"
DAY_MICROS = 86_400_000_000


def proved_risky():
    """True for a case decided as risk, false for no-risk, NULL while undecided."""
    return F.when(normalized_status() == "risk", True).when(normalized_status() == "no-risk", False)


def case_risk_features(records: DataFrame, routes: Routes) -> DataFrame:
    """Per review case what its card, merchant and tenant had shown before that moment, and its own outcome.

    Only cases with an earlier time count, so no row knows of its own outcome or of later ones.
    """
    rows = case_rows(records, routes, ["review_status", "entity_id_sha", "oe_merchant_merchant_id", "entity_tenant"])
    risky, at = F.col("risky"), F.col("at")
    decided, risk = risky.isNotNull().cast("int"), F.coalesce(risky.cast("int"), F.lit(0))

    def seen_by(kind: str, value: str, time=at, counts=(F.lit(1), decided, risk)):
        names = ("cases", "decided", "risk")
        return F.struct(F.lit(kind).alias("kind"), F.col(value).alias("value"), time.alias("at"), *[c.alias(n) for c, n in zip(counts, names)])

    # The second entry counts nothing itself. It asks what the card had shown a day before.
    entries = F.array(
        seen_by("card", "entity_id_sha"),
        seen_by("card", "entity_id_sha", at - F.lit(DAY_MICROS), (F.lit(0),) * 3),
        seen_by("merchant", "oe_merchant_merchant_id"),
        seen_by("tenant", "entity_tenant"),
    )
    cases = rows.withColumns({"risky": proved_risky(), "at": F.unix_micros("timestamp")})
    entries = written(cases.select(*RECORD_KEY, "risky", F.inline(entries)).withColumn("hour", hour_of(F.col("at"))))
    known = over_earlier(entries, ["kind", "value"], "hour", "at", {"cases_before": "cases", "decided_before": "decided", "risk_before": "risk"})

    def of(kind: str, count: str, own: int = 1):
        return F.max(F.when((F.col("kind") == kind) & (F.col("cases") == own), F.col(f"{count}_before"))).cast("bigint")

    return known.groupBy(*RECORD_KEY, "risky").agg(
        of("card", "cases").alias("card_cases"),
        (of("card", "cases") - of("card", "cases", own=0)).alias("card_cases_day"),
        of("merchant", "decided").alias("merchant_decided"),
        of("merchant", "risk").alias("merchant_risky"),
        of("tenant", "decided").alias("tenant_decided"),
        of("tenant", "risk").alias("tenant_risky"),
    )


def case_scores() -> Column:
    """A case's named scores: its own and each model's; values that aren't numbers are left out."""
    models = F.map_entries(F.from_json("model_outputs", "map<string,string>"))
    named = F.transform(models, lambda m: F.struct(F.concat(F.lit("modelOutputs."), m["key"]).alias("name"), m["value"].alias("value")))
    own = F.array(F.struct(F.lit("score").alias("name"), F.col("score").alias("value")))
    return F.filter(F.concat(own, F.coalesce(named, F.array())), lambda s: s["value"].rlike(JSON_NUMBER))


def score_cutoffs(history: DataFrame, routes: Routes) -> DataFrame:
    """For every score and each of its values as a cut-off: the decided cases it raises and the risky ones among them.

    A score's values are summed in stretches of about equal length, so one score with very many values is no burden to a task.
    """
    decided = case_rows(history, routes, ["review_status", "score", "model_outputs"]).withColumn("risky", proved_risky()).where("risky is not null")
    values = (
        decided.select(F.col("risky").cast("bigint").alias("risk"), F.inline(case_scores()))
        .groupBy(F.col("name").alias("score_name"), F.col("value").cast("double").alias("cutoff"))
        .agg(F.count(F.lit(1)).alias("cases"), F.sum("risk").alias("risk"))
    )
    values = written(values)
    scores = values.groupBy("score_name").agg(
        F.percentile_approx("cutoff", [i / 256 for i in range(1, 256)], 2560).alias("bounds"), F.sum("risk").alias("all_risk")
    )
    # The highest values come first: a cut-off raises all cases at or above it.
    stretch = -F.size(F.filter("bounds", lambda bound: bound <= F.col("cutoff")))
    cut = values.join(scores, "score_name").withColumn("stretch", stretch).drop("bounds")
    place = F.row_number().over(Window.partitionBy("score_name", "stretch").orderBy(F.desc("cutoff")))
    above = over_earlier(written(cut.withColumn("place", place)), ["score_name"], "stretch", "place", {"cases_above": "cases", "risk_above": "risk"})
    raised, caught = F.col("cases") + F.col("cases_above"), F.col("risk") + F.col("risk_above")
    return above.select(
        "score_name",
        "cutoff",
        raised.alias("raised"),
        caught.alias("caught"),
        (caught / raised).alias("precision"),
        F.when(F.col("all_risk") > 0, caught / F.col("all_risk")).alias("recall"),
    )


def card_compromise_points(history: DataFrame, routes: Routes, days: int = 30) -> DataFrame:
    """Per merchant the cards seen there, and how many of them turned risky within ``days`` of their last visit.

    ``lift`` compares a merchant's share with that of all visits; what a card did after it turned risky doesn't count.
    """
    rows = case_rows(history, routes, ["review_status", "entity_id_sha", "oe_merchant_merchant_id"]).where("entity_id_sha is not null")
    cases = written(rows.select("timestamp", F.col("entity_id_sha").alias("card"), F.col("oe_merchant_merchant_id").alias("merchant_id"), proved_risky().alias("risky")))
    turned = cases.where("risky").groupBy("card").agg(F.min("timestamp").alias("turned"))
    visits = (
        cases.where("merchant_id is not null")
        .join(turned, "card", "left")
        .where("turned is null or timestamp < turned")
        .groupBy("merchant_id", "card")
        .agg(F.max("timestamp").alias("last_visit"), F.first("turned").alias("turned"))
    )
    soon = F.unix_micros("turned") - F.unix_micros("last_visit") <= days * DAY_MICROS
    merchants = written(visits.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("cards"), F.count(F.when(soon, 1)).alias("followed")))
    overall = merchants.agg((F.sum("followed") / F.sum("cards")).alias("share")).scalar()
    share = F.col("followed") / F.col("cards")
    return merchants.withColumn("overall", overall).select(
        "merchant_id", "cards", "followed", share.alias("share"), F.when(F.col("overall") > 0, share / F.col("overall")).alias("lift")
    )
