"""Predict an analyst's review outcome (risk or not) of a review case.

Features come from the case's transaction, rules and model outputs: amounts,
score, duration, the fraud model's score and band, merchant category, country,
card product, and the fired rules (hashed). A logistic regression is trained
with Spark ML on a deterministic split by record identity and evaluated on the
held-out rows, with the regularisation strength chosen on a validation split of
the training rows. Everything runs in the JVM; the training data never leaves the
cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.operators.reviews import normalized_status
from eventlake.operators.routing import Routes
from eventlake.operators.views import case_rows

FEATURE_COLUMNS = (
    "value",
    "base_value",
    "score_num",
    "duration_num",
    "fs_score",
    "rule_count",
    "fs_band",
    "mcc",
    "country",
    "product",
    "transaction_type",
    "severity_n",
)


def outcome_features(records: DataFrame, routes: Routes) -> DataFrame:
    rows = case_rows(records, routes).where(F.col("review_status").isNotNull())
    status = normalized_status()
    rules = F.array_distinct(
        F.coalesce(F.from_json("rules", "array<string>"), F.array().cast("array<string>"))
    )
    outputs = F.from_json("model_outputs", "struct<fs_score:double, fs_band:string>")

    def num(col: str):
        return F.coalesce(F.col(col).try_cast("double"), F.lit(0.0))

    return rows.select(
        "topic",
        "partition",
        "offset",
        F.when(status == "unknown", None).otherwise(F.when(status == "risk", 1.0).otherwise(0.0)).alias("label"),
        F.coalesce(F.col("oe_internal_amount_value").cast("double"), F.lit(0.0)).alias("value"),
        F.coalesce(F.col("oe_internal_amount_base_value").cast("double"), F.lit(0.0)).alias("base_value"),
        num("score").alias("score_num"),
        num("duration_in_seconds").alias("duration_num"),
        F.coalesce(outputs.getField("fs_score"), F.lit(0.0)).alias("fs_score"),
        F.size(rules).cast("double").alias("rule_count"),
        F.coalesce(outputs.getField("fs_band"), F.lit("none")).alias("fs_band"),
        F.coalesce("oe_mcc", F.lit("none")).alias("mcc"),
        F.upper(F.coalesce("oe_merchant_country_code", F.lit("none"))).alias("country"),
        F.coalesce("oe_card_type_product", F.lit("none")).alias("product"),
        F.coalesce("oe_transaction_type", F.lit("none")).alias("transaction_type"),
        F.lower(F.coalesce("severity", F.lit("none"))).alias("severity_n"),
        rules.alias("rules_list"),
    ).where(F.col("label").isNotNull())


def split_flag(test_share: int = 20):
    """Deterministic held-out flag from the record identity: about ``test_share`` percent."""
    return F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(100)) < test_share


def train_outcome_model(features: DataFrame):
    hasher = FeatureHasher(
        inputCols=list(FEATURE_COLUMNS),
        outputCol="features",
        numFeatures=1 << 12,
        categoricalCols=["fs_band", "mcc", "country", "product", "transaction_type", "severity_n"],
    )
    rules_tf = HashingTF(inputCol="rules_list", outputCol="rule_features", numFeatures=1 << 8, binary=True)
    assemble = VectorAssembler(inputCols=["features", "rule_features"], outputCol="all_features")
    lr = LogisticRegression(featuresCol="all_features", labelCol="label", maxIter=50)
    pipeline = Pipeline(stages=[hasher, rules_tf, assemble, lr])
    # Regularisation is chosen on a validation split of the training rows: with little
    # signal the strongest penalty wins and predictions fall back to the base rate.
    grid = ParamGridBuilder().addGrid(lr.regParam, REG_PARAMS).build()
    search = TrainValidationSplit(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy"),
        trainRatio=0.75,
        seed=7,
    )
    return search.fit(features).bestModel


REG_PARAMS = [0.001, 0.01, 0.1, 1.0]


def review_status_model(records: DataFrame, routes: Routes) -> DataFrame:
    """Held-out predictions: one row per held-out case with the label and the prediction."""
    feats = outcome_features(records, routes).withColumn("held_out", split_flag())
    train = feats.where(~F.col("held_out"))
    test = feats.where(F.col("held_out"))
    model = train_outcome_model(train)
    scored = model.transform(test)
    return scored.select(
        "topic",
        "partition",
        "offset",
        F.col("label").cast("int").alias("label"),
        F.col("prediction").cast("int").alias("prediction"),
        vector_to_array(F.col("probability"))[1].alias("risk_probability"),
    )
