"""Learned models: will an order arrive late (known at purchase time), and what review score
will it get (from delivery, freight and seller history).

Both train Spark ML pipelines on a stable 80/20 split by a hash of ``order_id`` and report
held-out quality next to a baseline that ignores the features, as rows of
``model, metric, value, saved_at``; the fitted pipeline is saved under the shared folder at
``saved_at`` (load it with ``PipelineModel.load``) for scoring new orders. Training is
distributed: the optimisers aggregate gradients over the partitions, and only model
coefficients and the handful of metrics reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.features import (
    holdout_flag,
    late_delivery_features,
    review_score_features,
)
from emporium.plans.models import WarehouseModels
from emporium.session import ensure_checkpoint_dir, run_path

LATE_NUMERIC = [
    "promised_days",
    "purchase_month",
    "purchase_dow",
    "purchase_hour",
    "lines",
    "sellers",
    "item_total",
    "freight_total",
    "weight_total",
    "installments",
    "same_state",
    "freight_ratio",
]
LATE_CATEGORICAL = ["payment_type", "customer_state"]

REVIEW_NUMERIC = [
    "delivery_days",
    "was_delivered",
    "late",
    "days_past_estimate",
    "freight_total",
    "seller_prior_orders",
    "seller_prior_late_rate",
    "seller_prior_score",
    "seller_has_history",
]


def _metrics(
    spark: SparkSession, model: str, values: dict[str, float], saved_at: str
) -> DataFrame:
    rows = [(model, k, float(v), saved_at) for k, v in values.items()]
    return spark.createDataFrame(
        rows, "model string, metric string, value double, saved_at string"
    )


def _save(fitted, spark: SparkSession, name: str) -> str:
    """Store the fitted pipeline in a fresh folder under the shared folder for later scoring."""
    path = run_path(spark, name)
    fitted.write().save(path)
    return path


def late_delivery_pipeline() -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
        for c in LATE_CATEGORICAL
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in LATE_CATEGORICAL],
        outputCols=[f"{c}_vec" for c in LATE_CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=LATE_NUMERIC + [f"{c}_vec" for c in LATE_CATEGORICAL], outputCol="raw_features"
    )
    scaler = StandardScaler(inputCol="raw_features", outputCol="features")
    classifier = LogisticRegression(
        labelCol="late", featuresCol="features", maxIter=100, regParam=0.001
    )
    return Pipeline(stages=[*indexers, encoder, assembler, scaler, classifier])


def train_late_delivery_model(features: DataFrame):
    """Fit on the training share; return (fitted pipeline, held-out predictions, metrics)."""
    split = features.withColumn("held_out", holdout_flag("order_id"))
    train = split.where(~F.col("held_out"))
    test = split.where(F.col("held_out"))
    fitted = late_delivery_pipeline().fit(train)
    scored = fitted.transform(test)
    evaluator = BinaryClassificationEvaluator(labelCol="late", metricName="areaUnderROC")
    counts = test.agg(F.count(F.lit(1)).alias("n"), F.avg("late").alias("rate")).first()
    metrics = {
        "train_rows": train.count(),
        "test_rows": counts.n,
        "test_late_rate": counts.rate or 0.0,
        "test_auc": evaluator.evaluate(scored),
        "baseline_auc": 0.5,
    }
    return fitted, scored, metrics


def review_score_pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=REVIEW_NUMERIC, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features")
    regressor = LinearRegression(labelCol="score", featuresCol="features", regParam=0.001)
    return Pipeline(stages=[assembler, scaler, regressor])


def train_review_score_model(features: DataFrame):
    """Fit on the training share; return (fitted pipeline, held-out predictions, metrics)."""
    split = features.withColumn("held_out", holdout_flag("order_id"))
    train = split.where(~F.col("held_out"))
    test = split.where(F.col("held_out"))
    fitted = review_score_pipeline().fit(train)
    scored = fitted.transform(test)
    train_mean = train.agg(F.avg("score")).first()[0] or 0.0
    rmse = RegressionEvaluator(labelCol="score", metricName="rmse")
    baseline = test.select(
        F.sqrt(F.avg((F.col("score") - F.lit(train_mean)) ** 2)).alias("rmse")
    ).first().rmse
    metrics = {
        "train_rows": train.count(),
        "test_rows": test.count(),
        "test_rmse": rmse.evaluate(scored),
        "baseline_rmse": baseline or 0.0,
        "test_r2": RegressionEvaluator(labelCol="score", metricName="r2").evaluate(scored),
    }
    return fitted, scored, metrics


def late_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the purchase-time lateness model and report held-out AUC against chance.

    The feature table is checkpointed to the shared folder: the optimiser passes over it many
    times, and a lost executor then recomputes from the checkpoint, not from the raw tables.
    """
    ensure_checkpoint_dir(spark)
    m = WarehouseModels(spark, data_dir)
    features = late_delivery_features(
        m.orders, m.items, m.payments, m.customers, m.sellers, m.products
    ).checkpoint()
    fitted, _, metrics = train_late_delivery_model(features)
    return _metrics(spark, "late_delivery", metrics, _save(fitted, spark, "late_delivery_model"))


def review_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the review-score model and report held-out RMSE against predicting the mean."""
    ensure_checkpoint_dir(spark)
    m = WarehouseModels(spark, data_dir)
    features = review_score_features(m.items, m.fct_orders, m.reviews).checkpoint()
    fitted, _, metrics = train_review_score_model(features)
    return _metrics(spark, "review_score", metrics, _save(fitted, spark, "review_score_model"))
