"""Feature tables for the delivery-lateness and review-score models.

All features are per-order aggregates built with group-bys on ``order_id`` (partial aggregation,
one shuffle each). Seller history is the seller's record as of each purchase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.exprs import calendar_day_diff, share
from emporium.operators.rollups import distinct_orders, payments_by_order
from emporium.operators.timelines import seller_record_at_purchase


def holdout_flag(key: str, test_share_pct: int = 20) -> F.Column:
    """True for the held-out rows: a stable hash of the key, independent of partitioning."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(100)) < F.lit(test_share_pct)


def _line_features(stg_items: DataFrame, stg_products: DataFrame) -> DataFrame:
    weights = stg_products.select("product_id", "weight_g")
    return (
        stg_items.select("order_id", "seller_id", "product_id", "price", "freight_value")
        .join(weights, "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("seller_id").alias("sellers"),
            F.sum("price").cast("double").alias("item_total"),
            F.sum("freight_value").cast("double").alias("freight_total"),
            F.coalesce(F.sum("weight_g"), F.lit(0)).cast("double").alias("weight_total"),
        )
    )


def _seller_states(
    stg_items: DataFrame, stg_sellers: DataFrame, stg_customers: DataFrame, orders: DataFrame
) -> DataFrame:
    """Per order: whether any of its sellers is in the customer's state."""
    seller_state = stg_sellers.select("seller_id", F.col("state").alias("seller_state"))
    customer_state = stg_customers.select("customer_id", F.col("state").alias("customer_state"))
    return (
        stg_items.select("order_id", "seller_id")
        .join(seller_state, "seller_id", "left")
        .join(orders.select("order_id", "customer_id"), "order_id", "inner")
        .join(customer_state, "customer_id", "left")
        .groupBy("order_id")
        .agg(
            F.max((F.col("seller_state") == F.col("customer_state")).cast("int")).alias(
                "same_state"
            ),
            F.first("customer_state", ignorenulls=True).alias("customer_state"),
        )
    )


def late_delivery_features(
    stg_orders: DataFrame,
    stg_items: DataFrame,
    stg_payments: DataFrame,
    stg_customers: DataFrame,
    stg_sellers: DataFrame,
    stg_products: DataFrame,
) -> DataFrame:
    """Features known at purchase time, with the label ``late`` for delivered orders.

    Only orders with status 'delivered' and a delivery time are labelled; lateness is a strict
    comparison with the promised date, as in the order fact.
    """
    orders = distinct_orders(stg_orders)
    purchased = F.col("purchased_at")
    base = orders.where(
        (F.col("order_status") == "delivered") & F.col("delivered_to_customer_at").isNotNull()
    ).select(
        "order_id",
        "customer_id",
        calendar_day_diff("estimated_delivery_at", "purchased_at")
        .cast("double")
        .alias("promised_days"),
        F.month(purchased).cast("double").alias("purchase_month"),
        F.dayofweek(purchased).cast("double").alias("purchase_dow"),
        F.hour(purchased).cast("double").alias("purchase_hour"),
        (F.col("delivered_to_customer_at") > F.col("estimated_delivery_at"))
        .cast("double")
        .alias("late"),
    )
    pay = payments_by_order(stg_payments).select(
        "order_id",
        F.col("total_installments").cast("double").alias("installments"),
        F.col("payment_type"),
    )
    return (
        base.join(_line_features(stg_items, stg_products), "order_id", "left")
        .join(pay, "order_id", "left")
        .join(_seller_states(stg_items, stg_sellers, stg_customers, orders), "order_id", "left")
        .drop("customer_id")
        .fillna(
            0.0,
            subset=["lines", "sellers", "item_total", "freight_total", "weight_total", "installments"],
        )
        .fillna(0, subset=["same_state"])
        .fillna("none", subset=["payment_type", "customer_state"])
        .withColumn("same_state", F.col("same_state").cast("double"))
        .withColumn(
            "freight_ratio",
            F.coalesce(share(F.col("freight_total"), F.col("item_total")), F.lit(0.0)),
        )
    )


def review_score_features(stg_items: DataFrame, fct: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """Delivery, freight and seller-history features of every scored order, label ``score``.

    A seller's history is what was known when the order was placed, so later reviews can't change it.
    """
    scored = fct.where(F.col("review_score").isNotNull()).select(
        "order_id",
        F.col("review_score").alias("score"),
        F.coalesce(F.col("delivery_days").cast("double"), F.lit(-1.0)).alias("delivery_days"),
        F.col("delivery_days").isNotNull().cast("double").alias("was_delivered"),
        F.col("is_late_delivery").cast("double").alias("late"),
        F.coalesce(
            calendar_day_diff("delivered_to_customer_at", "estimated_delivery_at").cast("double"),
            F.lit(0.0),
        ).alias("days_past_estimate"),
        F.coalesce(F.col("total_freight").cast("double"), F.lit(0.0)).alias("freight_total"),
    )
    per_order_history = (
        seller_record_at_purchase(stg_items, fct, stg_reviews)
        .groupBy("order_id")
        .agg(
            F.max("earlier_orders").cast("double").alias("seller_prior_orders"),
            F.avg("late_share").alias("seller_prior_late_rate"),
            F.avg("avg_review_score").alias("seller_prior_score"),
        )
    )
    return (
        scored.join(per_order_history, "order_id", "left")
        .withColumn("seller_has_history", F.col("seller_prior_score").isNotNull().cast("double"))
        .fillna(0.0, subset=["seller_prior_orders", "seller_prior_late_rate", "seller_prior_score"])
    )
