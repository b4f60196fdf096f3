"""Per-order rollups and the intermediate order models, plus the product and seller metrics.

Every rollup aggregates on the key it is later joined on (``order_id``, ``product_id`` or
``seller_id``). Spark runs each as a partial aggregate before the shuffle, so a hot key is
collapsed on the map side, and the rollup's output partitioning is reused by the join that
follows it instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.exprs import integral_mean, score_mean, share

ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "purchased_at",
    "approved_at",
    "delivered_to_carrier_at",
    "delivered_to_customer_at",
    "estimated_delivery_at",
]


def distinct_orders(stg_orders: DataFrame) -> DataFrame:
    """One row per ``order_id``: repeated order rows are identical copies, so any one is kept.

    Grouping on the key (rather than on every column) leaves the result hash-partitioned by
    ``order_id``, which the joins to the per-order rollups then reuse.
    """
    others = [c for c in stg_orders.columns if c != "order_id"]
    return stg_orders.groupBy("order_id").agg(*[F.first(c).alias(c) for c in others]).select(*stg_orders.columns)


def distinct_payments(stg_payments: DataFrame) -> DataFrame:
    """Payments with identical repeated rows merged.

    Equal rows have equal order ids, so one shuffle on the order id serves both this step and the
    per-order rollup after it.
    """
    return stg_payments.repartition("order_id").dropDuplicates()


def distinct_reviews(stg_reviews: DataFrame) -> DataFrame:
    """Reviews with identical repeated rows merged, keeping the columns the rollups need.

    Comment text takes part in the comparison through its SHA-256 digest, so long messages
    are hashed once on the map side instead of being shuffled.
    """
    return (
        stg_reviews.select(
            "review_id",
            "order_id",
            "review_score",
            "review_created_at",
            "review_answered_at",
            F.sha2("review_comment_title", 256).alias("title_digest"),
            F.sha2("review_comment_message", 256).alias("message_digest"),
        )
        .repartition("order_id")
        .dropDuplicates()
        .drop("title_digest", "message_digest")
    )


def payments_by_order(stg_payments: DataFrame) -> DataFrame:
    """Per order: total paid, total installments and the payment type on most payment rows.

    Identical repeated payment rows count once. Ties between types go to the smallest type.
    """
    return (
        distinct_payments(stg_payments)
        .groupBy("order_id")
        .agg(
            F.sum("payment_value").alias("total_amount"),
            F.sum("installments").cast("bigint").alias("total_installments"),
            F.mode("payment_type", deterministic=True).alias("payment_type"),
        )
    )


def freight_by_order(stg_items: DataFrame) -> DataFrame:
    """Per order: freight summed over all its lines."""
    return stg_items.groupBy("order_id").agg(F.sum("freight_value").alias("total_freight"))


def reviews_by_order(stg_reviews: DataFrame) -> DataFrame:
    """Per order: mean score (possibly fractional), earliest review time, and a review flag."""
    return (
        distinct_reviews(stg_reviews)
        .groupBy("order_id")
        .agg(
            F.avg("review_score").alias("review_score"),
            F.min("review_created_at").alias("review_created_at"),
        )
        .withColumn("has_review", F.lit(True))
    )


def orders_with_payments(
    stg_orders: DataFrame, stg_payments: DataFrame, stg_items: DataFrame
) -> DataFrame:
    """Every order with payment totals, majority payment type and freight total attached."""
    pay = payments_by_order(stg_payments)
    freight = freight_by_order(stg_items)
    return (
        distinct_orders(stg_orders)
        .join(pay, "order_id", "left")
        .join(freight, "order_id", "left")
        .select(
            *ORDER_COLUMNS, "total_amount", "payment_type", "total_installments", "total_freight"
        )
    )


def orders_with_reviews(stg_orders: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """Every order with mean review score, review flag (never null) and first review time."""
    rev = reviews_by_order(stg_reviews)
    return (
        distinct_orders(stg_orders)
        .join(rev, "order_id", "left")
        .select(
            *ORDER_COLUMNS,
            "review_score",
            F.coalesce("has_review", F.lit(False)).alias("has_review"),
            "review_created_at",
        )
    )


def product_metrics(stg_items: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Per product on any line: distinct orders, and review score averaged over its lines.

    Every status counts. A product bought twice in one order weighs that order twice in the
    average; lines whose order is unknown or unscored are skipped by the average only.
    """
    scores = fct_orders.select("order_id", "review_score")
    return (
        stg_items.select("order_id", "product_id")
        .join(scores, "order_id", "left")
        .groupBy("product_id")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            score_mean("review_score").alias("avg_review_score"),
        )
    )


def seller_metrics(stg_items: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Per seller with delivered lines: distinct orders, revenue and line-weighted averages.

    ``total_revenue`` adds the whole order amount once per line of the seller, so an order with
    two lines of one seller counts twice; it does not reconcile with daily revenue by design.
    Averages are taken over lines, not orders.
    """
    delivered = fct_orders.where(F.col("is_delivered")).select(
        "order_id", "total_amount", "delivery_days", "review_score", "is_late_delivery"
    )
    return (
        stg_items.select("order_id", "seller_id")
        .join(delivered, "order_id", "inner")
        .groupBy("seller_id")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("total_amount").cast("decimal(38,2)").alias("total_revenue"),
            integral_mean("delivery_days").alias("avg_delivery_days"),
            score_mean("review_score").alias("avg_review_score"),
            share(F.count_if(~F.col("is_late_delivery")), F.count(F.lit(1))).alias(
                "on_time_delivery_rate"
            ),
        )
    )


__all__ = [
    "distinct_orders",
    "distinct_payments",
    "distinct_reviews",
    "freight_by_order",
    "orders_with_payments",
    "orders_with_reviews",
    "payments_by_order",
    "product_metrics",
    "reviews_by_order",
    "seller_metrics",
]
