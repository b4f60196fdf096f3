"""The marts: facts of orders and order lines, daily revenue, and the customer, product, seller and city dimensions.

``fct_orders`` is built from the deduplicated orders joined once to each per-order rollup.
Joining the payment-enriched orders to the review-enriched orders would scan and shuffle the
orders twice; both are one row per ``order_id`` over the same orders, so joining the review
rollup directly gives the same rows with one scan and no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.exprs import calendar_day_diff, money_mean, score_mean
from emporium.functions.text import folded
from emporium.operators.rollups import (
    distinct_orders,
    freight_by_order,
    payments_by_order,
    product_metrics,
    reviews_by_order,
    seller_metrics,
)

FCT_ORDERS_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "purchased_at",
    "approved_at",
    "delivered_to_customer_at",
    "estimated_delivery_at",
    "total_amount",
    "total_freight",
    "payment_type",
    "installments",
    "review_score",
    "has_review",
    "delivery_days",
    "is_late_delivery",
    "is_delivered",
]


def fct_orders_from_rollups(
    orders: DataFrame, pay: DataFrame, freight: DataFrame, rev: DataFrame
) -> DataFrame:
    """The order fact over already-built per-order rollups; ``orders`` has no repeated order."""
    delivered_at = F.col("delivered_to_customer_at")
    estimated_at = F.col("estimated_delivery_at")
    return (
        orders.join(pay, "order_id", "left")
        .join(freight, "order_id", "left")
        .join(rev.select("order_id", "review_score", "has_review"), "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            "order_status",
            "purchased_at",
            "approved_at",
            "delivered_to_customer_at",
            "estimated_delivery_at",
            "total_amount",
            "total_freight",
            "payment_type",
            F.col("total_installments").alias("installments"),
            "review_score",
            F.coalesce("has_review", F.lit(False)).alias("has_review"),
            calendar_day_diff(delivered_at, "purchased_at").alias("delivery_days"),
            F.coalesce(delivered_at > estimated_at, F.lit(False)).alias("is_late_delivery"),
            (F.col("order_status") == F.lit("delivered")).alias("is_delivered"),
        )
    )


def fct_orders(
    stg_orders: DataFrame,
    stg_payments: DataFrame,
    stg_items: DataFrame,
    stg_reviews: DataFrame,
) -> DataFrame:
    """One row per order with payment, freight, review and delivery measures.

    ``delivery_days`` and ``is_late_delivery`` ignore the status; lateness is a strict
    comparison and is false when either time is missing.
    """
    return fct_orders_from_rollups(
        distinct_orders(stg_orders),
        payments_by_order(stg_payments),
        freight_by_order(stg_items),
        reviews_by_order(stg_reviews),
    )


def fct_daily_revenue(fct: DataFrame) -> DataFrame:
    """Delivered orders per purchase date; unpaid orders are counted but not averaged."""
    return (
        fct.where(F.col("is_delivered"))
        .groupBy(F.to_date("purchased_at").alias("order_date"))
        .agg(
            F.sum("total_amount").cast("decimal(38,2)").alias("total_revenue"),
            F.count("order_id").alias("total_orders"),
            money_mean("total_amount").alias("avg_order_value"),
            F.sum("total_freight").cast("decimal(38,2)").alias("total_freight"),
        )
    )


def dim_customers(stg_customers: DataFrame, fct: DataFrame) -> DataFrame:
    """One row per person, including people without orders.

    City and state are independent maxima over the person's records, so the pair may never have
    occurred together.
    """
    orders = fct.select("customer_id", "order_id", "total_amount", "purchased_at", "review_score")
    per_person = (
        stg_customers.select("customer_id", "customer_unique_id", "city", "state")
        .join(orders, "customer_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.max("city").alias("city"),
            F.max("state").alias("state"),
            F.count("order_id").alias("total_orders"),
            F.sum("total_amount").cast("decimal(38,2)").alias("total_spend"),
            F.min("purchased_at").alias("first_order_at"),
            F.max("purchased_at").alias("last_order_at"),
            score_mean("review_score").alias("avg_review_score"),
        )
    )
    return per_person.withColumn(
        "customer_lifetime_days", calendar_day_diff("last_order_at", "first_order_at")
    )


def dim_products(
    stg_products: DataFrame, translation: DataFrame, stg_items: DataFrame, fct: DataFrame
) -> DataFrame:
    """Every product with attributes, English category (exact match, no fallback) and metrics."""
    lookup = translation.select(
        F.col("product_category_name").alias("category_name_pt"),
        F.col("product_category_name_english").alias("category_name_en"),
    )
    metrics = product_metrics(stg_items, fct)
    return (
        stg_products.join(lookup, "category_name_pt", "left")
        .join(metrics, "product_id", "left")
        .select(
            "product_id",
            "category_name_pt",
            "category_name_en",
            "name_length",
            "description_length",
            "photos_qty",
            "weight_g",
            "length_cm",
            "height_cm",
            "width_cm",
            F.coalesce("total_orders", F.lit(0).cast("bigint")).alias("total_orders"),
            "avg_review_score",
        )
    )


def dim_sellers(stg_sellers: DataFrame, stg_items: DataFrame, fct: DataFrame) -> DataFrame:
    """Every seller with delivered-order metrics; revenue and orders default to 0."""
    metrics = seller_metrics(stg_items, fct)
    return stg_sellers.join(metrics, "seller_id", "left").select(
        "seller_id",
        "city",
        "state",
        F.coalesce("total_revenue", F.lit(0).cast("decimal(38,2)")).alias("total_revenue"),
        F.coalesce("total_orders", F.lit(0).cast("bigint")).alias("total_orders"),
        "avg_delivery_days",
        "on_time_delivery_rate",
        "avg_review_score",
    )


def _cents(amount: Column) -> Column:
    return (amount * 100).cast("decimal(19,0)")


def fct_order_items(stg_items: DataFrame, orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """One row per order line, with its part of what was paid for the order.

    ``orders`` has each order once with its ``total_amount``. That is shared out in proportion to price and
    freight, or equally if both are 0 on every line. Parts are whole cents, rounded down; the cents left over
    go to the first lines, so that an order's parts add up to its total exactly. Lines without a known or paid
    order have no part.
    """
    paid = orders.select("order_id", "customer_id", "order_status", "purchased_at", _cents(F.col("total_amount")).alias("total"))
    people = stg_customers.select("customer_id", "customer_unique_id")
    of_order = Window.partitionBy("order_id")
    value = _cents(F.col("price") + F.col("freight_value"))
    weight = F.when(F.sum(value).over(of_order) == 0, F.lit(1)).otherwise(value).cast("decimal(19,0)")
    shares = (
        stg_items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
        .join(paid, "order_id", "left")
        .withColumn("weight", weight)
        .withColumn("weights", F.sum("weight").over(of_order))
        .withColumn("part", F.expr("(total * weight) div weights"))
        .withColumn("left_over", F.col("total") - F.sum("part").over(of_order))
        .withColumn("line", F.row_number().over(of_order.orderBy("order_item_id")))
    )
    cents = F.col("part") + (F.col("line") <= F.col("left_over")).cast("bigint")
    return shares.join(people, "customer_id", "left").select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "customer_unique_id",
        "order_status",
        "purchased_at",
        "price",
        "freight_value",
        (cents.cast("decimal(26,0)") / 100).cast("decimal(28,2)").alias("paid_amount"),
    )


def dim_cities(stg_customers: DataFrame, stg_sellers: DataFrame, fct: DataFrame) -> DataFrame:
    """One row per city that a customer or seller lives in, with its people, sellers and delivered revenue.

    Spellings that differ in case, accents or outer white space are one city, shown as most records spell it
    (ties: the first by character code). Records without a city or state are left out. Someone who moved
    counts in each of their cities, an order only in the city of its own customer record.
    """
    city = ["state_key", "city_key"]

    def keyed(records: DataFrame) -> DataFrame:
        keys = records.withColumns({"state_key": folded("state"), "city_key": folded("city")})
        return keys.where((F.col("state_key") != "") & (F.col("city_key") != ""))

    places = stg_customers.select("city", "state", F.lit(0).alias("seller")).union(
        stg_sellers.select("city", "state", F.lit(1).alias("seller"))
    )
    # Spellings are counted first, so that few of them are folded.
    spelled = keyed(places.groupBy("city", "state").agg(F.count("*").alias("records"), F.sum("seller").alias("sellers")))
    spelled = spelled.groupBy(*city, "city").agg(F.sum("records").alias("records"), F.sum("sellers").alias("sellers"))
    names = spelled.groupBy(*city).agg(
        F.min_by("city", F.struct(-F.col("records"), F.col("city"))).alias("city"),
        F.count("*").alias("spellings"),
        F.sum("sellers").alias("sellers"),
    )
    delivered = fct.where("is_delivered").select("customer_id", "order_id", "total_amount")
    people = (
        keyed(stg_customers.select("customer_id", "customer_unique_id", "city", "state"))
        .join(delivered, "customer_id", "left")
        .groupBy(*city, "customer_unique_id")
        .agg(F.count("order_id").alias("orders"), F.sum("total_amount").alias("revenue"))
        .groupBy(*city)
        .agg(F.count("*").alias("customers"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    return names.join(people, city, "left").select(
        *city,
        "city",
        "spellings",
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        "sellers",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("delivered_orders"),
        F.col("revenue").cast("decimal(38,2)").alias("delivered_revenue"),
    )
