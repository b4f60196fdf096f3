"""Business metrics over the marts: revenue by period, order value, delivery, reviews, customers.

Metrics over ``fct_daily_revenue`` inherit its delivered-only scope; metrics over ``fct_orders``
cover every status. Segment metrics that attach an order to several segments (sellers,
categories) first reduce to distinct ``(order, segment)`` pairs so that an order counts once per
segment, however many lines it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.exprs import integral_mean, money_mean, month_start, share, week_start


def revenue_by_period(daily: DataFrame, grain: str) -> DataFrame:
    """Delivered revenue per purchase ``day``, ``week`` (starting Monday) or ``month``."""
    if grain == "day":
        return daily.select(F.col("order_date").alias("period_start"), "total_revenue")
    start = {"week": week_start, "month": month_start}[grain]("order_date")
    return daily.groupBy(start.alias("period_start")).agg(
        F.sum("total_revenue").cast("decimal(38,2)").alias("total_revenue")
    )


def avg_order_value(fct: DataFrame, by: tuple = ()) -> DataFrame:
    """Mean paid order amount over every status, overall or per the ``by`` columns; unpaid
    orders are skipped, not treated as zero."""
    return fct.groupBy(*by).agg(
        F.count("total_amount").alias("paid_orders"),
        money_mean("total_amount").alias("avg_order_value"),
    )


def avg_order_value_by_month(fct: DataFrame) -> DataFrame:
    """Orders, paid orders and mean paid amount per purchase month, every status."""
    return fct.groupBy(month_start("purchased_at").alias("month_start")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("total_amount").alias("paid_orders"),
        money_mean("total_amount").alias("avg_order_value"),
    )


def seller_on_time_rate(dim_sellers: DataFrame) -> DataFrame:
    """Line-weighted on-time rate of each seller with delivered orders."""
    return dim_sellers.where(F.col("total_orders") > 0).select(
        "seller_id", "total_orders", "on_time_delivery_rate"
    )


def delivery_time_by_seller(dim_sellers: DataFrame) -> DataFrame:
    """Mean delivery days over each seller's delivered lines (null without any)."""
    return dim_sellers.select("seller_id", "avg_delivery_days")


def _with_customer_state(fct: DataFrame, stg_customers: DataFrame) -> DataFrame:
    states = stg_customers.select("customer_id", "state")
    return fct.join(states, "customer_id", "left")


def avg_delivery_time(
    fct: DataFrame, by: list[str], segments: DataFrame | None = None
) -> DataFrame:
    """Orders with a delivery time and their mean delivery days per segment.

    Without ``segments`` the ``by`` columns are taken from ``fct``. With ``segments`` (rows of
    ``order_id`` and the ``by`` columns, possibly several per order) each order counts once per
    segment: the pairs are made distinct before they meet the fact.
    """
    if segments is None:
        rows = fct.select(*by, "delivery_days")
    else:
        pairs = segments.select("order_id", *by).distinct()
        rows = pairs.join(fct.select("order_id", "delivery_days"), "order_id", "inner")
    return rows.groupBy(*by).agg(
        F.count("delivery_days").alias("orders"),
        integral_mean("delivery_days").alias("avg_delivery_days"),
    )


def delivery_time_by_state(fct: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Mean delivery days per customer state (null state for orders without a record).

    Each order has one state, so the state is joined onto the fact and no pairing is needed.
    """
    with_state = _with_customer_state(fct.select("customer_id", "delivery_days"), stg_customers)
    return avg_delivery_time(with_state, ["state"])


def order_categories(stg_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Distinct (order_id, category_name_en) pairs over the lines; unknown products give null."""
    categories = dim_products.select("product_id", "category_name_en")
    return (
        stg_items.select("order_id", "product_id")
        .join(categories, "product_id", "left")
        .select("order_id", "category_name_en")
        .distinct()
    )


def order_sellers(stg_items: DataFrame) -> DataFrame:
    """Distinct (order_id, seller_id) pairs over the lines."""
    return stg_items.select("order_id", "seller_id").distinct()


def delivery_time_by_category(
    fct: DataFrame, stg_items: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Mean delivery days per English category, each order once per category."""
    return avg_delivery_time(fct, ["category_name_en"], order_categories(stg_items, dim_products))


def customer_lifetime_value(dim_customers: DataFrame) -> DataFrame:
    """Spend, lifetime and spend per lifetime day (null for a zero-day or empty lifetime)."""
    return dim_customers.select(
        "customer_unique_id",
        "total_spend",
        "customer_lifetime_days",
        F.try_divide(
            F.col("total_spend").cast("double"),
            F.when(F.col("customer_lifetime_days") != 0, F.col("customer_lifetime_days")).cast(
                "double"
            ),
        ).alias("spend_per_day"),
    )


def top_categories_by_revenue(
    stg_items: DataFrame, dim_products: DataFrame, fct: DataFrame, n: int = 10
) -> DataFrame:
    """The ``n`` English categories with most order revenue attributed through their lines.

    Each line adds its whole order's amount (as seller revenue does) and its own price.
    Ties rank by category name; the null category ranks last among equals.
    """
    per_category = (
        stg_items.select("order_id", "product_id", "price")
        .join(dim_products.select("product_id", "category_name_en"), "product_id", "inner")
        .join(fct.select("order_id", "total_amount"), "order_id", "inner")
        .groupBy("category_name_en")
        .agg(
            F.sum("total_amount").cast("decimal(38,2)").alias("revenue"),
            F.sum("price").alias("item_revenue"),
        )
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("category_name_en").asc_nulls_last()]
    top = per_category.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("revenue_rank"),
        "category_name_en",
        "revenue",
        "item_revenue",
    )


def review_distribution(
    fct: DataFrame, by: list[str], segments: DataFrame | None = None
) -> DataFrame:
    """Orders per segment and order review score; unscored orders are left out.

    Scores are order means, so fractional scores form their own groups. With ``segments``
    (rows of ``order_id`` and the ``by`` columns, possibly several per order) each order counts
    once per segment.
    """
    scored = fct.where(F.col("review_score").isNotNull())
    if segments is None:
        rows = scored.select(*by, "review_score")
    else:
        pairs = segments.select("order_id", *by).distinct()
        rows = pairs.join(scored.select("order_id", "review_score"), "order_id", "inner")
    return rows.groupBy(*by, "review_score").agg(F.count(F.lit(1)).alias("orders"))


def review_distribution_by_status(fct: DataFrame) -> DataFrame:
    """Orders per (status, order review score); unscored orders are left out."""
    return review_distribution(fct, ["order_status"])


def review_distribution_by_seller(fct: DataFrame, stg_items: DataFrame) -> DataFrame:
    """Orders per (seller, order review score), each order once per seller."""
    return review_distribution(fct, ["seller_id"], order_sellers(stg_items))


def review_distribution_by_category(
    fct: DataFrame, stg_items: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Orders per (English category, order review score), each order once per category."""
    return review_distribution(fct, ["category_name_en"], order_categories(stg_items, dim_products))


def late_delivery_rate_by_month(fct: DataFrame) -> DataFrame:
    """Late orders over all orders (not only delivered ones) per purchase month."""
    return (
        fct.groupBy(month_start("purchased_at").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("is_late_delivery")).alias("late_orders"),
        )
        .withColumn("late_rate", share(F.col("late_orders"), F.col("orders")))
    )


def repeat_customer_rate(dim_customers: DataFrame) -> DataFrame:
    """People with more than one order over all people, people without orders included."""
    return dim_customers.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("total_orders") > 1).alias("repeat_customers"),
    ).withColumn("repeat_rate", share(F.col("repeat_customers"), F.col("customers")))


def freight_share(df: DataFrame, revenue_col: str) -> DataFrame:
    """Summed freight over summed ``revenue_col``; the sums skip nulls independently."""
    return df.agg(
        F.sum("total_freight").cast("decimal(38,2)").alias("total_freight"),
        F.sum(revenue_col).cast("decimal(38,2)").alias(revenue_col),
    ).withColumn("freight_share", share(F.col("total_freight"), F.col(revenue_col)))
