"""Jobs for the business metrics, with reference SQL over the marts and staged models beside each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.operators import metrics
from emporium.plans.models import StoredModels, WarehouseModels
from emporium.plans.warehouse import build_warehouse

# Where a metric takes its marts from: computed from the exports, or stored by a full build.
Models = type[WarehouseModels]


REVENUE_BY_DAY_SQL = (
    "SELECT order_date AS period_start, total_revenue FROM fct_daily_revenue"
)
REVENUE_BY_WEEK_SQL = (
    "SELECT CAST(date_trunc('week', order_date) AS DATE) AS period_start,"
    " sum(total_revenue) AS total_revenue FROM fct_daily_revenue GROUP BY 1"
)
REVENUE_BY_MONTH_SQL = (
    "SELECT CAST(date_trunc('month', order_date) AS DATE) AS period_start,"
    " sum(total_revenue) AS total_revenue FROM fct_daily_revenue GROUP BY 1"
)
AVG_ORDER_VALUE_SQL = (
    "SELECT count(total_amount) AS paid_orders,"
    " CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0) AS avg_order_value"
    " FROM fct_orders"
)
AVG_ORDER_VALUE_BY_MONTH_SQL = (
    "SELECT CAST(date_trunc('month', purchased_at) AS DATE) AS month_start, count(*) AS orders,"
    " count(total_amount) AS paid_orders,"
    " CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0) AS avg_order_value"
    " FROM fct_orders GROUP BY 1"
)
SELLER_ON_TIME_RATE_SQL = (
    "SELECT seller_id, total_orders, on_time_delivery_rate FROM dim_sellers WHERE total_orders > 0"
)
DELIVERY_TIME_BY_SELLER_SQL = ("SELECT seller_id, avg_delivery_days FROM dim_sellers")
DELIVERY_TIME_BY_STATE_SQL = (
    "SELECT c.state, count(o.delivery_days) AS orders,"
    " CAST(sum(o.delivery_days) AS DOUBLE) / nullif(count(o.delivery_days), 0) AS avg_delivery_days"
    " FROM fct_orders o LEFT JOIN stg_customers c ON o.customer_id = c.customer_id GROUP BY c.state"
)
_ORDER_CATEGORY_PAIRS = (
    "(SELECT DISTINCT oi.order_id, p.category_name_en FROM stg_order_items oi"
    " LEFT JOIN dim_products p ON oi.product_id = p.product_id)"
)
DELIVERY_TIME_BY_CATEGORY_SQL = (
    "SELECT pc.category_name_en, count(o.delivery_days) AS orders,"
    " CAST(sum(o.delivery_days) AS DOUBLE) / nullif(count(o.delivery_days), 0) AS avg_delivery_days"
    f" FROM {_ORDER_CATEGORY_PAIRS} pc JOIN fct_orders o ON pc.order_id = o.order_id"
    " GROUP BY pc.category_name_en"
)
CUSTOMER_LIFETIME_VALUE_SQL = (
    "SELECT customer_unique_id, total_spend, customer_lifetime_days,"
    " CAST(total_spend AS DOUBLE) / nullif(customer_lifetime_days, 0) AS spend_per_day"
    " FROM dim_customers"
)
TOP_CATEGORIES_BY_REVENUE_SQL = (
    """SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST,
                                      category_name_en ASC NULLS LAST) AS INTEGER) AS revenue_rank,
              category_name_en, revenue, item_revenue
       FROM (SELECT p.category_name_en, sum(o.total_amount) AS revenue, sum(oi.price) AS item_revenue
             FROM stg_order_items oi
             JOIN dim_products p ON oi.product_id = p.product_id
             JOIN fct_orders o ON oi.order_id = o.order_id
             GROUP BY p.category_name_en)
       ORDER BY revenue_rank LIMIT 10"""
)
REVIEW_DISTRIBUTION_BY_STATUS_SQL = (
    "SELECT order_status, review_score, count(*) AS orders FROM fct_orders"
    " WHERE review_score IS NOT NULL GROUP BY order_status, review_score"
)
REVIEW_DISTRIBUTION_BY_SELLER_SQL = (
    "SELECT oi.seller_id, o.review_score, count(DISTINCT o.order_id) AS orders"
    " FROM stg_order_items oi JOIN fct_orders o ON oi.order_id = o.order_id"
    " WHERE o.review_score IS NOT NULL GROUP BY oi.seller_id, o.review_score"
)
REVIEW_DISTRIBUTION_BY_CATEGORY_SQL = (
    "SELECT pc.category_name_en, o.review_score, count(*) AS orders"
    f" FROM {_ORDER_CATEGORY_PAIRS} pc JOIN fct_orders o ON pc.order_id = o.order_id"
    " WHERE o.review_score IS NOT NULL GROUP BY pc.category_name_en, o.review_score"
)
LATE_DELIVERY_RATE_BY_MONTH_SQL = (
    "SELECT CAST(date_trunc('month', purchased_at) AS DATE) AS month_start, count(*) AS orders,"
    " count(*) FILTER (WHERE is_late_delivery) AS late_orders,"
    " CAST(count(*) FILTER (WHERE is_late_delivery) AS DOUBLE) / count(*) AS late_rate"
    " FROM fct_orders GROUP BY 1"
)
REPEAT_CUSTOMER_RATE_SQL = (
    "SELECT count(*) AS customers, count(*) FILTER (WHERE total_orders > 1) AS repeat_customers,"
    " CAST(count(*) FILTER (WHERE total_orders > 1) AS DOUBLE) / nullif(count(*), 0) AS repeat_rate"
    " FROM dim_customers"
)
FREIGHT_SHARE_SQL = (
    "SELECT sum(total_freight) AS total_freight, sum(total_amount) AS total_amount,"
    " CAST(sum(total_freight) AS DOUBLE) / nullif(CAST(sum(total_amount) AS DOUBLE), 0)"
    " AS freight_share FROM fct_orders"
)
FREIGHT_SHARE_DELIVERED_SQL = (
    "SELECT sum(total_freight) AS total_freight, sum(total_revenue) AS total_revenue,"
    " CAST(sum(total_freight) AS DOUBLE) / nullif(CAST(sum(total_revenue) AS DOUBLE), 0)"
    " AS freight_share FROM fct_daily_revenue"
)


def revenue_by_day(spark: SparkSession, data_dir: str, models: Models = WarehouseModels) -> DataFrame:
    """Delivered revenue per purchase day."""
    return metrics.revenue_by_period(models(spark, data_dir).fct_daily_revenue, "day")


def revenue_by_week(spark: SparkSession, data_dir: str, models: Models = WarehouseModels) -> DataFrame:
    """Delivered revenue per purchase week starting on Monday."""
    return metrics.revenue_by_period(models(spark, data_dir).fct_daily_revenue, "week")


def revenue_by_month(spark: SparkSession, data_dir: str, models: Models = WarehouseModels) -> DataFrame:
    """Delivered revenue per purchase month."""
    return metrics.revenue_by_period(models(spark, data_dir).fct_daily_revenue, "month")


def avg_order_value(spark: SparkSession, data_dir: str, models: Models = WarehouseModels) -> DataFrame:
    """Mean paid order amount over all statuses."""
    return metrics.avg_order_value(models(spark, data_dir).fct_orders)


def avg_order_value_by_month(spark: SparkSession, data_dir: str, models: Models = WarehouseModels) -> DataFrame:
    """Mean paid order amount per purchase month."""
    return metrics.avg_order_value_by_month(models(spark, data_dir).fct_orders)


def seller_on_time_rate(spark: SparkSession, data_dir: str, models: Models = WarehouseModels) -> DataFrame:
    """On-time rate of sellers with delivered orders."""
    return metrics.seller_on_time_rate(models(spark, data_dir).dim_sellers)


def delivery_time_by_seller(spark: SparkSession, data_dir: str, models: Models = WarehouseModels) -> DataFrame:
    """Mean delivery days per seller."""
    return metrics.delivery_time_by_seller(models(spark, data_dir).dim_sellers)


def delivery_time_by_state(spark: SparkSession, data_dir: str, models: Models = WarehouseModels) -> DataFrame:
    """Mean delivery days per customer state."""
    m = models(spark, data_dir)
    return metrics.delivery_time_by_state(m.fct_orders, m.customers)


def delivery_time_by_category(spark: SparkSession, data_dir: str, models: Models = WarehouseModels) -> DataFrame:
    """Mean delivery days per English category."""
    m = models(spark, data_dir)
    return metrics.delivery_time_by_category(m.fct_orders, m.items, m.dim_products)


def customer_lifetime_value(spark: SparkSession, data_dir: str, models: Models = WarehouseModels) -> DataFrame:
    """Spend, lifetime and spend per lifetime day per person."""
    return metrics.customer_lifetime_value(models(spark, data_dir).dim_customers)


def top_categories_by_revenue(spark: SparkSession, data_dir: str, models: Models = WarehouseModels) -> DataFrame:
    """Ten English categories with most attributed order revenue."""
    m = models(spark, data_dir)
    return metrics.top_categories_by_revenue(m.items, m.dim_products, m.fct_orders)


def review_distribution_by_status(spark: SparkSession, data_dir: str, models: Models = WarehouseModels) -> DataFrame:
    """Orders per status and review score."""
    return metrics.review_distribution_by_status(models(spark, data_dir).fct_orders)


def review_distribution_by_seller(spark: SparkSession, data_dir: str, models: Models = WarehouseModels) -> DataFrame:
    """Orders per seller and review score."""
    m = models(spark, data_dir)
    return metrics.review_distribution_by_seller(m.fct_orders, m.items)


def review_distribution_by_category(spark: SparkSession, data_dir: str, models: Models = WarehouseModels) -> DataFrame:
    """Orders per English category and review score."""
    m = models(spark, data_dir)
    return metrics.review_distribution_by_category(m.fct_orders, m.items, m.dim_products)


def late_delivery_rate_by_month(spark: SparkSession, data_dir: str, models: Models = WarehouseModels) -> DataFrame:
    """Late orders over all orders per purchase month."""
    return metrics.late_delivery_rate_by_month(models(spark, data_dir).fct_orders)


def repeat_customer_rate(spark: SparkSession, data_dir: str, models: Models = WarehouseModels) -> DataFrame:
    """Share of people with more than one order."""
    return metrics.repeat_customer_rate(models(spark, data_dir).dim_customers)


def freight_share(spark: SparkSession, data_dir: str, models: Models = WarehouseModels) -> DataFrame:
    """Freight over paid amount, all statuses."""
    return metrics.freight_share(models(spark, data_dir).fct_orders, "total_amount")


def freight_share_delivered(spark: SparkSession, data_dir: str, models: Models = WarehouseModels) -> DataFrame:
    """Freight over revenue of delivered orders, from the daily revenue mart."""
    return metrics.freight_share(
        models(spark, data_dir).fct_daily_revenue, "total_revenue"
    )


MARTS_METRICS = (
    revenue_by_day, revenue_by_week, revenue_by_month, avg_order_value, seller_on_time_rate,
    delivery_time_by_seller, delivery_time_by_state, delivery_time_by_category, customer_lifetime_value,
    top_categories_by_revenue, review_distribution_by_status, review_distribution_by_seller,
    review_distribution_by_category, late_delivery_rate_by_month, repeat_customer_rate, freight_share,
    freight_share_delivered,
)


def as_measures(metric: DataFrame, name: str) -> DataFrame:
    """A metric's rows as one row per number: ``metric, segment, review_score, measure, value``."""
    segments = [f.name for f in metric.schema if isinstance(f.dataType, (T.StringType, T.DateType))]
    numbers = [c for c in metric.columns if c not in (*segments, "review_score")]
    measures = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers])
    score = F.col("review_score") if "review_score" in metric.columns else F.lit(None)
    return metric.select(
        F.lit(name).alias("metric"),
        (F.col(segments[0]) if segments else F.lit(None)).cast("string").alias("segment"),
        score.cast("double").alias("review_score"),
        F.inline(measures),
    )


def metrics_from_stored_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the five marts, then answer every business metric from the stored tables."""
    build_warehouse(spark, WarehouseModels(spark, data_dir).raw)
    parts = [as_measures(job(spark, data_dir, StoredModels), job.__name__) for job in MARTS_METRICS]
    return reduce(DataFrame.unionByName, parts)
