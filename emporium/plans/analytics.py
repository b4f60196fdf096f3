"""Jobs for the analytics queries, with reference SQL where the result is exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import analytics, rollups
from emporium.plans.models import WarehouseModels


_MONTH = "CAST(date_trunc('month', {}) AS DATE)"

SELLER_MONTHLY_SCORECARD_SQL = (
    f"""SELECT oi.seller_id, {_MONTH.format('o.purchased_at')} AS month_start,
           count(DISTINCT oi.order_id) AS orders, count(*) AS lines,
           sum(oi.price) AS item_revenue, sum(oi.freight_value) AS freight,
           count(DISTINCT CASE WHEN o.is_late_delivery THEN oi.order_id END) AS late_orders,
           1 - CAST(count(DISTINCT CASE WHEN o.is_late_delivery THEN oi.order_id END) AS DOUBLE)
               / count(DISTINCT oi.order_id) AS on_time_rate
    FROM stg_order_items oi JOIN fct_orders o ON oi.order_id = o.order_id
    WHERE o.is_delivered = true
    GROUP BY oi.seller_id, {_MONTH.format('o.purchased_at')}"""
)

CUSTOMER_STATE_REVENUE_SQL = (
    """SELECT c.state, count(*) AS orders,
           count(*) FILTER (WHERE o.is_delivered) AS delivered_orders,
           sum(o.total_amount) FILTER (WHERE o.is_delivered) AS delivered_revenue,
           count(DISTINCT c.customer_unique_id) AS customers
    FROM fct_orders o LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
    GROUP BY c.state"""
)

COHORT_RETENTION_BY_MONTH_SQL = (
    f"""SELECT cohort_month, months_since, active_customers, cohort_size FROM (
        SELECT cohort_month, months_since, count(*) AS active_customers,
               (SELECT count(*) FROM (
                   SELECT c.customer_unique_id, min(o.purchased_at) AS first_at
                   FROM fct_orders o JOIN stg_customers c ON o.customer_id = c.customer_id
                   GROUP BY c.customer_unique_id) f
                WHERE {_MONTH.format('f.first_at')} = a.cohort_month) AS cohort_size
        FROM (
            SELECT pm.customer_unique_id, pm.active_month, fm.cohort_month,
                   CAST((year(pm.active_month) - year(fm.cohort_month)) * 12
                        + month(pm.active_month) - month(fm.cohort_month) AS INTEGER) AS months_since
            FROM (SELECT DISTINCT c.customer_unique_id, {_MONTH.format('o.purchased_at')} AS active_month
                  FROM fct_orders o JOIN stg_customers c ON o.customer_id = c.customer_id) pm
            JOIN (SELECT c.customer_unique_id, {_MONTH.format('min(o.purchased_at)')} AS cohort_month
                  FROM fct_orders o JOIN stg_customers c ON o.customer_id = c.customer_id
                  GROUP BY c.customer_unique_id) fm
              ON pm.customer_unique_id = fm.customer_unique_id) a
        GROUP BY cohort_month, months_since)"""
)

PAYMENT_MIX_BY_MONTH_SQL = (
    f"""SELECT {_MONTH.format('o.purchased_at')} AS month_start, p.payment_type,
           count(*) AS payments, count(DISTINCT p.order_id) AS orders,
           sum(p.payment_value) AS payment_value
    FROM unique_payments p JOIN unique_orders o ON p.order_id = o.order_id
    GROUP BY 1, 2"""
)

INSTALLMENT_DISTRIBUTION_SQL = (
    """SELECT payment_type, installments AS payment_installments, count(*) AS payments,
           sum(payment_value) AS total_value,
           CAST(sum(payment_value) AS DOUBLE) / count(*) AS avg_value
    FROM unique_payments GROUP BY 1, 2"""
)

CATEGORY_REVENUE_BY_MONTH_SQL = (
    f"""SELECT {_MONTH.format('o.purchased_at')} AS month_start, p.category_name_en,
           count(*) AS lines, count(DISTINCT oi.order_id) AS orders, sum(oi.price) AS item_revenue
    FROM stg_order_items oi
    JOIN unique_orders o ON oi.order_id = o.order_id
    LEFT JOIN dim_products p ON oi.product_id = p.product_id
    GROUP BY 1, 2"""
)

SELLER_TO_CUSTOMER_STATE_FLOW_SQL = (
    """SELECT seller_state, customer_state, count(*) AS orders,
           CAST(sum(delivery_days) AS DOUBLE) / nullif(count(delivery_days), 0) AS avg_delivery_days
    FROM (SELECT DISTINCT o.order_id, s.state AS seller_state, c.state AS customer_state,
                 o.delivery_days
          FROM fct_orders o
          JOIN stg_order_items oi ON oi.order_id = o.order_id
          LEFT JOIN stg_sellers s ON oi.seller_id = s.seller_id
          LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
          WHERE o.is_delivered = true)
    GROUP BY seller_state, customer_state"""
)

REVIEW_RESPONSE_TIME_SQL = (
    """SELECT review_score, count(*) AS reviews, count(review_answered_at) AS answered,
           CAST(sum(datediff('second', review_created_at, review_answered_at)) AS DOUBLE)
             / nullif(count(review_answered_at) * 3600, 0) AS avg_response_hours
    FROM unique_reviews GROUP BY review_score"""
)

SHIPPING_LIMIT_BREACHES_BY_SELLER_SQL = (
    """SELECT oi.seller_id,
           count(*) FILTER (WHERE oi.shipping_limit_at IS NOT NULL
                            AND o.delivered_to_carrier_at IS NOT NULL) AS checked_lines,
           count(*) FILTER (WHERE o.delivered_to_carrier_at > oi.shipping_limit_at) AS late_handovers,
           CAST(count(*) FILTER (WHERE o.delivered_to_carrier_at > oi.shipping_limit_at) AS DOUBLE)
             / nullif(count(*) FILTER (WHERE oi.shipping_limit_at IS NOT NULL
                                       AND o.delivered_to_carrier_at IS NOT NULL), 0) AS breach_rate
    FROM stg_order_items oi JOIN unique_orders o ON oi.order_id = o.order_id
    GROUP BY oi.seller_id"""
)

PRODUCT_ATTRIBUTE_COMPLETENESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count,"
    + (
        " CAST(0 AS BIGINT) AS zero_count,"
        if c == "product_category_name"
        else f" count(*) FILTER (WHERE {c} = 0) AS zero_count,"
    )
    + f" CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share"
    " FROM products"
    for c in analytics.PRODUCT_ATTRIBUTES
)

CUSTOMER_RFM_SQL = (
    """SELECT customer_unique_id,
           CAST(datediff('day', CAST(last_order_at AS DATE),
                         (SELECT max(CAST(purchased_at AS DATE)) FROM fct_orders)) AS BIGINT)
               AS recency_days,
           total_orders AS frequency, total_spend AS monetary
    FROM dim_customers WHERE total_orders > 0"""
)

BASKET_PRODUCT_PAIRS_SQL = """
WITH op AS (SELECT DISTINCT order_id, product_id FROM order_items)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
FROM op a JOIN op b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""

DELIVERY_ESTIMATE_ERROR_BY_STATE_SQL = (
    """SELECT c.state, count(*) AS orders,
           count(*) FILTER (WHERE d < 0) AS early_orders,
           count(*) FILTER (WHERE d = 0) AS on_day_orders,
           count(*) FILTER (WHERE o.is_late_delivery) AS late_orders,
           CAST(sum(d) AS DOUBLE) / count(d) AS avg_days_vs_estimate
    FROM (SELECT *, datediff('day', estimated_delivery_at, delivered_to_customer_at) AS d
          FROM fct_orders WHERE is_delivered AND delivered_to_customer_at IS NOT NULL) o
    LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
    GROUP BY c.state"""
)

SELLER_REVIEW_TREND_SQL = (
    f"""SELECT seller_id, month_start, orders, avg_review_score,
           lag(avg_review_score) OVER (PARTITION BY seller_id ORDER BY month_start) AS previous_score,
           avg_review_score
             - lag(avg_review_score) OVER (PARTITION BY seller_id ORDER BY month_start)
             AS score_change
    FROM (SELECT s.seller_id, {_MONTH.format('o.purchased_at')} AS month_start, count(*) AS orders,
                 CAST(sum(CAST(round(o.review_score * 720720) AS BIGINT)) AS DOUBLE)
                   / (count(*) * 720720) AS avg_review_score
          FROM (SELECT DISTINCT order_id, seller_id FROM stg_order_items) s
          JOIN fct_orders o ON s.order_id = o.order_id
          WHERE o.review_score IS NOT NULL
          GROUP BY 1, 2)"""
)

# Exact counterparts of the approximate queries, used to check their error bounds.
EXACT_DISTINCT_CUSTOMERS_BY_MONTH_SQL = (
    f"""SELECT {_MONTH.format('o.purchased_at')} AS month_start, count(*) AS orders,
           count(DISTINCT c.customer_unique_id) AS customers
    FROM fct_orders o JOIN stg_customers c ON o.customer_id = c.customer_id GROUP BY 1"""
)
DELIVERY_DAYS_BY_STATE_SQL = (
    """SELECT c.state, o.delivery_days
    FROM fct_orders o LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
    WHERE o.delivery_days IS NOT NULL"""
)
PRODUCT_ORDER_COUNTS_SQL = (
    "SELECT product_id, count(DISTINCT order_id) AS orders FROM order_items GROUP BY product_id"
)


# ---- jobs ------------------------------------------------------------------------------------


def seller_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller and purchase month over delivered orders."""
    m = WarehouseModels(spark, data_dir)
    return analytics.seller_monthly_scorecard(m.items, m.fct_orders)


def customer_state_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, delivered orders, delivered revenue and people per customer state."""
    m = WarehouseModels(spark, data_dir)
    return analytics.customer_state_revenue(m.fct_orders, m.customers)


def cohort_retention_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohorts of first purchase and their later activity."""
    m = WarehouseModels(spark, data_dir)
    return analytics.cohort_retention_by_month(m.fct_orders, m.customers)


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per purchase month and type."""
    m = WarehouseModels(spark, data_dir)
    return analytics.payment_mix_by_month(m.payments, m.orders)


def installment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per type and number of installments."""
    return analytics.installment_distribution(WarehouseModels(spark, data_dir).payments)


def category_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line revenue per purchase month and English category."""
    m = WarehouseModels(spark, data_dir)
    return analytics.category_revenue_by_month(m.items, m.orders, m.dim_products)


def seller_to_customer_state_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders per seller state and customer state."""
    m = WarehouseModels(spark, data_dir)
    return analytics.seller_to_customer_state_flow(m.fct_orders, m.items, m.sellers, m.customers)


def review_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review answer times per review score."""
    return analytics.review_response_time(WarehouseModels(spark, data_dir).reviews)


def shipping_limit_breaches_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines handed to the carrier after the shipping deadline, per seller."""
    m = WarehouseModels(spark, data_dir)
    return analytics.shipping_limit_breaches_by_seller(m.items, m.orders)


def product_attribute_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and zero values per product attribute."""
    return analytics.product_attribute_completeness(WarehouseModels(spark, data_dir).raw["products"])


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per person with orders."""
    m = WarehouseModels(spark, data_dir)
    return analytics.customer_rfm(m.dim_customers, m.fct_orders)


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct people ordering per purchase month."""
    m = WarehouseModels(spark, data_dir)
    return analytics.approx_distinct_customers_by_month(m.fct_orders, m.customers)


def delivery_days_quantiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per customer state."""
    m = WarehouseModels(spark, data_dir)
    return analytics.delivery_days_quantiles_by_state(m.fct_orders, m.customers)


def approx_top_products_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty products bought in the most orders."""
    return analytics.top_products_by_orders(WarehouseModels(spark, data_dir).items)


def delivery_estimate_error_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early, on-day and late deliveries against the promised date, per customer state."""
    m = WarehouseModels(spark, data_dir)
    return analytics.delivery_estimate_error_by_state(m.fct_orders, m.customers)


def seller_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean review score per seller and its change from the previous month."""
    m = WarehouseModels(spark, data_dir)
    return analytics.seller_review_trend(m.items, m.fct_orders)


def basket_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs bought together in at least two orders."""
    return analytics.basket_product_pairs(WarehouseModels(spark, data_dir).items)


def repeat_purchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between a person's consecutive purchases, per state."""
    m = WarehouseModels(spark, data_dir)
    return analytics.repeat_purchase_interval(m.fct_orders, m.customers, m.dim_customers)


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money due against money paid for every order id, known or not."""
    raw = WarehouseModels(spark, data_dir).raw
    return analytics.order_payment_reconciliation(raw["shop_orders"], raw["order_items"], raw["order_payments"])


def late_delivery_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late orders per purchase month, held up by the seller or by the carrier."""
    m = WarehouseModels(spark, data_dir)
    return analytics.late_delivery_causes(rollups.distinct_orders(m.orders), m.items)
