"""Jobs about people, sellers and parcels over time and distance, review texts, and the forecast.

The reference SQL reads the raw tables, ``fct_orders`` and ``dim_products`` (DuckDB dialect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import analytics, comments, forecast, places, rollups, timelines
from emporium.plans.models import WarehouseModels
from emporium.sources.raw import read_raw

SELLER_RECORD_AT_PURCHASE_SQL = """
WITH sold AS (
    SELECT DISTINCT i.seller_id, o.order_id, o.purchased_at, o.delivered_to_customer_at, o.is_late_delivery
    FROM order_items i JOIN fct_orders o ON i.order_id = o.order_id),
reviewed AS (
    SELECT s.seller_id, s.purchased_at, r.review_score, r.review_answer_timestamp
    FROM sold s JOIN (SELECT DISTINCT * FROM order_reviews) r ON s.order_id = r.order_id
    WHERE r.review_score IS NOT NULL),
scores AS (
    SELECT t.order_id, t.seller_id, count(r.review_score) AS scored_reviews, avg(r.review_score) AS avg_review_score
    FROM sold t LEFT JOIN reviewed r ON r.seller_id = t.seller_id
     AND r.purchased_at < t.purchased_at AND r.review_answer_timestamp < t.purchased_at
    GROUP BY ALL),
orders AS (
    SELECT t.order_id, t.seller_id, t.purchased_at, count(e.order_id) AS earlier_orders,
           count(*) FILTER (WHERE e.delivered_to_customer_at < t.purchased_at) AS received_orders,
           avg(e.is_late_delivery::INT) FILTER (WHERE e.delivered_to_customer_at < t.purchased_at) AS late_share
    FROM sold t LEFT JOIN sold e ON e.seller_id = t.seller_id AND e.purchased_at < t.purchased_at
    GROUP BY ALL)
SELECT order_id, seller_id, purchased_at, earlier_orders, received_orders, late_share, scored_reviews, avg_review_score
FROM orders JOIN scores USING (order_id, seller_id)
"""

ORDERS_IN_TRANSIT_BY_DAY_SQL = """
WITH o AS (
    SELECT DISTINCT order_id, order_delivered_carrier_date::DATE AS handed,
           order_delivered_customer_date::DATE AS received, order_estimated_delivery_date::DATE AS promised
    FROM shop_orders WHERE order_delivered_carrier_date IS NOT NULL),
days AS (
    SELECT unnest(generate_series(min(handed), max(greatest(handed, received)), INTERVAL 1 DAY))::DATE AS day FROM o)
SELECT day, count(*) FILTER (WHERE handed = day) AS handed_over,
       count(*) FILTER (WHERE handed <= day AND received > day) AS in_transit,
       count(*) FILTER (WHERE handed <= day AND received > day AND promised <= day) AS overdue,
       count(*) FILTER (WHERE handed <= day AND received IS NULL) AS never_received
FROM days, o GROUP BY day
"""

REVENUE_BY_STATE_CATEGORY_MONTH_SQL = """
SELECT c.customer_state AS state, p.category_name_en, date_trunc('month', o.purchased_at)::DATE AS month_start,
       grouping(c.customer_state) = 1 AS all_states, grouping(p.category_name_en) = 1 AS all_categories,
       grouping(date_trunc('month', o.purchased_at)::DATE) = 1 AS all_months,
       sum(i.price) AS item_revenue, sum(i.freight_value) AS freight, count(DISTINCT i.order_id) AS orders
FROM order_items i JOIN fct_orders o ON i.order_id = o.order_id AND o.is_delivered
LEFT JOIN order_customers c ON o.customer_id = c.customer_id
LEFT JOIN dim_products p ON i.product_id = p.product_id
GROUP BY CUBE (c.customer_state, p.category_name_en, date_trunc('month', o.purchased_at)::DATE)
"""

PRODUCT_ABC_CLASSES_SQL = """
WITH products AS (
    SELECT i.product_id, sum(i.price) AS item_revenue
    FROM order_items i JOIN (SELECT DISTINCT * FROM shop_orders) o ON i.order_id = o.order_id
    WHERE o.order_status = 'delivered' GROUP BY i.product_id),
ranked AS (
    SELECT *, row_number() OVER best AS revenue_rank, sum(item_revenue) OVER best AS running, sum(item_revenue) OVER () AS total
    FROM products WINDOW best AS (ORDER BY item_revenue DESC, product_id))
SELECT product_id, item_revenue, revenue_rank, running::DOUBLE / nullif(total, 0)::DOUBLE AS running_share,
       CASE WHEN (running - item_revenue) * 100 < total * 80 THEN 'A'
            WHEN (running - item_revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""

NEAREST_SELLER_BY_CATEGORY_SQL = """
WITH places AS (
    SELECT zip, radians(median(lat)) AS lat, radians(median(lng)) AS lng FROM (
        SELECT DISTINCT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng
        FROM geolocation WHERE abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180) GROUP BY zip),
lines AS (
    SELECT c.customer_state AS state, p.category_name_en, a.lat AS c_lat, a.lng AS c_lng, b.lat AS s_lat, b.lng AS s_lng
    FROM order_items i JOIN (SELECT DISTINCT order_id, customer_id FROM shop_orders) o ON i.order_id = o.order_id
    LEFT JOIN order_customers c ON o.customer_id = c.customer_id
    LEFT JOIN dim_products p ON i.product_id = p.product_id
    LEFT JOIN sellers s ON i.seller_id = s.seller_id
    LEFT JOIN places a ON a.zip = c.customer_zip_code_prefix
    LEFT JOIN places b ON b.zip = s.seller_zip_code_prefix),
offered AS (SELECT DISTINCT category_name_en, s_lat, s_lng FROM lines WHERE s_lat IS NOT NULL),
asked AS (SELECT DISTINCT category_name_en, c_lat, c_lng FROM lines WHERE c_lat IS NOT NULL AND s_lat IS NOT NULL),
nearest AS (
    SELECT a.category_name_en, a.c_lat, a.c_lng,
           min(2 * 6371 * asin(least(1, sqrt(pow(sin((a.c_lat - o.s_lat) / 2), 2)
               + cos(a.c_lat) * cos(o.s_lat) * pow(sin((a.c_lng - o.s_lng) / 2), 2))))) AS km
    FROM asked a JOIN offered o ON a.category_name_en IS NOT DISTINCT FROM o.category_name_en GROUP BY ALL)
SELECT l.state, l.category_name_en, count(*) AS lines, count(l.c_lat + l.s_lat) AS located_lines,
       avg(2 * 6371 * asin(least(1, sqrt(pow(sin((l.c_lat - l.s_lat) / 2), 2)
           + cos(l.c_lat) * cos(l.s_lat) * pow(sin((l.c_lng - l.s_lng) / 2), 2)))))
           FILTER (WHERE l.c_lat IS NOT NULL AND l.s_lat IS NOT NULL) AS avg_distance_km,
       avg(CASE WHEN l.s_lat IS NOT NULL THEN n.km END) AS avg_nearest_km
FROM lines l LEFT JOIN nearest n
  ON l.category_name_en IS NOT DISTINCT FROM n.category_name_en AND l.c_lat = n.c_lat AND l.c_lng = n.c_lng
GROUP BY l.state, l.category_name_en
"""

FREIGHT_BY_DISTANCE_BAND_SQL = """
WITH places AS (
    SELECT zip, radians(median(lat)) AS lat, radians(median(lng)) AS lng FROM (
        SELECT DISTINCT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng
        FROM geolocation WHERE abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180) GROUP BY zip),
lines AS (
    SELECT i.order_id, i.price, i.freight_value, o.delivery_days,
           CASE WHEN a.lat IS NOT NULL AND b.lat IS NOT NULL THEN 6371 * acos(least(1, greatest(-1,
               sin(a.lat) * sin(b.lat) + cos(a.lat) * cos(b.lat) * cos(a.lng - b.lng)))) END AS km
    FROM order_items i JOIN fct_orders o ON i.order_id = o.order_id
    LEFT JOIN order_customers c ON o.customer_id = c.customer_id
    LEFT JOIN sellers s ON i.seller_id = s.seller_id
    LEFT JOIN places a ON a.zip = c.customer_zip_code_prefix
    LEFT JOIN places b ON b.zip = s.seller_zip_code_prefix),
per_order AS (
    SELECT order_id, (floor(km / 250) * 250)::INT AS band_from_km, any_value(delivery_days) AS delivery_days,
           sum(price) AS price, sum(freight_value) AS freight
    FROM lines GROUP BY ALL)
SELECT band_from_km, count(*) AS orders, sum(price) AS item_revenue, sum(freight) AS freight,
       sum(freight)::DOUBLE / nullif(sum(price) + sum(freight), 0)::DOUBLE AS freight_share,
       avg(delivery_days) AS avg_delivery_days
FROM per_order GROUP BY band_from_km
"""


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which city and state each person ordered from, from when until when."""
    m = WarehouseModels(spark, data_dir)
    return timelines.customer_address_history(rollups.distinct_orders(m.orders), m.customers)


def seller_record_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of each seller when an order was placed with them."""
    m = WarehouseModels(spark, data_dir)
    return timelines.seller_record_at_purchase(m.items, m.fct_orders, m.reviews)


def orders_in_transit_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders on their way at the end of each day, and how many of them were overdue."""
    return timelines.orders_in_transit_by_day(rollups.distinct_orders(WarehouseModels(spark, data_dir).orders))


def freight_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight share and delivery days by the distance between seller and customer."""
    m = WarehouseModels(spark, data_dir)
    points = read_raw(spark, data_dir, "geolocation")
    return places.freight_by_distance_band(m.items, m.fct_orders, m.customers, m.sellers, points)


def nearest_seller_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far goods travel against how near the closest seller of their category is, per customer state."""
    m = WarehouseModels(spark, data_dir)
    points = read_raw(spark, data_dir, "geolocation")
    categories = m.dim_products.select("product_id", "category_name_en")
    orders = rollups.distinct_orders(m.orders)
    return places.nearest_seller_by_category(m.items, orders, m.customers, m.sellers, categories, points)


def revenue_by_state_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered line revenue by state, category and month, with all subtotals."""
    m = WarehouseModels(spark, data_dir)
    categories = m.dim_products.select("product_id", "category_name_en")
    return analytics.revenue_by_state_category_month(m.items, m.fct_orders, m.customers, categories)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products carry the revenue: rank, running share and ABC class of every product sold."""
    m = WarehouseModels(spark, data_dir)
    return analytics.product_abc_classes(m.items, rollups.distinct_orders(m.orders))


def review_comment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word that customers use in reviews, with its reviews and their mean score."""
    return comments.review_comment_words(WarehouseModels(spark, data_dir).reviews)


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered revenue per day for the coming four weeks, and a backtest over the last four."""
    return forecast.daily_revenue_forecast(WarehouseModels(spark, data_dir).fct_daily_revenue)
