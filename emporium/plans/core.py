"""Jobs for the staged models, per-order rollups and the five marts.

Each job takes ``(spark, data_dir)``, reads the raw exports under ``data_dir`` and returns a lazy
DataFrame. Reference SQL (DuckDB dialect) states what the staged models hold; the rollups and marts
are tested on rows worked out by hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import rollups, staging
from emporium.plans.models import WarehouseModels
from emporium.sources.raw import read_raw

# ---------------------------------------------------------------------------------------------
# Reference SQL: staged models
# ---------------------------------------------------------------------------------------------

STG_ORDERS_SQL = """
SELECT order_id, customer_id, order_status,
       order_purchase_timestamp AS purchased_at,
       order_approved_at AS approved_at,
       order_delivered_carrier_date AS delivered_to_carrier_at,
       order_delivered_customer_date AS delivered_to_customer_at,
       order_estimated_delivery_date AS estimated_delivery_at
FROM shop_orders
"""

STG_CUSTOMERS_SQL = """
SELECT customer_id, customer_unique_id, customer_city AS city, customer_state AS state,
       customer_zip_code_prefix AS zip_code_prefix
FROM order_customers
"""

STG_ORDER_ITEMS_SQL = """
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date AS shipping_limit_at,
       price, freight_value
FROM order_items
"""

STG_ORDER_PAYMENTS_SQL = """
SELECT order_id, payment_sequential, payment_type, payment_installments AS installments,
       payment_value
FROM order_payments
"""

STG_ORDER_REVIEWS_SQL = """
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       review_creation_date AS review_created_at, review_answer_timestamp AS review_answered_at
FROM order_reviews
"""

STG_PRODUCTS_SQL = """
SELECT product_id, product_category_name AS category_name_pt,
       product_name_lenght AS name_length, product_description_lenght AS description_length,
       product_photos_qty AS photos_qty, product_weight_g AS weight_g,
       product_length_cm AS length_cm, product_height_cm AS height_cm,
       product_width_cm AS width_cm
FROM products
"""

STG_SELLERS_SQL = """
SELECT seller_id, seller_city AS city, seller_state AS state,
       seller_zip_code_prefix AS zip_code_prefix
FROM sellers
"""

CATEGORY_TRANSLATION_READ_SQL = (
    "SELECT product_category_name, product_category_name_english FROM category_translation"
)

# ---------------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------------


def _staged(name: str):
    _, model = staging.STAGING_MODELS[name]

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return WarehouseModels(spark, data_dir).staged[name]

    job.__name__ = name
    job.__doc__ = model.__doc__
    return job


stg_orders = _staged("stg_orders")
stg_customers = _staged("stg_customers")
stg_order_items = _staged("stg_order_items")
stg_order_payments = _staged("stg_order_payments")
stg_order_reviews = _staged("stg_order_reviews")
stg_products = _staged("stg_products")
stg_sellers = _staged("stg_sellers")


def category_translation_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Portuguese-to-English category lookup with its declared two-string schema."""
    return read_raw(spark, data_dir, "category_translation")


def payments_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: total paid, total installments and majority payment type."""
    return rollups.payments_by_order(WarehouseModels(spark, data_dir).payments)


def freight_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: freight summed over its lines."""
    return rollups.freight_by_order(WarehouseModels(spark, data_dir).items)


def reviews_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: mean review score, first review time and review flag."""
    return rollups.reviews_by_order(WarehouseModels(spark, data_dir).reviews)


def int_orders_with_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with payment and freight totals attached."""
    m = WarehouseModels(spark, data_dir)
    return rollups.orders_with_payments(m.orders, m.payments, m.items)


def int_orders_with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with its review summary attached."""
    m = WarehouseModels(spark, data_dir)
    return rollups.orders_with_reviews(m.orders, m.reviews)


def product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sold product: distinct orders and line-weighted mean review score."""
    m = WarehouseModels(spark, data_dir)
    return rollups.product_metrics(m.items, m.fct_orders)


def seller_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller with delivered lines: orders, overcounted revenue and line-weighted averages."""
    m = WarehouseModels(spark, data_dir)
    return rollups.seller_metrics(m.items, m.fct_orders)


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact."""
    return WarehouseModels(spark, data_dir).fct_orders


def fct_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered revenue, orders, mean paid value and freight per purchase date."""
    return WarehouseModels(spark, data_dir).fct_daily_revenue


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person with orders, spend, first and last order and lifetime."""
    return WarehouseModels(spark, data_dir).dim_customers


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product with English category and sales metrics."""
    return WarehouseModels(spark, data_dir).dim_products


def dim_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every seller with delivered-order performance metrics."""
    return WarehouseModels(spark, data_dir).dim_sellers
