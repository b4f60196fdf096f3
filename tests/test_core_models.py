"""Staged models against their reference SQL, and what must hold for the marts on any data."""

from __future__ import annotations

import pytest

from compare import assert_matches_sql
from emporium.plans import core

CASES = [
    ("stg_orders", core.stg_orders, core.STG_ORDERS_SQL),
    ("stg_customers", core.stg_customers, core.STG_CUSTOMERS_SQL),
    ("stg_order_items", core.stg_order_items, core.STG_ORDER_ITEMS_SQL),
    ("stg_order_payments", core.stg_order_payments, core.STG_ORDER_PAYMENTS_SQL),
    ("stg_order_reviews", core.stg_order_reviews, core.STG_ORDER_REVIEWS_SQL),
    ("stg_products", core.stg_products, core.STG_PRODUCTS_SQL),
    ("stg_sellers", core.stg_sellers, core.STG_SELLERS_SQL),
    ("category_translation_read", core.category_translation_read, core.CATEGORY_TRANSLATION_READ_SQL),
]


@pytest.mark.parametrize("which", ["mid", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck_cache, mid_dir, odd_dir, which, name, job, sql):
    data_dir = mid_dir if which == "mid" else odd_dir
    assert_matches_sql(job(spark, data_dir), duck_cache(data_dir), sql, name)


def test_fct_orders_one_row_per_order(spark, odd_dir):
    fct = core.fct_orders(spark, odd_dir)
    raw = spark.read.parquet(f"{odd_dir}/shop_orders.parquet")
    assert fct.count() == raw.select("order_id").distinct().count()
    assert fct.groupBy("order_id").count().where("count > 1").count() == 0


def test_fct_orders_schema(spark, small_dir):
    fct = core.fct_orders(spark, small_dir)
    assert [(f.name, f.dataType.simpleString()) for f in fct.schema.fields] == [
        ("order_id", "string"),
        ("customer_id", "string"),
        ("order_status", "string"),
        ("purchased_at", "timestamp_ntz"),
        ("approved_at", "timestamp_ntz"),
        ("delivered_to_customer_at", "timestamp_ntz"),
        ("estimated_delivery_at", "timestamp_ntz"),
        ("total_amount", "decimal(28,2)"),
        ("total_freight", "decimal(28,2)"),
        ("payment_type", "string"),
        ("installments", "bigint"),
        ("review_score", "double"),
        ("has_review", "boolean"),
        ("delivery_days", "bigint"),
        ("is_late_delivery", "boolean"),
        ("is_delivered", "boolean"),
    ]


def test_daily_revenue_law(spark, mid_dir):
    daily = core.fct_daily_revenue(spark, mid_dir)
    fct = core.fct_orders(spark, mid_dir)
    total = daily.agg({"total_orders": "sum"}).first()[0]
    assert total == fct.where("is_delivered").count()


def test_customer_orders_sum_to_matched_orders(spark, odd_dir):
    from pyspark.sql import functions as F

    customers = core.dim_customers(spark, odd_dir)
    fct = core.fct_orders(spark, odd_dir)
    records = core.stg_customers(spark, odd_dir).select("customer_id")
    matched = fct.join(records, "customer_id", "left_semi").count()
    assert customers.agg(F.sum("total_orders")).first()[0] == matched


def test_order_models_can_be_compared_row_by_row(spark, odd_dir):
    for job in (core.fct_orders, core.int_orders_with_payments, core.int_orders_with_reviews):
        assert job(spark, odd_dir).exceptAll(job(spark, odd_dir)).count() == 0
