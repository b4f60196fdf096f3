"""Staging models: one row per raw row, clean column names, declared types.

None of them filters, trims, deduplicates or rewrites values; they only rename. They are lazy
projections, so Catalyst folds them into whatever plan reads them and prunes unused columns
down to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _rename(df: DataFrame, mapping: list[tuple[str, str]]) -> DataFrame:
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping])


def stg_orders(shop_orders: DataFrame) -> DataFrame:
    """Orders with the five lifecycle timestamps renamed; repeated rows stay repeated."""
    return _rename(
        shop_orders,
        [
            ("order_id", "order_id"),
            ("customer_id", "customer_id"),
            ("order_status", "order_status"),
            ("order_purchase_timestamp", "purchased_at"),
            ("order_approved_at", "approved_at"),
            ("order_delivered_carrier_date", "delivered_to_carrier_at"),
            ("order_delivered_customer_date", "delivered_to_customer_at"),
            ("order_estimated_delivery_date", "estimated_delivery_at"),
        ],
    )


def stg_customers(order_customers: DataFrame) -> DataFrame:
    """Per-order customer records with short location names; text is copied exactly."""
    return _rename(
        order_customers,
        [
            ("customer_id", "customer_id"),
            ("customer_unique_id", "customer_unique_id"),
            ("customer_city", "city"),
            ("customer_state", "state"),
            ("customer_zip_code_prefix", "zip_code_prefix"),
        ],
    )


def stg_order_items(order_items: DataFrame) -> DataFrame:
    """Order lines; money keeps its two decimals and unknown products or sellers are kept."""
    return _rename(
        order_items,
        [
            ("order_id", "order_id"),
            ("order_item_id", "order_item_id"),
            ("product_id", "product_id"),
            ("seller_id", "seller_id"),
            ("shipping_limit_date", "shipping_limit_at"),
            ("price", "price"),
            ("freight_value", "freight_value"),
        ],
    )


def stg_order_payments(order_payments: DataFrame) -> DataFrame:
    """Payments with ``payment_installments`` renamed to ``installments``."""
    return _rename(
        order_payments,
        [
            ("order_id", "order_id"),
            ("payment_sequential", "payment_sequential"),
            ("payment_type", "payment_type"),
            ("payment_installments", "installments"),
            ("payment_value", "payment_value"),
        ],
    )


def stg_order_reviews(order_reviews: DataFrame) -> DataFrame:
    """Reviews with comment text untouched and typed creation and answer times."""
    return _rename(
        order_reviews,
        [
            ("review_id", "review_id"),
            ("order_id", "order_id"),
            ("review_score", "review_score"),
            ("review_comment_title", "review_comment_title"),
            ("review_comment_message", "review_comment_message"),
            ("review_creation_date", "review_created_at"),
            ("review_answer_timestamp", "review_answered_at"),
        ],
    )


def stg_products(products: DataFrame) -> DataFrame:
    """Products without the ``product_`` prefix and with the misspelled lengths fixed."""
    return _rename(
        products,
        [
            ("product_id", "product_id"),
            ("product_category_name", "category_name_pt"),
            ("product_name_lenght", "name_length"),
            ("product_description_lenght", "description_length"),
            ("product_photos_qty", "photos_qty"),
            ("product_weight_g", "weight_g"),
            ("product_length_cm", "length_cm"),
            ("product_height_cm", "height_cm"),
            ("product_width_cm", "width_cm"),
        ],
    )


def stg_sellers(sellers: DataFrame) -> DataFrame:
    """Sellers with short location names; text and zip prefixes copied exactly."""
    return _rename(
        sellers,
        [
            ("seller_id", "seller_id"),
            ("seller_city", "city"),
            ("seller_state", "state"),
            ("seller_zip_code_prefix", "zip_code_prefix"),
        ],
    )


STAGING_MODELS = {
    "stg_orders": ("shop_orders", stg_orders),
    "stg_customers": ("order_customers", stg_customers),
    "stg_order_items": ("order_items", stg_order_items),
    "stg_order_payments": ("order_payments", stg_order_payments),
    "stg_order_reviews": ("order_reviews", stg_order_reviews),
    "stg_products": ("products", stg_products),
    "stg_sellers": ("sellers", stg_sellers),
}


class StagedModels(Mapping):
    """The seven staged models over a mapping of raw tables, each built when first asked for."""

    def __init__(self, raw: Mapping[str, DataFrame]):
        self._raw = raw
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            table, fn = STAGING_MODELS[name]
            self._built[name] = fn(self._raw[table])
        return self._built[name]

    def __iter__(self):
        return iter(STAGING_MODELS)

    def __len__(self) -> int:
        return len(STAGING_MODELS)


def stage_all(raw: Mapping[str, DataFrame]) -> StagedModels:
    """All seven staged models from the raw tables, keyed by model name (built lazily)."""
    return StagedModels(raw)
