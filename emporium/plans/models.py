"""Lazy access to the raw tables, staged models and marts of one data folder.

Nothing is computed when a model is asked for: each property returns a lazy DataFrame, and a
job's single action lets Catalyst plan the whole lineage at once (pruning columns to the scans,
pushing filters down). A model used by several branches of one plan, such as the order fact
under every mart in the check report, appears as identical shuffle stages that adaptive
execution runs once and reuses.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import marts, staging
from emporium.sources.raw import read_raw_tables
from emporium.sources.store import read_stored


class WarehouseModels:
    """The warehouse's models over the raw exports in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def raw(self) -> dict[str, DataFrame]:
        return read_raw_tables(self.spark, self.data_dir)

    @cached_property
    def staged(self) -> dict[str, DataFrame]:
        return staging.stage_all(self.raw)

    @property
    def orders(self) -> DataFrame:
        return self.staged["stg_orders"]

    @property
    def customers(self) -> DataFrame:
        return self.staged["stg_customers"]

    @property
    def items(self) -> DataFrame:
        return self.staged["stg_order_items"]

    @property
    def payments(self) -> DataFrame:
        return self.staged["stg_order_payments"]

    @property
    def reviews(self) -> DataFrame:
        return self.staged["stg_order_reviews"]

    @property
    def products(self) -> DataFrame:
        return self.staged["stg_products"]

    @property
    def sellers(self) -> DataFrame:
        return self.staged["stg_sellers"]

    @property
    def translation(self) -> DataFrame:
        return self.raw["category_translation"]

    @cached_property
    def fct_orders(self) -> DataFrame:
        return marts.fct_orders(self.orders, self.payments, self.items, self.reviews)

    @cached_property
    def fct_daily_revenue(self) -> DataFrame:
        return marts.fct_daily_revenue(self.fct_orders)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers(self.customers, self.fct_orders)

    @cached_property
    def dim_products(self) -> DataFrame:
        return marts.dim_products(self.products, self.translation, self.items, self.fct_orders)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return marts.dim_sellers(self.sellers, self.items, self.fct_orders)


class StoredModels(WarehouseModels):
    """The same models, with the marts read from the tables that the last full build stored."""

    def _mart(name: str) -> property:
        return property(lambda self: read_stored(self.spark, name))

    fct_orders = _mart("fct_orders")
    fct_daily_revenue = _mart("fct_daily_revenue")
    dim_customers = _mart("dim_customers")
    dim_products = _mart("dim_products")
    dim_sellers = _mart("dim_sellers")
