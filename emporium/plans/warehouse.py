"""The warehouse's storage jobs: seed loading, publishing, full builds and the refresh-and-test run.

A full build stores ``fct_orders`` first, bucketed by ``order_id``, and builds the other four
marts from the stored copy: the order fact is computed once, and the joins of order lines to it
read its buckets instead of shuffling it again. Intermediate models are never stored.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import changes, marts, quality, rollups, staging
from emporium.plans.core import STG_ORDERS_SQL
from emporium.plans.models import WarehouseModels
from emporium.schemas import MART_COLUMN_COMMENTS, MODEL_COMMENTS, RAW_TABLES, STAGED_COLUMN_COMMENTS
from emporium.sources import store
from emporium.sources.raw import read_raw_tables, table_path

DATABASE = "emporium"
MART_KEYS = {
    "fct_orders": "order_id",
    "fct_daily_revenue": "order_date",
    "dim_customers": "customer_unique_id",
    "dim_products": "product_id",
    "dim_sellers": "seller_id",
}
MARTS = tuple(MART_KEYS)

# ---- reference SQL ---------------------------------------------------------------------------

SEED_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in RAW_TABLES
)
CSV_EXTERNAL_SCAN_SQL = (
    "SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value"
    " FROM order_payments"
)
PUBLISH_VIEW_SQL = STG_ORDERS_SQL


def publish_staged_views(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Register the seven staged models as views with column descriptions; nothing is stored."""
    return {
        name: store.publish_view(store.with_comments(df, STAGED_COLUMN_COMMENTS[name]), name)
        for name, df in staging.stage_all(raw).items()
    }


def build_warehouse(
    spark: SparkSession, raw: dict[str, DataFrame], database: str = DATABASE
) -> dict[str, DataFrame]:
    """Full refresh from raw tables to the five stored marts; returns the stored marts."""
    staged = publish_staged_views(raw)
    fct = store.publish_table(
        marts.fct_orders(
            staged["stg_orders"],
            staged["stg_order_payments"],
            staged["stg_order_items"],
            staged["stg_order_reviews"],
        ),
        "fct_orders",
        MART_COLUMN_COMMENTS["fct_orders"],
        database,
        bucket_by="order_id",
        description=MODEL_COMMENTS["fct_orders"],
    )
    built = {
        "fct_daily_revenue": marts.fct_daily_revenue(fct),
        "dim_customers": marts.dim_customers(staged["stg_customers"], fct),
        "dim_products": marts.dim_products(
            staged["stg_products"], raw["category_translation"], staged["stg_order_items"], fct
        ),
        "dim_sellers": marts.dim_sellers(staged["stg_sellers"], staged["stg_order_items"], fct),
    }
    stored = {"fct_orders": fct}
    # The four marts depend only on the stored fact: their jobs run side by side, so small
    # dimensions do not leave the cluster idle while a larger mart finishes.
    with ThreadPoolExecutor(max_workers=len(built)) as pool:
        futures = {
            name: pool.submit(
                store.publish_table,
                df,
                name,
                MART_COLUMN_COMMENTS[name],
                database,
                description=MODEL_COMMENTS[name],
            )
            for name, df in built.items()
        }
        for name, future in futures.items():
            stored[name] = future.result()
    return stored


def mart_row_counts(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    return store.stored_row_counts(
        spark, [(m, f"`{database}`.`{m}`") for m in MARTS], "mart"
    )


def refresh_changes(spark: SparkSession, raw: dict[str, DataFrame], database: str = DATABASE) -> DataFrame:
    """Refresh the stored marts and count what that did to the rows of each.

    Without marts from an earlier build all rows are added ones. The earlier rows are read from the
    folders that the refresh leaves in place.
    """
    before = {m: store.present_version(spark, m, database) for m in MARTS if store.table_exists(spark, m, database)}
    after = build_warehouse(spark, raw, database)
    parts = [
        changes.row_changes(before.get(m, after[m].limit(0)), after[m], key).select(F.lit(m).alias("mart"), "*")
        for m, key in MART_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def describe_models(models: dict[str, DataFrame], kinds: dict[str, str]) -> DataFrame:
    """One row per model and column: type, meaning, and how many of the model's rows fill it.

    Types and column descriptions come from the models themselves, so the dictionary says what users
    of a view or table see. Each model is read once.
    """
    parts = [quality.column_fill(df, name, kinds[name], MODEL_COMMENTS[name]) for name, df in models.items()]
    return reduce(DataFrame.unionByName, parts)


def run_checks(
    spark: SparkSession, raw: dict[str, DataFrame], stored_marts: dict[str, DataFrame]
) -> DataFrame:
    """The 57 declared checks over staged views of ``raw`` and the stored marts."""
    models = {**staging.stage_all(raw), **stored_marts}
    return quality.quality_report(models)


# ---- jobs ------------------------------------------------------------------------------------


def seed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the eight raw exports into stored tables; one row per table with rows stored."""
    return store.load_seeds(spark, data_dir, DATABASE)


def csv_external_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payments export queried where it lies, with the types the file carries."""
    return store.read_external(spark, table_path(data_dir, "order_payments"), "parquet")


def publish_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged orders registered as the view ``stg_orders`` and read back by name."""
    raw = read_raw_tables(spark, data_dir, ("shop_orders",))
    return store.publish_view(staging.stg_orders(raw["shop_orders"]), "stg_orders")


def publish_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact stored as ``fct_orders`` with column descriptions, read back by name."""
    raw = read_raw_tables(spark, data_dir)
    staged = staging.stage_all(raw)
    fct = marts.fct_orders(
        staged["stg_orders"],
        staged["stg_order_payments"],
        staged["stg_order_items"],
        staged["stg_order_reviews"],
    )
    return store.publish_table(fct, "fct_orders", MART_COLUMN_COMMENTS["fct_orders"], DATABASE)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of the five marts; one row per mart with rows stored."""
    build_warehouse(spark, read_raw_tables(spark, data_dir), DATABASE)
    return mart_row_counts(spark, DATABASE)


def warehouse_refresh_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw exports, rebuild and store every mart, run all checks and store the report.

    Failing checks are reported, not raised: the marts stay stored either way.
    """
    store.load_seeds(spark, data_dir, DATABASE)
    raw = {t: spark.table(f"`{DATABASE}`.`{t}`") for t in RAW_TABLES}
    stored = build_warehouse(spark, raw, DATABASE)
    report = run_checks(spark, raw, stored)
    return store.publish_table(report, "dq_suite_report", None, DATABASE)


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the staged views and stored marts: type, meaning and how full it is.

    The warehouse is built first, which attaches the descriptions to its views and tables.
    """
    marts_stored = build_warehouse(spark, read_raw_tables(spark, data_dir), DATABASE)
    views = {name: spark.table(name) for name in staging.STAGING_MODELS}
    kinds = {**dict.fromkeys(views, "view"), **dict.fromkeys(MARTS, "table")}
    return describe_models({**views, **{name: marts_stored[name] for name in MARTS}}, kinds)


def fct_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact of order lines, each with its part of the order's payments; stored, then read back by name."""
    m = WarehouseModels(spark, data_dir)
    orders = rollups.orders_with_payments(m.orders, m.payments, m.items)
    return publish_mart(marts.fct_order_items(m.items, orders, m.customers), "fct_order_items", bucket_by="order_id")


def dim_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city dimension, many spellings merged; stored, then read back by name."""
    m = WarehouseModels(spark, data_dir)
    return publish_mart(marts.dim_cities(m.customers, m.sellers, m.fct_orders), "dim_cities")


def publish_mart(df: DataFrame, name: str, bucket_by: str | None = None) -> DataFrame:
    """Store a mart of the warehouse with its descriptions."""
    return store.publish_table(df, name, MART_COLUMN_COMMENTS[name], DATABASE, bucket_by, description=MODEL_COMMENTS[name])
