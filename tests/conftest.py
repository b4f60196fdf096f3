"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB connection.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``; it has no
default so that a run never silently tests the wrong data.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from emporium.operators import staging
from emporium.plans import core, warehouse

RAW_TABLES = (
    "shop_orders",
    "order_customers",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "sellers",
    "category_translation",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="emporium-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("emporium-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows copy of the tables")
    return odd


def duck_for(spark, data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB over the raw tables, the staged models and the marts; the latter as Spark computes them."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in RAW_TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    for name in staging.STAGING_MODELS:
        con.execute(f"CREATE VIEW {name} AS {getattr(core, f'{name.upper()}_SQL')}")
    for name in ("orders", "payments", "reviews"):
        con.execute(f"CREATE VIEW unique_{name} AS SELECT DISTINCT * FROM {'stg_orders' if name == 'orders' else f'stg_order_{name}'}")
    for name in warehouse.MARTS:
        rows = getattr(core, name)(spark, data_dir).toArrow()
        con.register("computed", rows)
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM computed")
    return con


@pytest.fixture(scope="session")
def duck_cache(spark):
    cache: dict[str, duckdb.DuckDBPyConnection] = {}

    def get(data_dir: str) -> duckdb.DuckDBPyConnection:
        if data_dir not in cache:
            cache[data_dir] = duck_for(spark, data_dir)
        return cache[data_dir]

    return get
