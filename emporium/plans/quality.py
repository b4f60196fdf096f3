"""Jobs for the data-quality checks and audits, with reference SQL beside each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import quality
from emporium.plans.models import WarehouseModels
from emporium.schemas import ORDER_STATUSES, RAW_TABLES


def checked_models(m: WarehouseModels) -> dict[str, DataFrame]:
    """The twelve models the declared checks look at, by name."""
    return {
        **m.staged,
        "fct_orders": m.fct_orders,
        "fct_daily_revenue": m.fct_daily_revenue,
        "dim_customers": m.dim_customers,
        "dim_products": m.dim_products,
        "dim_sellers": m.dim_sellers,
    }


# ---- reference SQL ---------------------------------------------------------------------------

_STATUS_LIST = ", ".join(f"'{s}'" for s in ORDER_STATUSES)


def _duplicates_sql(model: str, column: str) -> str:
    return (
        f"SELECT '{model}' AS model, '{column}' AS column_name,"
        f" CAST({column} AS VARCHAR) AS offending_value, count(*) AS occurrences"
        f" FROM {model} WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1"
    )


def _not_null_sql(model: str, column: str) -> str:
    return (
        f"SELECT '{model}' AS model, '{column}' AS column_name,"
        f" count(*) FILTER (WHERE {column} IS NULL) AS failures FROM {model}"
    )


_UNEXPECTED_STATUS = (
    "SELECT order_status AS offending_value, count(*) AS occurrences FROM fct_orders"
    f" WHERE order_status IS NOT NULL AND order_status NOT IN ({_STATUS_LIST})"
    " GROUP BY order_status"
)
_NON_POSITIVE = (
    "SELECT order_id, total_amount FROM fct_orders"
    " WHERE is_delivered = true AND total_amount IS NOT NULL AND total_amount <= 0"
)

DQ_UNIQUE_SQL = "\nUNION ALL\n".join(
    _duplicates_sql(m, c) for m, c in quality.UNIQUE_CHECKS
)
DQ_NOT_NULL_SQL = "\nUNION ALL\n".join(
    _not_null_sql(m, c) for m, cols in quality.NOT_NULL_CHECKS.items() for c in cols
)
DQ_ACCEPTED_VALUES_SQL = _UNEXPECTED_STATUS
DQ_POSITIVE_AMOUNTS_SQL = _NON_POSITIVE

_SUITE_PARTS = (
    [
        f"SELECT '{m}' AS model, '{c}' AS column_name, 'unique' AS check_name,"
        f" (SELECT count(*) FROM ({_duplicates_sql(m, c)})) AS failures"
        for m, c in quality.UNIQUE_CHECKS
    ]
    + [
        f"SELECT model, column_name, 'not_null' AS check_name, failures FROM ({_not_null_sql(m, c)})"
        for m, cols in quality.NOT_NULL_CHECKS.items()
        for c in cols
    ]
    + [
        "SELECT 'fct_orders', 'order_status', 'accepted_values',"
        f" (SELECT count(*) FROM ({_UNEXPECTED_STATUS}))",
        "SELECT 'fct_orders', 'total_amount', 'positive_amounts',"
        f" (SELECT count(*) FROM ({_NON_POSITIVE}))",
    ]
)
DQ_SUITE_REPORT_SQL = (
    "WITH checks AS (\n"
    + "\nUNION ALL\n".join(_SUITE_PARTS)
    + "\n)\nSELECT model, column_name, check_name, failures, failures = 0 AS passed FROM checks"
)

DQ_DELIVERED_WITHOUT_PAYMENT_SQL = """
SELECT DISTINCT order_id FROM shop_orders o
WHERE order_status = 'delivered'
  AND NOT EXISTS (SELECT 1 FROM order_payments p WHERE p.order_id = o.order_id)
"""

DUPLICATE_REVIEW_IDS_SQL = """
SELECT review_id, count(*) AS review_rows, count(DISTINCT order_id) AS orders
FROM order_reviews GROUP BY review_id HAVING count(*) >= 2
"""

ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}.{column}' AS relation, c.{column} AS missing_key, count(*) AS row_count"
    f" FROM {child} c WHERE c.{column} IS NOT NULL"
    f" AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{column})"
    f" GROUP BY c.{column}"
    for child, column, parent, key in quality.RELATIONS
)

ORDER_TIMELINE_ANOMALIES_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT order_id, 'approved_before_purchase' AS anomaly FROM o
  WHERE order_approved_at < order_purchase_timestamp
UNION ALL SELECT order_id, 'carrier_before_approval' FROM o
  WHERE order_delivered_carrier_date < order_approved_at
UNION ALL SELECT order_id, 'delivered_before_carrier' FROM o
  WHERE order_delivered_customer_date < order_delivered_carrier_date
UNION ALL SELECT order_id, 'delivered_before_purchase' FROM o
  WHERE order_delivered_customer_date < order_purchase_timestamp
UNION ALL SELECT order_id, 'delivered_without_delivery_time' FROM o
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
UNION ALL SELECT order_id, 'canceled_with_delivery_time' FROM o
  WHERE order_status = 'canceled' AND order_delivered_customer_date IS NOT NULL
"""

RAW_REPEATED_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count,"
    f" (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,"
    f" (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))"
    " AS repeated_rows"
    for t in RAW_TABLES
)

# Free-text columns compared through a digest when looking for repeated rows.
TEXT_COLUMNS = {"order_reviews": ("review_comment_title", "review_comment_message")}

# ---- jobs ------------------------------------------------------------------------------------


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every duplicated value of the nine declared unique columns."""
    return quality.unique_report(checked_models(WarehouseModels(spark, data_dir)))


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of the 46 declared not-null columns."""
    return quality.not_null_report(checked_models(WarehouseModels(spark, data_dir)))


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order status values outside the eight known statuses."""
    fct = WarehouseModels(spark, data_dir).fct_orders
    return quality.unexpected_values(fct, "order_status")


def dq_positive_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders paid zero or less."""
    return quality.non_positive_amounts(WarehouseModels(spark, data_dir).fct_orders)


def dq_suite_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 57 declared checks with failures and pass or fail."""
    return quality.quality_report(checked_models(WarehouseModels(spark, data_dir)))


def dq_delivered_without_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders with no payment row."""
    m = WarehouseModels(spark, data_dir)
    return quality.delivered_without_payment(m.orders, m.payments)


def duplicate_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids on more than one review row."""
    return quality.duplicate_review_ids(WarehouseModels(spark, data_dir).reviews)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """References to orders, products, sellers and customers without a row of their own."""
    return quality.orphan_references(WarehouseModels(spark, data_dir).raw)


def order_timeline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose lifecycle times or status contradict each other."""
    return quality.order_timeline_anomalies(WarehouseModels(spark, data_dir).orders)


def raw_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating another row exactly, per raw table."""
    raw = WarehouseModels(spark, data_dir).raw
    parts = [quality.repeated_rows(t, raw[t], TEXT_COLUMNS.get(t, ())) for t in RAW_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
