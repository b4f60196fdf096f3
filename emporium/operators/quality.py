"""Data-quality checks and audits.

A check returns the rows that violate it; it passes when it returns none. The 57 declared
checks are: ``unique`` on nine key columns, ``not_null`` on 46 columns, ``accepted_values`` on
the order status, and ``positive_amounts`` on delivered orders' paid amounts. The suite report
runs all of them as independent aggregations in one job, so a failing check never stops the
others, and the null counts of each model are computed in a single pass over it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.schemas import ORDER_STATUSES

UNIQUE_CHECKS: list[tuple[str, str]] = [
    ("stg_orders", "order_id"),
    ("stg_customers", "customer_id"),
    ("stg_products", "product_id"),
    ("stg_sellers", "seller_id"),
    ("fct_orders", "order_id"),
    ("fct_daily_revenue", "order_date"),
    ("dim_customers", "customer_unique_id"),
    ("dim_products", "product_id"),
    ("dim_sellers", "seller_id"),
]

NOT_NULL_CHECKS: dict[str, list[str]] = {
    "stg_orders": ["order_id", "customer_id", "order_status", "purchased_at"],
    "stg_customers": ["customer_id", "customer_unique_id", "city", "state"],
    "stg_order_items": [
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
    ],
    "stg_order_payments": [
        "order_id",
        "payment_sequential",
        "payment_type",
        "installments",
        "payment_value",
    ],
    "stg_order_reviews": ["review_id", "order_id"],
    "stg_products": ["product_id"],
    "stg_sellers": ["seller_id", "city", "state"],
    "fct_orders": [
        "order_id",
        "customer_id",
        "order_status",
        "purchased_at",
        "has_review",
        "is_late_delivery",
        "is_delivered",
    ],
    "fct_daily_revenue": ["order_date", "total_orders", "total_freight"],
    "dim_customers": ["customer_unique_id", "city", "state", "total_orders"],
    "dim_products": ["product_id", "total_orders"],
    "dim_sellers": ["seller_id", "city", "state", "total_revenue", "total_orders"],
}

UNIQUE_KEYS: dict[str, str] = dict(UNIQUE_CHECKS)

CHECKED_MODELS: tuple[str, ...] = tuple(
    dict.fromkeys([m for m, _ in UNIQUE_CHECKS] + list(NOT_NULL_CHECKS))
)

REPORT_COLUMNS = ["model", "column_name", "check_name", "failures", "passed"]


# ---- single checks ---------------------------------------------------------------------------


def duplicates(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` on more than one row, with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null (empty and blank strings are not null)."""
    return df.where(F.col(column).isNull())


def unexpected_values(df: DataFrame, column: str, accepted=ORDER_STATUSES) -> DataFrame:
    """Distinct non-null values outside ``accepted`` (compared exactly), with row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
        .groupBy(F.col(column).alias("offending_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def non_positive_amounts(fct: DataFrame) -> DataFrame:
    """Delivered orders with a recorded paid amount of zero or less; unpaid orders pass."""
    amount = F.col("total_amount")
    return fct.where(F.col("is_delivered") & amount.isNotNull() & (amount <= 0)).select(
        "order_id", "total_amount"
    )


# ---- reports over the declared checks ------------------------------------------------------


def unique_report(models: dict[str, DataFrame]) -> DataFrame:
    """Every duplicated key value of the nine unique checks, as text."""
    parts = [
        duplicates(models[model], column).select(
            F.lit(model).alias("model"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("offending_value"),
            "occurrences",
        )
        for model, column in UNIQUE_CHECKS
    ]
    return _union(parts)


def not_null_report(models: dict[str, DataFrame]) -> DataFrame:
    """Null counts of the 46 not-null columns: one aggregation pass per model."""
    parts = []
    for model, columns in NOT_NULL_CHECKS.items():
        counts = models[model].agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
        )
        parts.append(
            counts.select(
                F.lit(model).alias("model"),
                F.explode(
                    F.array(
                        *[
                            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures"))
                            for c in columns
                        ]
                    )
                ).alias("check"),
            ).select("model", "check.column_name", "check.failures")
        )
    return _union(parts)


def model_check_counts(model: str, df: DataFrame) -> DataFrame:
    """Failures of every unique and not-null check declared on one model, in one pass.

    With a unique key, rows are grouped by the key once (a partial aggregate, so a hot key is
    collapsed before the shuffle); each group carries its row count and the null count of
    every other checked column, and a final aggregate sums them. Without a key, one global
    aggregate counts the nulls. Delivered orders paid zero or less are counted in the same pass
    over ``fct_orders``.
    """
    key = UNIQUE_KEYS.get(model)
    columns = NOT_NULL_CHECKS.get(model, [])
    counted = [c for c in columns if c != key]
    extras: dict[str, Column] = {}
    if model == "fct_orders":
        amount = F.col("total_amount")
        extras["positive_amounts"] = F.col("is_delivered") & amount.isNotNull() & (amount <= 0)
    if key is None:
        summary = df.agg(
            *[F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in counted],
            *[F.count_if(cond).alias(f"extra:{name}") for name, cond in extras.items()],
        )
    else:
        groups = df.groupBy(key).agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in counted],
            *[F.count_if(cond).alias(f"extra:{name}") for name, cond in extras.items()],
        )
        summary = groups.agg(
            F.count_if(F.col(key).isNotNull() & (F.col("rows") > 1)).alias(f"unique:{key}"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("rows"))), F.lit(0)).alias(
                f"null:{key}"
            ),
            *[F.coalesce(F.sum(f"`null:{c}`"), F.lit(0)).alias(f"null:{c}") for c in counted],
            *[F.coalesce(F.sum(f"`extra:{n}`"), F.lit(0)).alias(f"extra:{n}") for n in extras],
        )
    entries = []
    if key is not None:
        entries.append((key, "unique", f"unique:{key}"))
    entries += [(c, "not_null", f"null:{c}") for c in columns]
    entries += [("total_amount", name, f"extra:{name}") for name in extras]
    return summary.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(column).alias("column_name"),
                        F.lit(check).alias("check_name"),
                        F.col(f"`{field}`").cast("bigint").alias("failures"),
                    )
                    for column, check, field in entries
                ]
            )
        ).alias("c")
    ).select(F.lit(model).alias("model"), "c.column_name", "c.check_name", "c.failures")


def quality_report(models: Mapping[str, DataFrame]) -> DataFrame:
    """All 57 declared checks: ``model, column_name, check_name, failures, passed``.

    Each model is aggregated once for all its unique, not-null (and, for the order fact,
    positive-amount) checks; the status check is one more small aggregation of the fact.
    """
    parts = [model_check_counts(model, models[model]) for model in CHECKED_MODELS]
    accepted = unexpected_values(models["fct_orders"], "order_status").agg(
        F.count(F.lit(1)).alias("failures")
    ).select(
        F.lit("fct_orders").alias("model"),
        F.lit("order_status").alias("column_name"),
        F.lit("accepted_values").alias("check_name"),
        "failures",
    )
    return _union([*parts, accepted]).withColumn("passed", F.col("failures") == 0).select(
        *REPORT_COLUMNS
    )


# ---- audits ---------------------------------------------------------------------------------


def delivered_without_payment(stg_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Orders with status exactly 'delivered' that no payment row names (0.00 is a payment)."""
    delivered = (
        stg_orders.where(F.col("order_status") == "delivered").select("order_id").distinct()
    )
    return delivered.join(stg_payments.select("order_id"), "order_id", "left_anti")


def duplicate_review_ids(stg_reviews: DataFrame) -> DataFrame:
    """Review ids on two or more rows (identical repeats included) and their distinct orders."""
    return (
        stg_reviews.groupBy("review_id")
        .agg(
            F.count(F.lit(1)).alias("review_rows"),
            F.count_distinct("order_id").alias("orders"),
        )
        .where(F.col("review_rows") >= 2)
    )


# (child table, child column, parent table, parent key) for the referential checks.
RELATIONS: list[tuple[str, str, str, str]] = [
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("shop_orders", "customer_id", "order_customers", "customer_id"),
]


def orphan_references(raw: dict[str, DataFrame]) -> DataFrame:
    """Non-null references with no parent row, with the number of child rows carrying each.

    Child rows are counted per key (a partial aggregate) before the anti join, so only one row
    per key and partition is shuffled however hot a key is.
    """
    parts = []
    for child, column, parent, key in RELATIONS:
        counts = (
            raw[child]
            .where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("missing_key"))
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
        parents = raw[parent].select(F.col(key).alias("missing_key"))
        parts.append(
            counts.join(parents, "missing_key", "left_anti").select(
                F.lit(f"{child}.{column}").alias("relation"), "missing_key", "row_count"
            )
        )
    return _union(parts)


def order_timeline_anomalies(stg_orders: DataFrame) -> DataFrame:
    """(order_id, anomaly) pairs where lifecycle times or status contradict each other."""
    purchased = F.col("purchased_at")
    approved = F.col("approved_at")
    carrier = F.col("delivered_to_carrier_at")
    received = F.col("delivered_to_customer_at")
    status = F.col("order_status")
    rules = [
        ("approved_before_purchase", approved < purchased),
        ("carrier_before_approval", carrier < approved),
        ("delivered_before_carrier", received < carrier),
        ("delivered_before_purchase", received < purchased),
        ("delivered_without_delivery_time", (status == "delivered") & received.isNull()),
        ("canceled_with_delivery_time", (status == "canceled") & received.isNotNull()),
    ]
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return (
        stg_orders.dropDuplicates(["order_id"])
        .select("order_id", F.explode(F.filter(flagged, lambda x: x.isNotNull())).alias("anomaly"))
    )


def row_digest_columns(df: DataFrame, text_columns: tuple[str, ...] = ()) -> list:
    """Columns identifying a row: long text columns are replaced by their SHA-256 digest."""
    return [
        F.sha2(F.col(c), 256).alias(c) if c in text_columns else F.col(c) for c in df.columns
    ]


def repeated_rows(table_name: str, df: DataFrame, text_columns: tuple[str, ...] = ()) -> DataFrame:
    """Rows, distinct rows and rows repeating another row exactly, for one table.

    Rows are grouped on every column (null equals null) with a partial aggregate, so a heavily
    repeated row collapses on the map side.
    """
    per_row = df.select(*row_digest_columns(df, text_columns)).groupBy(*df.columns).agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_row.agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("row_count", F.lit(0).cast("bigint")).alias("row_count"),
        "distinct_rows",
        (F.coalesce("row_count", F.lit(0).cast("bigint")) - F.col("distinct_rows")).alias(
            "repeated_rows"
        ),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def column_fill(model: DataFrame, name: str, kind: str, description: str) -> DataFrame:
    """One row per column of ``model``: its place, type, description and number of filled rows.

    All columns are counted in one pass; empty text counts as filled.
    """
    facts = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(field.metadata.get("comment", "")).alias("column_description"),
            F.count(F.col(f"`{field.name}`")).alias("filled_rows"),
        )
        for position, field in enumerate(model.schema.fields, 1)
    ]
    counted = model.agg(F.count(F.lit(1)).alias("row_count"), F.array(*facts).alias("facts"))
    return counted.select("row_count", F.inline("facts")).select(
        F.lit(name).alias("model"),
        F.lit(kind).alias("kind"),
        F.lit(description).alias("model_description"),
        "column_name",
        "position",
        "data_type",
        "column_description",
        "row_count",
        "filled_rows",
    )
