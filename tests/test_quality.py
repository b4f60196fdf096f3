"""Data-quality checks against reference SQL, plus injected faults the report must catch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql
from emporium.operators import quality
from emporium.plans import quality as q
from emporium.plans.models import WarehouseModels

NAMES = [
    "dq_unique",
    "dq_not_null",
    "dq_accepted_values",
    "dq_positive_amounts",
    "dq_suite_report",
    "dq_delivered_without_payment",
    "duplicate_review_ids",
    "orphan_references",
    "order_timeline_anomalies",
    "raw_repeated_rows",
]


@pytest.mark.parametrize("which", ["mid", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, duck_cache, mid_dir, odd_dir, which, name):
    data_dir = mid_dir if which == "mid" else odd_dir
    job = getattr(q, name)
    sql = getattr(q, f"{name.upper()}_SQL")
    assert_matches_sql(job(spark, data_dir), duck_cache(data_dir), sql, name)


def test_report_has_57_checks(spark, mid_dir):
    report = q.dq_suite_report(spark, mid_dir)
    assert report.count() == 57
    assert report.select("model", "column_name", "check_name").distinct().count() == 57


def test_report_catches_injected_faults(spark, small_dir):
    models = q.checked_models(WarehouseModels(spark, small_dir))
    sellers = models["stg_sellers"]
    first = sellers.limit(1)
    # Made-up faults for the test: a repeated seller, a seller without a city, an unknown
    # status, and a delivered order paid zero.
    models["stg_sellers"] = sellers.unionByName(first).unionByName(
        first.withColumn("seller_id", F.lit("made-up-seller")).withColumn(
            "city", F.lit(None).cast("string")
        )
    )
    fct = models["fct_orders"]
    models["fct_orders"] = fct.withColumn(
        "order_status",
        F.when(F.col("order_id") == fct.first().order_id, F.lit("lost")).otherwise(
            F.col("order_status")
        ),
    ).withColumn(
        "total_amount",
        F.when(F.col("is_delivered"), F.lit(0).cast("decimal(28,2)")).otherwise(
            F.col("total_amount")
        ),
    )
    report = {
        (r.model, r.column_name, r.check_name): r
        for r in quality.quality_report(models).collect()
    }
    assert not report[("stg_sellers", "seller_id", "unique")].passed
    assert report[("stg_sellers", "city", "not_null")].failures >= 1
    assert not report[("fct_orders", "order_status", "accepted_values")].passed
    assert not report[("fct_orders", "total_amount", "positive_amounts")].passed
    assert report[("dim_products", "product_id", "unique")].passed
