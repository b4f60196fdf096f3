"""Business metrics against their reference SQL, on regular and odd data."""

from __future__ import annotations

import pytest

from compare import assert_matches_sql, assert_same_rows
from emporium.plans import metrics as m

NAMES = [
    "revenue_by_day",
    "revenue_by_week",
    "revenue_by_month",
    "avg_order_value",
    "avg_order_value_by_month",
    "seller_on_time_rate",
    "delivery_time_by_seller",
    "delivery_time_by_state",
    "delivery_time_by_category",
    "customer_lifetime_value",
    "top_categories_by_revenue",
    "review_distribution_by_status",
    "review_distribution_by_seller",
    "review_distribution_by_category",
    "late_delivery_rate_by_month",
    "repeat_customer_rate",
    "freight_share",
    "freight_share_delivered",
]


@pytest.mark.parametrize("which", ["mid", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, duck_cache, mid_dir, odd_dir, which, name):
    data_dir = mid_dir if which == "mid" else odd_dir
    job = getattr(m, name)
    sql = getattr(m, f"{name.upper()}_SQL")
    assert_matches_sql(job(spark, data_dir), duck_cache(data_dir), sql, name)


def test_weeks_start_on_monday(spark, mid_dir):
    weeks = m.revenue_by_week(spark, mid_dir)
    assert weeks.where("dayofweek(period_start) != 2").count() == 0


def test_week_and_day_totals_agree(spark, mid_dir):
    day = m.revenue_by_day(spark, mid_dir).agg({"total_revenue": "sum"}).first()[0]
    week = m.revenue_by_week(spark, mid_dir).agg({"total_revenue": "sum"}).first()[0]
    assert day == week


def test_top_categories_ranks(spark, mid_dir):
    rows = m.top_categories_by_revenue(spark, mid_dir).orderBy("revenue_rank").collect()
    assert [r.revenue_rank for r in rows] == list(range(1, len(rows) + 1))
    assert len(rows) <= 10


def test_stored_marts_give_the_same_metrics(spark, small_dir):
    stored = m.metrics_from_stored_marts(spark, small_dir)
    assert stored.columns == ["metric", "segment", "review_score", "measure", "value"]
    for job in m.MARTS_METRICS:
        fresh = m.as_measures(job(spark, small_dir), job.__name__).collect()
        assert_same_rows(stored.where(f"metric = '{job.__name__}'").collect(), fresh, job.__name__)
