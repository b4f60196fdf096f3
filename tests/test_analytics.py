"""Analytics queries: exact ones against reference SQL, approximate ones against exact counts."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from compare import assert_matches_sql
from emporium.plans import analytics as a

EXACT = [
    "seller_monthly_scorecard",
    "customer_state_revenue",
    "cohort_retention_by_month",
    "payment_mix_by_month",
    "installment_distribution",
    "category_revenue_by_month",
    "seller_to_customer_state_flow",
    "review_response_time",
    "shipping_limit_breaches_by_seller",
    "product_attribute_completeness",
    "customer_rfm",
    "basket_product_pairs",
    "delivery_estimate_error_by_state",
    "seller_review_trend",
]


@pytest.mark.parametrize("which", ["mid", "odd"])
@pytest.mark.parametrize("name", EXACT)
def test_matches_reference_sql(spark, duck_cache, mid_dir, odd_dir, which, name):
    data_dir = mid_dir if which == "mid" else odd_dir
    job = getattr(a, name)
    sql = getattr(a, f"{name.upper()}_SQL")
    assert_matches_sql(job(spark, data_dir), duck_cache(data_dir), sql, name)


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_approx_distinct_customers_within_5_percent(spark, duck_cache, mid_dir, odd_dir, which):
    data_dir = mid_dir if which == "mid" else odd_dir
    exact = {
        r[0]: (r[1], r[2])
        for r in duck_cache(data_dir).execute(a.EXACT_DISTINCT_CUSTOMERS_BY_MONTH_SQL).fetchall()
    }
    rows = a.approx_distinct_customers_by_month(spark, data_dir).collect()
    assert {r.month_start for r in rows} == set(exact)
    for r in rows:
        orders, people = exact[r.month_start]
        assert r.orders == orders
        assert abs(r.approx_customers - people) <= 0.05 * people


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_delivery_quantiles_rank_error(spark, duck_cache, mid_dir, odd_dir, which):
    data_dir = mid_dir if which == "mid" else odd_dir
    groups = defaultdict(list)
    for state, days in duck_cache(data_dir).execute(a.DELIVERY_DAYS_BY_STATE_SQL).fetchall():
        groups[state].append(days)
    rows = a.delivery_days_quantiles_by_state(spark, data_dir).collect()
    assert {r.state for r in rows} == set(groups)
    for r in rows:
        values = sorted(groups[r.state])
        n = len(values)
        assert r.orders == n
        for q, got in ((0.5, r.p50_days), (0.9, r.p90_days)):
            target = math.ceil(q * n)
            # 1-based ranks the returned value occupies among the sorted values
            lo = values.index(got) + 1
            hi = n - values[::-1].index(got)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_top_products_by_orders(spark, duck_cache, mid_dir, odd_dir, which):
    data_dir = mid_dir if which == "mid" else odd_dir
    exact = dict(duck_cache(data_dir).execute(a.PRODUCT_ORDER_COUNTS_SQL).fetchall())
    rows = a.approx_top_products_by_orders(spark, data_dir).collect()
    assert len(rows) == min(20, len(exact))
    kth = sorted(exact.values(), reverse=True)[len(rows) - 1]
    returned = {r.product_id for r in rows}
    for r in rows:
        assert abs(r.approx_orders - exact[r.product_id]) <= 0.02 * exact[r.product_id]
        assert exact[r.product_id] >= 0.95 * kth
    for pid, count in exact.items():
        if count >= 1.05 * kth:
            assert pid in returned


def test_basket_pairs_split_large_orders_exactly(spark):
    from itertools import combinations

    from emporium.operators.analytics import basket_product_pairs

    # Made-up order lines for the test: one very large order (300 products, a repeated line),
    # two medium orders overlapping it, and small orders; chunks of 40 force the split path.
    rows = [("big", f"p{i:03d}") for i in range(300)] + [("big", "p007")]
    rows += [("m1", f"p{i:03d}") for i in range(0, 120, 3)]
    rows += [("m2", f"p{i:03d}") for i in range(0, 200, 5)]
    rows += [("s1", "p001"), ("s1", "p002"), ("s2", "p001"), ("s2", "p002"), ("s3", "x")]
    items = spark.createDataFrame(rows, "order_id string, product_id string")
    expected: dict[tuple[str, str], int] = {}
    baskets: dict[str, set[str]] = {}
    for order, product in rows:
        baskets.setdefault(order, set()).add(product)
    for products in baskets.values():
        for a, b in combinations(sorted(products), 2):
            expected[(a, b)] = expected.get((a, b), 0) + 1
    want = {k: v for k, v in expected.items() if v >= 2}
    got = {
        (r.product_a, r.product_b): r.orders
        for r in basket_product_pairs(items, chunk_size=40).collect()
    }
    assert got == want
