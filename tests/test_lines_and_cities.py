"""Order lines with their payments, cities with many spellings, revenue classes and what a refresh changed."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from compare import assert_same_rows, spark_rows
from emporium.functions.text import fold
from emporium.operators import analytics, changes, marts
from emporium.plans import warehouse
from emporium.plans.models import WarehouseModels
from emporium.sources.raw import read_raw_tables


@pytest.fixture(params=["mid", "odd"])
def data_dir(request, mid_dir):
    return mid_dir if request.param == "mid" else request.getfixturevalue("odd_dir")


# ---- order lines -----------------------------------------------------------------------------


def test_parts_by_hand(spark):
    # Made-up orders: cents left over, lines without value, an unpaid order and an unknown one.
    items = [("a", 1, 1, 0), ("a", 2, 1, 0), ("a", 3, 1, 0), ("b", 1, 0, 0), ("b", 2, 0, 0), ("c", 1, 5, 1), ("d", 1, 5, 1), ("e", 2, 3, 0), ("e", 1, 1, 0)]
    items = [(o, n, "p", "s", Decimal(p), Decimal(f)) for o, n, p, f in items]
    orders = [("a", "c1", 100), ("b", "c1", 5), ("c", None, None), ("e", "c2", 1001)]
    orders = [(o, c, "delivered", dt.datetime(2018, 1, 1), None if t is None else Decimal(t) / 100) for o, c, t in orders]
    found = marts.fct_order_items(
        spark.createDataFrame(items, "order_id string, order_item_id int, product_id string, seller_id string, price decimal(18,2), freight_value decimal(18,2)"),
        spark.createDataFrame(orders, "order_id string, customer_id string, order_status string, purchased_at timestamp_ntz, total_amount decimal(28,2)"),
        spark.createDataFrame([("c1", "u")], "customer_id string, customer_unique_id string"),
    )
    parts = {(r.order_id, r.order_item_id): r.paid_amount and int(r.paid_amount * 100) for r in found.collect()}
    assert parts == {
        ("a", 1): 34, ("a", 2): 33, ("a", 3): 33, ("b", 1): 3, ("b", 2): 2,
        ("c", 1): None, ("d", 1): None, ("e", 1): 251, ("e", 2): 750,
    }
    assert {r.order_id: r.customer_unique_id for r in found.collect()} == {"a": "u", "b": "u", "c": None, "d": None, "e": None}


def test_lines_add_up_to_their_orders(spark, duck_cache, data_dir):
    rows = warehouse.fct_order_items(spark, data_dir).collect()
    con = duck_cache(data_dir)
    assert len(rows) == con.execute("SELECT count(*) FROM order_items").fetchone()[0]
    totals = dict(con.execute("SELECT order_id, total_amount FROM fct_orders").fetchall())
    lines = defaultdict(list)
    for r in rows:
        lines[r.order_id].append(r)
    for order_id, own in lines.items():
        total = totals.get(order_id)
        if total is None:
            assert all(r.paid_amount is None for r in own)
            continue
        assert sum(r.paid_amount for r in own) == total
        value = sum(r.price + r.freight_value for r in own)
        assert all(abs(r.paid_amount - total * (r.price + r.freight_value) / value) < Decimal("0.01") for r in own if value)


# ---- cities ----------------------------------------------------------------------------------


def test_cities_equal_a_plain_count(spark, duck_cache, data_dir):
    con = duck_cache(data_dir)
    people = con.execute(
        """SELECT c.city, c.state, c.customer_unique_id, f.order_id, f.total_amount
           FROM stg_customers c LEFT JOIN fct_orders f ON f.customer_id = c.customer_id AND f.is_delivered"""
    ).fetchall()
    records = con.execute("SELECT city, state, 0 FROM stg_customers UNION ALL SELECT city, state, 1 FROM stg_sellers").fetchall()

    def key(city, state):
        return (fold(state or ""), fold(city or ""))

    spelled, sellers = defaultdict(Counter), Counter()
    for city, state, seller in records:
        spelled[key(city, state)][city] += 1
        sellers[key(city, state)] += seller
    unique, orders, revenue = defaultdict(set), Counter(), defaultdict(list)
    for city, state, person, order_id, amount in people:
        unique[key(city, state)].add(person)
        orders[key(city, state)] += order_id is not None
        revenue[key(city, state)] += [] if amount is None else [amount]
    expected = [
        (*k, min(n, key=lambda c: (-n[c], c)), len(n), len(unique[k]), sellers[k], orders[k], sum(revenue[k]) if revenue[k] else None)
        for k, n in spelled.items()
        if all(k)
    ]
    assert_same_rows(spark_rows(warehouse.dim_cities(spark, data_dir)), expected, "cities")


# ---- revenue classes -------------------------------------------------------------------------


def classes(spark, prices: dict[str, int]) -> list[tuple]:
    items = spark.createDataFrame([("o", p, Decimal(x)) for p, x in prices.items()], "order_id string, product_id string, price decimal(18,2)")
    orders = spark.createDataFrame([("o", "delivered")], "order_id string, order_status string")
    found = analytics.product_abc_classes(items, orders).orderBy("revenue_rank").collect()
    return [(r.product_id, r.revenue_rank, r.running_share, r.abc_class) for r in found]


def test_the_product_that_crosses_a_limit_is_in_the_better_class(spark):
    found = classes(spark, {"a": 79, "c": 8, "b": 8, "d": 3, "e": 2})
    assert found == [("a", 1, 0.79, "A"), ("b", 2, 0.87, "A"), ("c", 3, 0.95, "B"), ("d", 4, 0.98, "C"), ("e", 5, 1.0, "C")]


def test_without_revenue_all_products_are_in_the_last_class(spark):
    assert classes(spark, {"b": 0, "a": 0}) == [("a", 1, None, "C"), ("b", 2, None, "C")]


# ---- refresh ---------------------------------------------------------------------------------


def test_changes_by_hand(spark):
    nan = float("nan")
    schema = "id string, text string, mean double"
    before = [("a", "x", 1.0), ("b", None, None), ("c", "x", 3.0), ("d", "x", nan), ("e", "x", 1.0), ("f", "x", 0.0), (None, "x", 1.0)]
    after = [("a", "x", 1.0 + 1e-12), ("b", None, None), ("c", "x", 3.1), ("d", "x", nan), ("f", "x", None), ("g", "x", 1.0), (None, "X", 1.0)]
    found = changes.row_changes(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema), "id")
    assert spark_rows(found) == [(1, 1, 3, 3)]


def test_a_refresh_from_the_same_export_changes_nothing(spark, small_dir):
    raw = read_raw_tables(spark, small_dir)
    first = warehouse.build_warehouse(spark, raw, "refreshed")
    rows = {m: df.count() for m, df in first.items()}
    again = {r.mart: tuple(r)[1:] for r in warehouse.refresh_changes(spark, raw, "refreshed").collect()}
    assert again == {m: (0, 0, 0, n) for m, n in rows.items()}
    # Without one seller and all reviews.
    seller = raw["sellers"].first().seller_id
    fewer = {**raw, "sellers": raw["sellers"].where(f"seller_id <> '{seller}'"), "order_reviews": raw["order_reviews"].limit(0)}
    changed = {r.mart: r for r in warehouse.refresh_changes(spark, fewer, "refreshed").collect()}
    assert changed["dim_sellers"].removed_rows == 1 and changed["dim_sellers"].added_rows == 0
    scored = WarehouseModels(spark, small_dir).fct_orders.where("has_review").count()
    assert changed["fct_orders"].changed_rows == scored
    assert changed["fct_daily_revenue"].unchanged_rows == rows["fct_daily_revenue"]


def test_the_first_build_adds_every_row(spark, small_dir):
    found = warehouse.refresh_changes(spark, read_raw_tables(spark, small_dir), "first_build").collect()
    assert all(r.added_rows > 0 and r.removed_rows == r.changed_rows == r.unchanged_rows == 0 for r in found)
