"""Hand-worked example: small made-up inputs and the mart rows worked out by hand.

The rows exercise the easy-to-miss semantics: a payment-type tie, a delivery crossing midnight,
delivery on the promised day after midnight (late) and exactly at it (on time), fractional
review means, a review without a score, a review id shared by two orders, an untranslated and a
missing category, a customer with no order, independent city/state maxima, and seller revenue
counted once per line.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row

from compare import assert_same_rows, spark_rows
from emporium.operators import analytics, marts, quality, rollups, staging
from emporium.schemas import RAW_SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


def D(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def frame(spark, table: str, rows: list[dict]):
    schema = RAW_SCHEMAS[table]
    full = [Row(**{f.name: r.get(f.name) for f in schema.fields}) for r in rows]
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def example(spark):
    # Made-up marketplace rows for the test.
    orders = [
        ("o1", "c1", "delivered", "2018-01-01 23:59", "2018-01-02 00:01", "2018-01-10 00:00"),
        ("o2", "c2", "delivered", "2018-01-01 10:00", "2018-01-10 09:00", "2018-01-10 00:00"),
        ("o3", "c3", "delivered", "2018-01-05 08:00", None, "2018-01-20 00:00"),
        ("o4", "c4", "canceled", "2018-02-01 00:00", "2018-02-04 00:00", "2018-02-04 00:00"),
        ("o5", "c5", "created", "2018-02-02 12:00", None, "2018-02-20 00:00"),
    ]
    raw = {
        "shop_orders": frame(
            spark,
            "shop_orders",
            [
                {
                    "order_id": o,
                    "customer_id": c,
                    "order_status": s,
                    "order_purchase_timestamp": ts(p),
                    "order_delivered_customer_date": ts(d) if d else None,
                    "order_estimated_delivery_date": ts(e),
                }
                for o, c, s, p, d, e in orders
            ],
        ),
        "order_customers": frame(
            spark,
            "order_customers",
            [
                {"customer_id": c, "customer_unique_id": u, "customer_city": city, "customer_state": st}
                for c, u, city, st in [
                    ("c1", "u1", "santos", "SP"),
                    ("c2", "u2", "recife", "PE"),
                    ("c3", "u3", "natal", "RN"),
                    ("c4", "u1", "vitoria", "ES"),
                    ("c5", "u3", "natal", "RN"),
                    ("c6", "u4", "belem", "PA"),
                ]
            ],
        ),
        "order_items": frame(
            spark,
            "order_items",
            [
                {"order_id": o, "order_item_id": i, "product_id": p, "seller_id": s,
                 "price": D(price), "freight_value": D(freight)}
                for o, i, p, s, price, freight in [
                    ("o1", 1, "p1", "s1", 40, 5),
                    ("o1", 2, "p1", "s1", 40, 5),
                    ("o1", 3, "p2", "s2", 8, 2),
                    ("o2", 1, "p1", "s1", 40, 7),
                    ("o3", 1, "p2", "s2", 8, 3),
                    ("o4", 1, "p2", "s3", 20, 4),
                ]
            ],
        ),
        "order_payments": frame(
            spark,
            "order_payments",
            [
                {"order_id": o, "payment_sequential": n, "payment_type": t,
                 "payment_installments": i, "payment_value": D(v)}
                for o, n, t, i, v in [
                    ("o1", 1, "credit_card", 3, 80),
                    ("o1", 2, "voucher", 1, 10),
                    ("o1", 3, "voucher", 1, 10),
                    ("o4", 1, "voucher", 1, 12),
                    ("o4", 2, "boleto", 1, 12),
                ]
            ],
        ),
        "order_reviews": frame(
            spark,
            "order_reviews",
            [
                {"review_id": r, "order_id": o, "review_score": s,
                 "review_creation_date": ts("2018-03-01 00:00")}
                for r, o, s in [("r1", "o1", 5), ("r2", "o1", 4), ("r3", "o2", 3), ("r3", "o4", 3), ("r4", "o3", None)]
            ],
        ),
        "products": frame(
            spark,
            "products",
            [
                {"product_id": "p1", "product_category_name": "beleza_saude"},
                {"product_id": "p2", "product_category_name": "sem_traducao"},
                {"product_id": "p3", "product_category_name": None},
            ],
        ),
        "sellers": frame(
            spark,
            "sellers",
            [
                {"seller_id": s, "seller_city": c, "seller_state": st, "seller_zip_code_prefix": "01037"}
                for s, c, st in [("s1", "santos", "SP"), ("s2", "recife", "PE"), ("s3", "natal", "RN")]
            ],
        ),
        "category_translation": frame(
            spark,
            "category_translation",
            [{"product_category_name": "beleza_saude", "product_category_name_english": "health_beauty"}],
        ),
    }
    staged = staging.stage_all(raw)
    fct = marts.fct_orders(
        staged["stg_orders"], staged["stg_order_payments"], staged["stg_order_items"], staged["stg_order_reviews"]
    )
    return raw, staged, fct


def test_fct_orders(example):
    _, _, fct = example
    got = spark_rows(
        fct.select("order_id", "total_amount", "total_freight", "payment_type", "installments",
                   "review_score", "has_review", "delivery_days", "is_late_delivery", "is_delivered")
    )
    assert_same_rows(
        got,
        [
            ("o1", D(100), D(12), "voucher", 5, 4.5, True, 1, False, True),
            ("o2", None, D(7), None, None, 3.0, True, 9, True, True),
            ("o3", None, D(3), None, None, None, True, None, False, True),
            ("o4", D(24), D(4), "boleto", 2, 3.0, True, 3, False, False),
            ("o5", None, None, None, None, None, False, None, False, False),
        ],
        "fct_orders",
    )


def test_daily_revenue(example):
    _, _, fct = example
    assert_same_rows(
        spark_rows(marts.fct_daily_revenue(fct)),
        [
            (dt.date(2018, 1, 1), D(100), 2, 100.0, D(19)),
            (dt.date(2018, 1, 5), None, 1, None, D(3)),
        ],
        "daily",
    )


def test_dim_customers(example):
    _, staged, fct = example
    got = spark_rows(
        marts.dim_customers(staged["stg_customers"], fct).select(
            "customer_unique_id", "city", "state", "total_orders", "total_spend",
            "avg_review_score", "customer_lifetime_days")
    )
    assert_same_rows(
        got,
        [
            ("u1", "vitoria", "SP", 2, D(124), 3.75, 31),
            ("u2", "recife", "PE", 1, None, 3.0, 0),
            ("u3", "natal", "RN", 2, None, None, 28),
            ("u4", "belem", "PA", 0, None, None, None),
        ],
        "dim_customers",
    )


def test_dim_products(example):
    raw, staged, fct = example
    got = spark_rows(
        marts.dim_products(staged["stg_products"], raw["category_translation"], staged["stg_order_items"], fct)
        .select("product_id", "category_name_en", "total_orders", "avg_review_score")
    )
    assert_same_rows(
        got,
        [("p1", "health_beauty", 2, 4.0), ("p2", None, 3, 3.75), ("p3", None, 0, None)],
        "dim_products",
    )


def test_dim_sellers(example):
    _, staged, fct = example
    got = spark_rows(
        marts.dim_sellers(staged["stg_sellers"], staged["stg_order_items"], fct).select(
            "seller_id", "total_revenue", "total_orders", "avg_delivery_days",
            "on_time_delivery_rate", "avg_review_score")
    )
    assert_same_rows(
        got,
        [
            ("s1", D(200), 2, 11 / 3, 2 / 3, 4.0),
            ("s2", D(100), 2, 1.0, 1.0, 4.5),
            ("s3", D(0), 0, None, None, None),
        ],
        "dim_sellers",
    )


def test_checks_on_the_example(example):
    raw, staged, fct = example
    models = {
        **staged,
        "fct_orders": fct,
        "fct_daily_revenue": marts.fct_daily_revenue(fct),
        "dim_customers": marts.dim_customers(staged["stg_customers"], fct),
        "dim_products": marts.dim_products(
            staged["stg_products"], raw["category_translation"], staged["stg_order_items"], fct
        ),
        "dim_sellers": marts.dim_sellers(staged["stg_sellers"], staged["stg_order_items"], fct),
    }
    report = quality.quality_report(models).collect()
    assert len(report) == 57 and all(r.passed for r in report)
    dup_reviews = quality.duplicates(staged["stg_order_reviews"], "review_id").collect()
    assert [(r.review_id, r.occurrences) for r in dup_reviews] == [("r3", 2)]
    unpaid = quality.delivered_without_payment(staged["stg_orders"], staged["stg_order_payments"])
    assert sorted(r.order_id for r in unpaid.collect()) == ["o2", "o3"]


def test_rollups(example):
    _, staged, fct = example
    payments = rollups.payments_by_order(staged["stg_order_payments"])
    assert_same_rows(spark_rows(payments), [("o1", D(100), 5, "voucher"), ("o4", D(24), 2, "boleto")], "payments")
    freight = rollups.freight_by_order(staged["stg_order_items"])
    assert_same_rows(spark_rows(freight), [("o1", D(12)), ("o2", D(7)), ("o3", D(3)), ("o4", D(4))], "freight")
    march = ts("2018-03-01 00:00")
    reviews = rollups.reviews_by_order(staged["stg_order_reviews"])
    expected = [("o1", 4.5, march, True), ("o2", 3.0, march, True), ("o3", None, march, True), ("o4", 3.0, march, True)]
    assert_same_rows(spark_rows(reviews), expected, "reviews")


def test_repeat_purchases(example):
    _, staged, fct = example
    people = marts.dim_customers(staged["stg_customers"], fct)
    found = analytics.repeat_purchase_interval(fct, staged["stg_customers"], people)
    assert_same_rows(spark_rows(found), [("SP", 1, 1, 31.0, 31.0), ("RN", 1, 1, 28.0, 28.0)], "intervals")


def test_reconciliation(example):
    raw, _, _ = example
    found = analytics.order_payment_reconciliation(raw["shop_orders"], raw["order_items"], raw["order_payments"])
    expected = [
        ("o1", True, "delivered", D(100), D(100), D(0)),
        ("o2", True, "delivered", D(47), None, D(-47)),
        ("o3", True, "delivered", D(11), None, D(-11)),
        ("o4", True, "canceled", D(24), D(24), D(0)),
        ("o5", True, "created", None, None, None),
    ]
    assert_same_rows(spark_rows(found), expected, "reconciliation")


def test_causes_of_late_deliveries(example):
    _, staged, _ = example
    found = analytics.late_delivery_causes(rollups.distinct_orders(staged["stg_orders"]), staged["stg_order_items"])
    assert_same_rows(spark_rows(found), [(dt.date(2018, 1, 1), "unknown", 1, 0.0)], "causes")
