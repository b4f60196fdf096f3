"""Reports over time, distance and text: against reference SQL, plain Python and rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import defaultdict
from decimal import Decimal
from itertools import groupby

import pytest

from compare import assert_matches_sql, assert_same_rows, spark_rows
from emporium.operators import comments, features, forecast, places, timelines
from emporium.plans import reports
from emporium.plans.models import WarehouseModels

SQL_JOBS = ["nearest_seller_by_category", "product_abc_classes", "seller_record_at_purchase", "orders_in_transit_by_day", "revenue_by_state_category_month", "freight_by_distance_band"]


def at(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


@pytest.mark.parametrize("which", ["mid", "odd"])
@pytest.mark.parametrize("name", SQL_JOBS)
def test_matches_reference_sql(spark, duck_cache, mid_dir, odd_dir, which, name):
    data_dir = mid_dir if which == "mid" else odd_dir
    con = duck_cache(data_dir)
    con.execute(f"CREATE OR REPLACE VIEW geolocation AS SELECT * FROM read_parquet('{data_dir}/geolocation.parquet')")
    assert_matches_sql(getattr(reports, name)(spark, data_dir), con, getattr(reports, f"{name.upper()}_SQL"), name)


def plain(text: str | None) -> str | None:
    if text is None:
        return None
    marks = ("Mn", "Mc", "Me")
    return "".join(c for c in unicodedata.normalize("NFD", text.lower()) if unicodedata.category(c) not in marks).strip()


# ---- address history -------------------------------------------------------------------------


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_address_history_equals_a_walk_through_each_persons_orders(spark, duck_cache, mid_dir, odd_dir, which):
    data_dir = mid_dir if which == "mid" else odd_dir
    orders = duck_cache(data_dir).execute(
        """SELECT c.customer_unique_id, o.purchased_at, o.order_id, c.city, c.state
           FROM unique_orders o JOIN stg_customers c USING (customer_id) ORDER BY 1, 2, 3"""
    ).fetchall()
    expected = []
    for person, own in groupby(orders, lambda o: o[0]):
        periods = [list(run) for _, run in groupby(own, lambda o: (plain(o[3]), plain(o[4])))]
        ends = [p[0][1] for p in periods[1:]] + [None]
        for k, (period, end) in enumerate(zip(periods, ends, strict=True), 1):
            expected.append((person, k, period[0][3], period[0][4], period[0][1], end, len(period)))
    assert_same_rows(spark_rows(reports.customer_address_history(spark, data_dir)), expected, "address history")


def test_address_history_by_hand(spark):
    # Made-up orders of one person: two spellings of a city, a move and a return within a day, and a
    # record without a city, which is an address of its own.
    orders = [
        ("a", "c1", at("2018-01-01 08:00")), ("b", "c2", at("2018-01-02 08:00")), ("c", "c3", at("2018-01-02 09:00")),
        ("d", "c1", at("2018-01-02 10:00")), ("e", "c4", at("2018-03-01 00:00")), ("f", "c4", at("2018-03-02 00:00")),
        ("g", "none", at("2018-03-03 00:00")),
    ]
    records = [("c1", "u", "São Tomé", "SP"), ("c2", "u", "sao tome ", "sp"), ("c3", "u", "recife", "PE"), ("c4", "u", None, "PE")]
    found = timelines.customer_address_history(
        spark.createDataFrame(orders, "order_id string, customer_id string, purchased_at timestamp_ntz"),
        spark.createDataFrame(records, "customer_id string, customer_unique_id string, city string, state string"),
    )
    assert_same_rows(
        spark_rows(found),
        [
            ("u", 1, "São Tomé", "SP", at("2018-01-01 08:00"), at("2018-01-02 09:00"), 2),
            ("u", 2, "recife", "PE", at("2018-01-02 09:00"), at("2018-01-02 10:00"), 1),
            ("u", 3, "São Tomé", "SP", at("2018-01-02 10:00"), at("2018-03-01 00:00"), 1),
            ("u", 4, None, "PE", at("2018-03-01 00:00"), None, 2),
        ],
    )


# ---- distance --------------------------------------------------------------------------------


def test_a_prefix_lies_at_the_medians_of_its_valid_points(spark):
    nan = float("nan")
    points = [("1", 10.0, 20.0), ("1", 10.0, 20.0), ("1", 12.0, 26.0), ("1", 95.0, 0.0), ("1", None, 1.0), ("1", nan, 1.0), ("2", 0.0, 181.0)]
    df = spark.createDataFrame(points, "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double")
    assert spark_rows(places.prefix_places(df)) == [("1", 11.0, 23.0)]


def test_great_circle(spark):
    df = spark.sql(
        """SELECT named_struct('latitude', a, 'longitude', b) AS x, named_struct('latitude', c, 'longitude', d) AS y
           FROM VALUES (0D, 0D, 0D, 180D), (90D, 0D, 0D, 77D), (5D, 6D, 5D, 6D), (-23.55D, -46.63D, -22.91D, -43.17D), (1D, 1D, NULL, 1D) AS t(a, b, c, d)"""
    )
    quarter = 6371 * 3.141592653589793 / 2
    *distances, unknown = [r[0] for r in df.select(places.great_circle_km("x", "y")).collect()]
    assert unknown is None and distances == pytest.approx([2 * quarter, quarter, 0, 361], abs=1)


# ---- words -----------------------------------------------------------------------------------


def test_words_by_hand(spark):
    # Made-up reviews: accents, composed and decomposed, line breaks, digits, emoji, a repeated row.
    rows = [
        ("r1", "o1", 5, "Ótimo", "otimo\r\nproduto2x 😀bom", None, None),
        ("r1", "o1", 5, "Ótimo", "otimo\r\nproduto2x 😀bom", None, None),
        ("r1", "o2", 1, None, "ÓTIMO, não", None, None),
        ("r2", "o3", None, "bom", "bom", None, None),
        ("r3", "o3", 4, None, None, None, None),
        ("r4", "o3", 4, "", " 12 ", None, None),
        ("r5", "o4", 2, "re", "ruim", None, None),
    ]
    schema = """review_id string, order_id string, review_score int, review_comment_title string,
        review_comment_message string, review_created_at timestamp_ntz, review_answered_at timestamp_ntz"""
    assert_same_rows(
        spark_rows(comments.review_comment_words(spark.createDataFrame(rows, schema))),
        [("otimo", 2, 2, 3.0), ("produto", 1, 1, 5.0), ("x", 1, 1, 5.0), ("bom", 2, 1, 5.0), ("nao", 1, 1, 1.0), ("re", 1, 1, 2.0), ("ruim", 1, 1, 2.0)],
    )


def test_words_equal_a_plain_count(spark, duck_cache, odd_dir):
    reviews = duck_cache(odd_dir).execute("SELECT review_comment_title, review_comment_message, review_score FROM unique_reviews").fetchall()
    scores = defaultdict(list)
    for title, message, score in reviews:
        letters = [c if unicodedata.category(c)[0] == "L" else " " for c in f"{plain(title or '')} {plain(message or '')}"]
        for word in set("".join(letters).split()):
            scores[word].append(score)
    expected = []
    for word, found in scores.items():
        known = [s for s in found if s is not None]
        expected.append((word, len(found), len(known), sum(known) / len(known) if known else None))
    assert_same_rows(spark_rows(reports.review_comment_words(spark, odd_dir)), expected, "words")


# ---- forecast --------------------------------------------------------------------------------


def daily(spark, revenue: dict[dt.date, float]):
    rows = [(day, None if r is None else Decimal(f"{r:.2f}")) for day, r in revenue.items()]
    return spark.createDataFrame(rows, "order_date date, total_revenue decimal(38,2)")


def weekly_series(days: int) -> dict[dt.date, float]:
    """Made-up revenue with a weekly pattern and a fixed disturbance."""
    first = dt.date(2018, 1, 1)
    return {first + dt.timedelta(k): 1000 + 300 * (k % 7) + 170 * ((k * 37) % 11 - 5) for k in range(days)}


def test_forecast_beats_repeating_the_last_week(spark):
    series = weekly_series(200)
    rows = sorted(forecast.daily_revenue_forecast(daily(spark, series)).collect())
    last = max(series)
    assert [r.order_date for r in rows] == [last + dt.timedelta(k) for k in range(-27, 29)]
    tested = [r for r in rows if r.is_backtest]
    assert [float(r.actual_revenue) for r in tested] == [series[r.order_date] for r in tested]
    assert all(r.actual_revenue is None for r in rows if not r.is_backtest)
    cut = tested[0].order_date
    repeated = [series[cut - dt.timedelta(7 - k % 7)] for k in range(28)]
    error = sum((series[r.order_date] - r.forecast_revenue) ** 2 for r in tested)
    assert error < sum((series[r.order_date] - x) ** 2 for r, x in zip(tested, repeated, strict=True))


def test_later_revenue_does_not_change_the_backtest(spark):
    series = weekly_series(150)
    changed = {day: r if day <= max(series) - dt.timedelta(28) else 9 * r for day, r in series.items()}
    a, b = (
        {r.order_date: r.forecast_revenue for r in forecast.daily_revenue_forecast(daily(spark, s)).collect() if r.is_backtest}
        for s in (series, changed)
    )
    assert a == b and len(a) == 28


def test_forecast_of_short_and_empty_series(spark):
    day = dt.date(2018, 5, 5)
    rows = forecast.daily_revenue_forecast(daily(spark, {day: None, day - dt.timedelta(3): 70})).collect()
    assert len(rows) == 56 and all(r.forecast_revenue >= 0 for r in rows)
    assert sum(r.actual_revenue for r in rows if r.is_backtest) == 70
    assert forecast.daily_revenue_forecast(daily(spark, {day: 1}).limit(0)).collect() == []


# ---- seller record ---------------------------------------------------------------------------


def test_later_reviews_do_not_change_the_features_of_an_order(spark, mid_dir):
    from pyspark.sql import functions as F

    m = WarehouseModels(spark, mid_dir)
    cut = F.lit("2018-01-01").cast("timestamp_ntz")
    late = m.reviews.withColumn("review_score", F.when(F.col("review_answered_at") >= cut, 1).otherwise(F.col("review_score")))
    before = m.fct_orders.where(F.col("purchased_at") < cut).select("order_id")
    history = [c for c in features.review_score_features(m.items, m.fct_orders, m.reviews).columns if c.startswith("seller_")]
    a, b = (
        features.review_score_features(m.items, m.fct_orders, r).join(before, "order_id", "left_semi").select("order_id", *history)
        for r in (m.reviews, late)
    )
    assert_same_rows(spark_rows(a), spark_rows(b))
