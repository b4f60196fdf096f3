"""What held when: address periods, a seller's record as of each purchase, orders on their way.

One person or seller may hold a large share of all orders. Rows are therefore compared within a day
first, and only one row per day takes part in what spans days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.exprs import share, wall_clock_as_instant
from emporium.functions.text import folded
from emporium.operators.rollups import distinct_reviews


def customer_address_history(orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """One row per person and unbroken run of orders from one address, with its start and end.

    ``orders`` has no repeated order; those without a customer record are left out. Spellings that
    differ in case, accents or outer spaces are one address, a missing city or state equals only
    another missing one. ``city`` and ``state`` are those of the period's first order.
    """
    records = stg_customers.select(
        "customer_id",
        "customer_unique_id",
        F.struct("city", "state").alias("spelled"),
        F.struct(folded("city").alias("city"), folded("state").alias("state")).alias("address"),
    )
    order = F.struct("purchased_at", "order_id")
    rows = (
        orders.select("customer_id", "purchased_at", "order_id")
        .join(records, "customer_id")
        .select("customer_unique_id", F.to_date("purchased_at").alias("day"), order.alias("order"), "spelled", "address")
    )
    in_day = Window.partitionBy("customer_unique_id", "day").orderBy("order")
    placed = rows.withColumns({"place": F.row_number().over(in_day), "previous": F.lag("address").over(in_day)})
    days = rows.groupBy("customer_unique_id", "day").agg(
        F.count(F.lit(1)).alias("orders"), F.max_by("address", "order").alias("address")
    )
    by_day = Window.partitionBy("customer_unique_id").orderBy("day")
    everything = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    days = days.select(
        "customer_unique_id",
        "day",
        F.lag("address").over(by_day).alias("day_before"),
        (F.sum("orders").over(by_day) - F.col("orders")).alias("orders_before"),
        F.sum("orders").over(everything).alias("total_orders"),
    )
    may_start = placed.where((F.col("place") == 1) | ~F.col("previous").eqNullSafe(F.col("address")))
    starts = may_start.join(days, ["customer_unique_id", "day"]).where(
        (F.col("place") > 1) | ~F.col("day_before").eqNullSafe(F.col("address"))
    )
    by_start = Window.partitionBy("customer_unique_id").orderBy("order")
    place = F.col("orders_before") + F.col("place")
    return starts.select(
        "customer_unique_id",
        F.row_number().over(by_start).alias("period"),
        "spelled.city",
        "spelled.state",
        F.col("order.purchased_at").alias("valid_from"),
        F.lead("order.purchased_at").over(by_start).alias("valid_to"),
        (F.coalesce(F.lead(place).over(by_start), F.col("total_orders") + 1) - place).alias("orders"),
    )


COUNTED = ("orders", "received", "late", "scored", "score")


def _event(at: Column, order_id: Column | None = None, **counts: Column) -> Column:
    """Something that became known of a seller at a time: the counts and sums that it adds to."""
    parts = {"at": at, "order_id": F.lit(None).cast("string") if order_id is None else order_id}
    parts |= {name: counts.get(name, F.lit(0)).cast("bigint") for name in COUNTED}
    return F.named_struct(*[c for name, part in parts.items() for c in (F.lit(name), part)])


def seller_record_at_purchase(stg_items: DataFrame, fct: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """Per order and seller: the seller's orders, late share and reviews known before the purchase.

    An earlier order counts from its purchase on, its delivery from when it was received, a review from
    when it was answered. What happens at the time of purchase or later can't change the row.
    """
    reviews = (
        distinct_reviews(stg_reviews)
        .where(F.col("review_score").isNotNull() & F.col("review_answered_at").isNotNull())
        .groupBy("order_id")
        .agg(F.collect_list(F.struct("review_answered_at", "review_score")).alias("reviews"))
    )
    sellers = stg_items.groupBy("order_id").agg(F.collect_set("seller_id").alias("sellers"))
    purchased, received = F.col("purchased_at"), F.col("delivered_to_customer_at")
    one = F.lit(1)
    # Export errors put some deliveries and reviews before the purchase; they are known from it on.
    of_order = F.array(
        _event(purchased, order_id=F.col("order_id"), orders=one),
        F.when(
            received.isNotNull(),
            _event(F.greatest(purchased, received), received=one, late=F.col("is_late_delivery")),
        ),
    )
    of_reviews = F.transform(
        "reviews", lambda r: _event(F.greatest(purchased, r["review_answered_at"]), scored=one, score=r["review_score"])
    )
    known = F.array_compact(F.flatten(F.array_compact(F.array(of_order, of_reviews))))
    events = (
        fct.select("order_id", "purchased_at", "delivered_to_customer_at", "is_late_delivery")
        .join(sellers, "order_id")
        .join(reviews, "order_id", "left")
        .select(F.explode("sellers").alias("seller_id"), known.alias("known"))
        .select("seller_id", F.inline("known"))
        .withColumn("day", F.to_date("at"))
    )
    micros = F.unix_micros(wall_clock_as_instant("at"))
    earlier_that_day = Window.partitionBy("seller_id", "day").orderBy(micros).rangeBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("seller_id", "day").agg(*[F.sum(c).alias(c) for c in COUNTED])
    earlier_days = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("seller_id", "day", *[F.sum(c).over(earlier_days).alias(f"{c}_before") for c in COUNTED])
    that_day = events.select("seller_id", "day", "order_id", "at", *[F.sum(c).over(earlier_that_day).alias(c) for c in COUNTED])
    rows = that_day.where(F.col("order_id").isNotNull()).join(days, ["seller_id", "day"])
    n = {c: F.coalesce(c, F.lit(0)) + F.coalesce(f"{c}_before", F.lit(0)) for c in COUNTED}
    return rows.select(
        "order_id",
        "seller_id",
        F.col("at").alias("purchased_at"),
        n["orders"].alias("earlier_orders"),
        n["received"].alias("received_orders"),
        share(n["late"], n["received"]).alias("late_share"),
        n["scored"].alias("scored_reviews"),
        share(n["score"], n["scored"]).alias("avg_review_score"),
    )


def orders_in_transit_by_day(orders: DataFrame) -> DataFrame:
    """Per calendar day: orders handed to the carrier, on their way at its end, and overdue.

    ``orders`` has no repeated order. Each order adds one where it sets out and takes one away where it
    arrives; running sums over the days, one row each, give the orders on their way.
    """
    handed, received = F.to_date("delivered_to_carrier_at"), F.to_date("delivered_to_customer_at")
    overdue_from = F.greatest(handed, F.to_date("estimated_delivery_at"))

    def change(day: Column, **by: int) -> Column:
        names = ("handed_over", "in_transit", "overdue", "never_received")
        return F.struct(day.alias("day"), *[F.lit(by.get(n, 0)).cast("bigint").alias(n) for n in names])

    changes = F.array(
        change(handed, handed_over=1),
        F.when(received.isNull(), change(handed, never_received=1)),
        F.when(received > handed, change(handed, in_transit=1)),
        F.when(received > handed, change(received, in_transit=-1)),
        F.when(received > overdue_from, change(overdue_from, overdue=1)),
        F.when(received > overdue_from, change(received, overdue=-1)),
    )
    per_day = (
        orders.where(F.col("delivered_to_carrier_at").isNotNull())
        .select(F.inline(F.array_compact(changes)))
        .groupBy("day")
        .agg(*[F.sum(c).alias(c) for c in ("handed_over", "in_transit", "overdue", "never_received")])
    )
    by_day = Window.orderBy("day")
    running = [F.sum(c).over(by_day).alias(c) for c in ("in_transit", "overdue", "never_received")]
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.col("day"))
    spans = per_day.select(F.col("day").alias("start"), until.alias("until"), "handed_over", *running)
    # Days on which nothing changes repeat the counts of the day before.
    return spans.select("*", F.explode(F.sequence("start", "until")).alias("day")).select(
        "day",
        F.when(F.col("day") == F.col("start"), F.col("handed_over")).otherwise(F.lit(0).cast("bigint")).alias("handed_over"),
        "in_transit",
        "overdue",
        "never_received",
    )
