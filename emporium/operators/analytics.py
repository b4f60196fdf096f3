"""Analytics over the marts: seller scorecards, geography, cohorts, payments, categories,
review handling, shipping deadlines, attribute completeness, RFM, sketches and baskets.

Counts of distinct orders per segment are computed as two-level aggregations: first to one row
per (segment, order), then to the segment. Both levels aggregate partially before their
shuffle, so a hot seller or product is collapsed on the map side and no distinct-aggregate
expansion is needed when several measures are computed at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.exprs import (
    SCORE_SCALE,
    calendar_day_diff,
    integral_mean,
    money_mean,
    month_start,
    share,
)
from emporium.operators.rollups import distinct_orders, distinct_payments, distinct_reviews


def seller_monthly_scorecard(stg_items: DataFrame, fct: DataFrame) -> DataFrame:
    """Per seller and purchase month, over delivered orders: orders, lines, item revenue,
    freight, late orders and the order-weighted on-time rate."""
    delivered = fct.where(F.col("is_delivered")).select(
        "order_id", month_start("purchased_at").alias("month_start"), "is_late_delivery"
    )
    per_order = (
        stg_items.select("order_id", "seller_id", "price", "freight_value")
        .join(delivered, "order_id", "inner")
        .groupBy("seller_id", "month_start", "order_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("price").alias("item_revenue"),
            F.sum("freight_value").alias("freight"),
            F.max("is_late_delivery").alias("late"),
        )
    )
    return (
        per_order.groupBy("seller_id", "month_start")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum("item_revenue").cast("decimal(28,2)").alias("item_revenue"),
            F.sum("freight").cast("decimal(28,2)").alias("freight"),
            F.count_if("late").alias("late_orders"),
        )
        .withColumn("on_time_rate", F.lit(1.0) - share(F.col("late_orders"), F.col("orders")))
    )


def customer_state_revenue(fct: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Per customer state: orders, delivered orders, delivered revenue and distinct people."""
    people = stg_customers.select("customer_id", "customer_unique_id", "state")
    return (
        fct.select("customer_id", "total_amount", "is_delivered")
        .join(people, "customer_id", "left")
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("is_delivered")).alias("delivered_orders"),
            F.sum(F.when(F.col("is_delivered"), F.col("total_amount")))
            .cast("decimal(38,2)")
            .alias("delivered_revenue"),
            F.count_distinct("customer_unique_id").alias("customers"),
        )
    )


def _person_orders(fct: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Orders with the person behind them; orders without a customer record are dropped."""
    people = stg_customers.select("customer_id", "customer_unique_id")
    return fct.join(people, "customer_id", "inner")


def cohort_retention_by_month(fct: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """People by month of first purchase, active in each later month they order.

    Activity is first reduced to distinct (person, month) rows, so the per-person window that
    finds the cohort sees at most one row per month however many orders a person places.
    """
    active = (
        _person_orders(fct.select("customer_id", "purchased_at"), stg_customers)
        .select("customer_unique_id", month_start("purchased_at").alias("active_month"))
        .distinct()
    )
    cohort = F.min("active_month").over(Window.partitionBy("customer_unique_id"))
    months_since = (
        (F.year("active_month") - F.year("cohort_month")) * 12
        + F.month("active_month")
        - F.month("cohort_month")
    ).cast("int")
    counts = (
        active.withColumn("cohort_month", cohort)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    # Every person is active in their cohort month, so the cohort size is the month-0 count.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return counts.withColumn("cohort_size", size)


def payment_mix_by_month(stg_payments: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Payments, orders and value per purchase month and payment type."""
    orders = distinct_orders(stg_orders).select(
        "order_id", month_start("purchased_at").alias("month_start")
    )
    per_order = (
        distinct_payments(stg_payments)
        .join(orders, "order_id", "inner")
        .groupBy("month_start", "payment_type", "order_id")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("payment_value"))
    )
    return per_order.groupBy("month_start", "payment_type").agg(
        F.sum("payments").cast("bigint").alias("payments"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("payment_value").cast("decimal(28,2)").alias("payment_value"),
    )


def installment_distribution(stg_payments: DataFrame) -> DataFrame:
    """Payments, total and mean value per payment type and number of installments."""
    return (
        distinct_payments(stg_payments)
        .groupBy("payment_type", F.col("installments").alias("payment_installments"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("payment_value").alias("total_value"),
            money_mean("payment_value").alias("avg_value"),
        )
    )


def category_revenue_by_month(
    stg_items: DataFrame, stg_orders: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Lines, orders and line revenue per purchase month and English category, every status."""
    orders = distinct_orders(stg_orders).select(
        "order_id", month_start("purchased_at").alias("month_start")
    )
    categories = dim_products.select("product_id", "category_name_en")
    per_order = (
        stg_items.select("order_id", "product_id", "price")
        .join(orders, "order_id", "inner")
        .join(categories, "product_id", "left")
        .groupBy("month_start", "category_name_en", "order_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("item_revenue"))
    )
    return per_order.groupBy("month_start", "category_name_en").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("item_revenue").cast("decimal(28,2)").alias("item_revenue"),
    )


def seller_to_customer_state_flow(
    fct: DataFrame, stg_items: DataFrame, stg_sellers: DataFrame, stg_customers: DataFrame
) -> DataFrame:
    """Delivered orders and mean delivery days per (seller state, customer state) pair."""
    line_states = (
        stg_items.select("order_id", "seller_id")
        .join(
            stg_sellers.select("seller_id", F.col("state").alias("seller_state")),
            "seller_id",
            "left",
        )
        .select("order_id", "seller_state")
    )
    orders = (
        fct.where(F.col("is_delivered"))
        .select("order_id", "customer_id", "delivery_days")
        .join(
            stg_customers.select("customer_id", F.col("state").alias("customer_state")),
            "customer_id",
            "left",
        )
        .select("order_id", "customer_state", "delivery_days")
    )
    triples = line_states.join(orders, "order_id", "inner").distinct()
    return triples.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        integral_mean("delivery_days").alias("avg_delivery_days"),
    )


def review_response_time(stg_reviews: DataFrame) -> DataFrame:
    """Reviews, answered reviews and mean hours from creation to answer, per review score."""
    seconds = F.timestamp_diff("SECOND", F.col("review_created_at"), F.col("review_answered_at"))
    return (
        distinct_reviews(stg_reviews)
        .withColumn("response_seconds", seconds)
        .groupBy("review_score")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("review_answered_at").alias("answered"),
            F.try_divide(
                F.sum("response_seconds").cast("double"),
                (F.count("response_seconds") * 3600).cast("double"),
            ).alias("avg_response_hours"),
        )
    )


def shipping_limit_breaches_by_seller(stg_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Per seller: lines handed to the carrier strictly after the shipping deadline."""
    orders = distinct_orders(stg_orders).select("order_id", "delivered_to_carrier_at")
    limit_at = F.col("shipping_limit_at")
    carrier_at = F.col("delivered_to_carrier_at")
    return (
        stg_items.select("order_id", "seller_id", "shipping_limit_at")
        .join(orders, "order_id", "inner")
        .groupBy("seller_id")
        .agg(
            F.count_if(limit_at.isNotNull() & carrier_at.isNotNull()).alias("checked_lines"),
            F.count_if(carrier_at > limit_at).alias("late_handovers"),
        )
        .withColumn("breach_rate", share(F.col("late_handovers"), F.col("checked_lines")))
    )


PRODUCT_ATTRIBUTES = [
    "product_category_name",
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
]


def product_attribute_completeness(products: DataFrame) -> DataFrame:
    """Per raw product attribute: missing values, zero values and the missing share.

    One aggregation pass computes every column's counts.
    """
    aggs = [F.count(F.lit(1)).alias("products")]
    for c in PRODUCT_ATTRIBUTES:
        if c == "product_category_name":
            zero = F.lit(0).cast("bigint")
        else:
            zero = F.count_if(F.col(c) == 0)
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__null"), zero.alias(f"{c}__zero")]
    counts = products.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__null").alias("null_count"),
                F.col(f"{c}__zero").alias("zero_count"),
            )
            for c in PRODUCT_ATTRIBUTES
        ]
    )
    return counts.select("products", F.explode(entries).alias("e")).select(
        "e.column_name",
        "e.null_count",
        "e.zero_count",
        share(F.col("e.null_count"), F.col("products")).alias("null_share"),
    )


def customer_rfm(dim_customers: DataFrame, fct: DataFrame) -> DataFrame:
    """Recency (days before the latest purchase date), frequency and monetary value per person.

    The reference date is a scalar subquery over the order fact, evaluated once.
    """
    reference_date = fct.agg(F.max(F.to_date("purchased_at"))).scalar()
    return dim_customers.where(F.col("total_orders") > 0).select(
        "customer_unique_id",
        F.datediff(reference_date, F.to_date("last_order_at")).cast("bigint").alias("recency_days"),
        F.col("total_orders").alias("frequency"),
        F.col("total_spend").alias("monetary"),
    )


def approx_distinct_customers_by_month(
    fct: DataFrame, stg_customers: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """Exact orders and a HyperLogLog++ estimate of distinct people per purchase month.

    The sketch keeps a fixed-size state per month, so no per-person data is shuffled to the
    month's reducer; ``rsd`` 0.01 keeps the estimate well within 5% of the exact count.
    """
    return (
        _person_orders(fct.select("customer_id", "purchased_at"), stg_customers)
        .groupBy(month_start("purchased_at").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.approx_count_distinct("customer_unique_id", rsd).alias("approx_customers"),
        )
    )


def delivery_days_quantiles_by_state(
    fct: DataFrame, stg_customers: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per customer state.

    ``percentile_approx`` keeps a bounded summary per group; with ``accuracy`` 10,000 the rank
    error is at most 0.0001 of the group size.
    """
    days = F.col("delivery_days")
    return (
        fct.select("customer_id", "delivery_days")
        .where(days.isNotNull())
        .join(stg_customers.select("customer_id", "state"), "customer_id", "left")
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.percentile_approx(days, 0.5, accuracy).cast("bigint").alias("p50_days"),
            F.percentile_approx(days, 0.9, accuracy).cast("bigint").alias("p90_days"),
        )
    )


def product_order_counts(stg_items: DataFrame) -> DataFrame:
    """Distinct orders per product, as a two-level aggregation."""
    return (
        stg_items.select("product_id", "order_id")
        .distinct()
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def top_products_by_orders(stg_items: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products in the most distinct orders, ties broken by product id.

    The counts are exact: a distinct (product, order) reduction costs one shuffle of narrow
    rows, less than keeping a distinct-count sketch per product, and an exact count is
    within any allowed error. ``orderBy().limit()`` plans as a per-partition top-k.
    """
    counts = product_order_counts(stg_items)
    return (
        counts.orderBy(F.col("orders").desc(), F.col("product_id").asc())
        .limit(n)
        .select("product_id", F.col("orders").alias("approx_orders"))
    )


def basket_product_pairs(
    stg_items: DataFrame, min_orders: int = 2, chunk_size: int = 256
) -> DataFrame:
    """Pairs of different products bought together in at least ``min_orders`` orders.

    A pair can only reach the threshold if each of its products does, so products in fewer
    than ``min_orders`` orders are removed first (the a-priori rule), and orders left with one
    product are dropped.

    Pairs are formed inside each order without ever giving one task a whole large order: an
    order's products are spread over ``ceil(k / chunk_size)`` hash chunks, every row is copied
    once per chunk of its order, and rows meet on (order, lower chunk, higher chunk). Each join
    key then holds at most the rows of two chunks, and each pair of an order meets in exactly
    one key (the key of its two chunks), where the smaller id is kept on the left. Orders of up
    to ``chunk_size`` products are a single chunk, i.e. a plain self-join.
    """
    order_products = stg_items.select("order_id", "product_id").distinct()
    frequent = (
        order_products.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_orders)
        .select("product_id")
    )
    candidates = order_products.join(frequent, "product_id", "left_semi")
    sizes = (
        candidates.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("k"))
        .where(F.col("k") >= 2)
    )
    chunks = F.ceil(F.col("k") / F.lit(chunk_size)).cast("int")
    baskets = (
        candidates.join(sizes, "order_id", "inner")
        .withColumn("chunks", chunks)
        .withColumn("chunk", F.pmod(F.xxhash64("product_id"), F.col("chunks")).cast("int"))
    )
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other")
    keyed = baskets.select("order_id", "product_id", "chunk", other).select(
        "order_id",
        "product_id",
        "chunk",
        F.least("chunk", "other").alias("lo"),
        F.greatest("chunk", "other").alias("hi"),
    )
    left = keyed.select(
        "order_id",
        "lo",
        "hi",
        F.col("product_id").alias("product_a"),
        F.col("chunk").alias("chunk_a"),
    )
    right = keyed.select(
        "order_id",
        "lo",
        "hi",
        F.col("product_id").alias("product_b"),
        F.col("chunk").alias("chunk_b"),
    )
    own_key = (
        (F.col("chunk_a") == F.col("lo")) & (F.col("chunk_b") == F.col("hi"))
    ) | ((F.col("chunk_a") == F.col("hi")) & (F.col("chunk_b") == F.col("lo")))
    return (
        left.join(right, ["order_id", "lo", "hi"], "inner")
        .where((F.col("product_a") < F.col("product_b")) & own_key)
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )


def delivery_estimate_error_by_state(fct: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """How delivery dates compare with promised dates, per customer state.

    Over delivered orders with a delivery time: orders, orders arriving on an earlier calendar
    day than promised, on the promised day, and late (strictly after the promised time, so a
    delivery on the promised day after midnight is late), and the mean of delivery date minus
    promised date in days (negative is early).
    """
    days = calendar_day_diff("delivered_to_customer_at", "estimated_delivery_at")
    delivered = fct.where(
        F.col("is_delivered") & F.col("delivered_to_customer_at").isNotNull()
    ).select("customer_id", days.alias("days_vs_estimate"), "is_late_delivery")
    return (
        delivered.join(stg_customers.select("customer_id", "state"), "customer_id", "left")
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("days_vs_estimate") < 0).alias("early_orders"),
            F.count_if(F.col("days_vs_estimate") == 0).alias("on_day_orders"),
            F.count_if(F.col("is_late_delivery")).alias("late_orders"),
            integral_mean("days_vs_estimate").alias("avg_days_vs_estimate"),
        )
    )


def seller_review_trend(stg_items: DataFrame, fct: DataFrame) -> DataFrame:
    """Per seller and purchase month: scored orders, their mean review score, and the change
    from the seller's previous month with scored orders.

    Orders count once per seller however many lines they have. Scores are summed exactly per
    (seller, month) first, so the month-over-month window runs over one row per month.
    """
    scored = fct.where(F.col("review_score").isNotNull()).select(
        "order_id",
        month_start("purchased_at").alias("month_start"),
        F.round(F.col("review_score") * F.lit(SCORE_SCALE)).cast("bigint").alias("scaled"),
    )
    monthly = (
        stg_items.select("order_id", "seller_id")
        .distinct()
        .join(scored, "order_id", "inner")
        .groupBy("seller_id", "month_start")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("scaled").alias("scaled_sum"))
        .withColumn(
            "avg_review_score",
            F.col("scaled_sum").cast("double") / (F.col("orders") * F.lit(SCORE_SCALE)),
        )
    )
    previous = F.lag("avg_review_score").over(
        Window.partitionBy("seller_id").orderBy("month_start")
    )
    return (
        monthly.withColumn("previous_score", previous)
        .withColumn("score_change", F.col("avg_review_score") - F.col("previous_score"))
        .select(
            "seller_id",
            "month_start",
            "orders",
            "avg_review_score",
            "previous_score",
            "score_change",
        )
    )


def repeat_purchase_interval(fct: DataFrame, stg_customers: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per state: people with several orders and the days between their consecutive purchases.

    Intervals count calendar days and weigh the same. The median is exact: it needs one count per
    distinct number of days.
    """
    by_person = Window.partitionBy("customer_unique_id").orderBy("purchased_at")
    days = F.datediff(F.to_date("purchased_at"), F.to_date(F.lag("purchased_at").over(by_person)))
    purchases = fct.select("customer_id", "purchased_at").join(
        stg_customers.select("customer_id", "customer_unique_id"), "customer_id"
    )
    per_person = (
        purchases.select("customer_unique_id", days.alias("days"))
        .where(F.col("days").isNotNull())
        .join(dim_customers.select("customer_unique_id", "state"), "customer_unique_id")
    )
    return per_person.groupBy("state").agg(
        F.count_distinct("customer_unique_id").alias("customers"),
        F.count("days").alias("intervals"),
        integral_mean("days").alias("avg_interval_days"),
        F.percentile("days", 0.5).alias("median_interval_days"),
    )


def order_payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Money due and paid per order id of any of the three tables; repeated rows count once."""
    money = "decimal(38,2)"
    due = items.repartition("order_id").dropDuplicates().groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).cast(money).alias("due_amount")
    )
    paid = payments.repartition("order_id").dropDuplicates().groupBy("order_id").agg(
        F.sum("payment_value").cast(money).alias("paid_amount")
    )
    known = orders.groupBy("order_id").agg(F.first("order_status").alias("order_status")).withColumn("has_order", F.lit(True))
    zero = F.lit(0).cast(money)
    difference = F.coalesce("paid_amount", zero) - F.coalesce("due_amount", zero)
    return known.join(due, "order_id", "full").join(paid, "order_id", "full").select(
        "order_id",
        F.coalesce("has_order", F.lit(False)).alias("has_order"),
        "order_status",
        "due_amount",
        "paid_amount",
        F.when(F.coalesce("paid_amount", "due_amount").isNotNull(), difference).cast(money).alias("difference"),
    )


def late_delivery_causes(orders: DataFrame, stg_items: DataFrame) -> DataFrame:
    """Late orders per purchase month, by who held them up; ``orders`` has no repeated order.

    The seller did if the carrier got the order after the deadline of any of its lines.
    """
    deadline = stg_items.groupBy("order_id").agg(F.min("shipping_limit_at").alias("deadline"))
    handed_late = F.col("delivered_to_carrier_at") > F.col("deadline")
    cause = F.when(handed_late.isNull(), "unknown").when(handed_late, "seller").otherwise("carrier")
    days_late = F.datediff(F.to_date("delivered_to_customer_at"), F.to_date("estimated_delivery_at"))
    return (
        orders.where(F.col("delivered_to_customer_at") > F.col("estimated_delivery_at"))
        .join(deadline, "order_id", "left")
        .groupBy(month_start("purchased_at").alias("month_start"), cause.alias("cause"))
        .agg(F.count(F.lit(1)).alias("late_orders"), integral_mean(days_late).alias("avg_days_late"))
    )


def revenue_by_state_category_month(
    stg_items: DataFrame, fct: DataFrame, stg_customers: DataFrame, categories: DataFrame
) -> DataFrame:
    """Delivered line revenue by customer state, category and month, with every subtotal.

    ``categories`` maps ``product_id`` to ``category_name_en``. An order belongs to one state and month
    but may have lines in several categories. One of them is marked, so that where a row sums over
    categories its distinct orders are the marked ones, and all measures are plain sums.
    """
    delivered = fct.where("is_delivered").select("order_id", "customer_id", month_start("purchased_at").alias("month_start"))
    orders = delivered.join(stg_customers.select("customer_id", "state"), "customer_id", "left")
    per_category = (
        stg_items.select("order_id", "product_id", "price", "freight_value")
        .join(categories, "product_id", "left")
        .join(orders, "order_id")
        .groupBy("order_id", "state", "month_start", "category_name_en")
        .agg(F.sum("price").alias("price"), F.sum("freight_value").alias("freight"))
    )
    in_order = Window.partitionBy("order_id").orderBy("category_name_en")
    marked = per_category.withColumn("counts_once", (F.row_number().over(in_order) == 1).cast("bigint"))
    sums_over = {name: F.grouping(name) == 1 for name in ("state", "category_name_en", "month_start")}
    return marked.cube("state", "category_name_en", "month_start").agg(
        sums_over["state"].alias("all_states"),
        sums_over["category_name_en"].alias("all_categories"),
        sums_over["month_start"].alias("all_months"),
        F.sum("price").cast("decimal(28,2)").alias("item_revenue"),
        F.sum("freight").cast("decimal(28,2)").alias("freight"),
        F.when(sums_over["category_name_en"], F.sum("counts_once")).otherwise(F.count(F.lit(1))).alias("orders"),
    )


# Products are ranked within steps of revenue, 1.1% apart.
STEPS_PER_DOUBLING = 64


def product_abc_classes(stg_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Every product with delivered sales: revenue, rank, running share and class.

    Class A are the products with most revenue that together bring in 80%, B those up to 95%; the product
    that crosses a limit still belongs to the better class. ``orders`` has no repeated order.

    No task sees all products in order: each ranks those of similar revenue, and the number and revenue
    of better-selling ones come from sums per step of revenue, of which there are a few thousand.
    """
    delivered = orders.where(F.col("order_status") == "delivered").select("order_id")
    revenue = F.col("item_revenue")
    step = F.signum(revenue) * F.floor(F.log2(F.abs(revenue).cast("double") + 1) * STEPS_PER_DOUBLING)
    products = (
        stg_items.select("order_id", "product_id", "price")
        .join(delivered, "order_id")
        .groupBy("product_id")
        .agg(F.sum("price").cast("decimal(28,2)").alias("item_revenue"))
        .withColumn("step", step.cast("int"))
    )
    better = Window.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    steps = products.groupBy("step").agg(F.count("*").alias("n"), F.sum("item_revenue").alias("revenue"))
    steps = steps.select(
        "step",
        F.coalesce(F.sum("n").over(better), F.lit(0)).alias("products_before"),
        F.coalesce(F.sum("revenue").over(better), F.lit(0)).alias("revenue_before"),
        F.sum("revenue").over(everything).alias("total"),
    )
    ranked = Window.partitionBy("step").orderBy(F.desc("item_revenue"), "product_id")
    up_to = F.col("revenue_before") + F.sum("item_revenue").over(ranked.rowsBetween(Window.unboundedPreceding, 0))
    rows = products.join(steps, "step").select(
        "product_id",
        "item_revenue",
        (F.col("products_before") + F.row_number().over(ranked)).alias("revenue_rank"),
        up_to.alias("running"),
        "total",
    )
    percent_before = (F.col("running") - revenue) * 100
    return rows.select(
        "product_id",
        "item_revenue",
        "revenue_rank",
        share(F.col("running"), F.col("total")).alias("running_share"),
        F.when(percent_before < F.col("total") * 80, "A").when(percent_before < F.col("total") * 95, "B").otherwise("C").alias("abc_class"),
    )
