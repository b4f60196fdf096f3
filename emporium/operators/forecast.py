"""A forecast of daily revenue, with a backtest that later revenue can't improve.

Each day ahead is the mean of the same weekday over the last few weeks. How many weeks is decided by
how well each choice would have forecast earlier stretches of four weeks. All tables here hold one row
per calendar day and choice, whatever the number of orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 28
#: Weeks that a weekday's mean may go back; 1 repeats the last week.
WEEKS = (1, 2, 4, 8, 12)
#: Earlier stretches of ``HORIZON_DAYS`` on which the choices are compared.
TRIALS = 4


def daily_series(daily: DataFrame) -> DataFrame:
    """``order_date`` and ``revenue`` of every day from the first to the last; 0 where none is known."""
    span = daily.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("order_date"), "last")
    known = daily.select("order_date", F.col("total_revenue").alias("revenue"))
    nothing = F.lit(0).cast("decimal(38,2)")
    return days.join(known, "order_date", "left").withColumn("revenue", F.coalesce("revenue", nothing))


def daily_revenue_forecast(daily: DataFrame) -> DataFrame:
    """Revenue of the last four weeks and the next four, each with what was forecast before it began."""
    series = daily_series(daily)
    # Stretch 0 lies ahead, 1 is the backtest, the others serve to choose the weeks.
    stretches = F.explode(F.sequence(F.lit(0), F.lit(TRIALS + 1))).alias("stretch")
    ahead = (
        series.select("last").distinct()
        .select("last", stretches)
        .withColumn("start", F.date_sub(F.date_add("last", 1), F.col("stretch") * HORIZON_DAYS))
        .select("*", F.explode(F.sequence("start", F.date_add("start", HORIZON_DAYS - 1))).alias("order_date"))
        .withColumn("weeks", F.explode(F.array(*[F.lit(w) for w in WEEKS])))
    )
    past = series.select(F.col("order_date").alias("past_date"), F.col("revenue").cast("double").alias("past_revenue"))
    seen = (
        (F.weekday("order_date") == F.weekday("past_date"))
        & (F.col("past_date") < F.col("start"))
        & (F.col("past_date") >= F.date_sub("start", F.col("weeks") * 7))
    )
    forecasts = (
        ahead.join(past, seen, "left")
        .groupBy("stretch", "weeks", "order_date")
        .agg(F.coalesce(F.avg("past_revenue"), F.lit(0.0)).alias("forecast"))
        .join(series.select("order_date", "revenue"), "order_date", "left")
    )
    error = F.sum((F.col("revenue").cast("double") - F.col("forecast")) ** 2)
    errors = forecasts.where("stretch > 0").groupBy("stretch", "weeks").agg(error.alias("error"))
    # A choice for one stretch looks only at those before it. Without any, more weeks are safer.
    chosen = (
        errors.withColumn("target", F.explode(F.array(F.lit(0), F.lit(1))))
        .where((F.col("stretch") > F.col("target")) & (F.col("stretch") <= F.col("target") + TRIALS))
        .groupBy("target", "weeks")
        .agg(F.sum("error").alias("error"))
        .groupBy("target")
        .agg(F.min_by("weeks", F.struct(F.coalesce("error", F.lit(0.0)), -F.col("weeks"))).alias("chosen"))
    )
    rows = forecasts.join(chosen, (F.col("stretch") == F.col("target")) & (F.col("weeks") == F.col("chosen")))
    return rows.select(
        "order_date",
        (F.col("stretch") == 1).alias("is_backtest"),
        F.when(F.col("stretch") == 1, F.coalesce("revenue", F.lit(0).cast("decimal(38,2)"))).alias("actual_revenue"),
        F.greatest("forecast", F.lit(0.0)).alias("forecast_revenue"),
    )
