"""Daily, weekly and monthly active customer metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from shoplens.functions.dates import Period, day_of
from shoplens.functions.nulls import all_not_null
from shoplens.functions.numbers import safe_divide
from shoplens.operators.sales import filter_sold_lines

WEEK, MONTH = 7, 30


def daily_engagement(
    purchases: DataFrame, browsing: DataFrame, period: Period
) -> DataFrame:
    """Count viewers, buyers and daily, weekly and monthly active customers for each day in ``period``.

    Rolling distinct counts are exact without exploding customer-level rows. Each active day starts an interval that
    lasts until the customer's next one; customers are counted by start date and interval length, and only those
    counts are exploded across dates. Accepts raw tables.
    """
    views = browsing.select(
        "customer_id", day_of("view_timestamp").alias("day"), lit(True).alias("is_view")
    )
    sales = filter_sold_lines(purchases).select(
        "customer_id", "purchase_date", lit(False)
    )
    next_active_day = lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    interval_counts = (
        views.union(sales)
        .filter(
            all_not_null("customer_id")
            & Period(period.first - timedelta(MONTH - 1), period.last).holds("day")
        )
        .groupBy("customer_id", "day")
        .agg(
            bool_or("is_view").alias("viewed"), bool_or(~col("is_view")).alias("bought")
        )
        .withColumn("gap", least(datediff(next_active_day, "day"), lit(MONTH)))
        .groupBy("day", "gap", "viewed", "bought")
        .count()
        .withColumn("days_on", explode(sequence(lit(0), col("gap") - 1)))
        .withColumn("activity_date", date_add("day", "days_on"))
    )
    date_spine = purchases.sparkSession.range(period.days).select(
        date_add(lit(period.first), col("id").cast("int")).alias("activity_date")
    )

    def count_active(window_days: int, condition: Column | bool = True) -> Column:
        return zeroifnull(
            F.sum(when((col("days_on") < window_days) & condition, col("count")))
        )

    return (
        interval_counts.filter(period.holds("activity_date"))
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("activity_date")
        .agg(
            count_active(1, col("viewed")).alias("viewers"),
            count_active(1, col("bought")).alias("buyers"),
            count_active(1).alias("daily_active"),
            count_active(WEEK).alias("weekly_active"),
            count_active(MONTH).alias("monthly_active"),
        )
        .withColumn("stickiness", safe_divide("daily_active", "monthly_active"))
    )
