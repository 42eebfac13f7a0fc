"""Customer value analysis: signup cohorts, spending tier migration and month-over-month revenue changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    months_between,
    sequence,
    when,
    zeroifnull,
)

from shoplens.functions.dates import Period, month_of
from shoplens.functions.nulls import all_not_null
from shoplens.functions.numbers import as_double, safe_divide
from shoplens.operators.sales import line_sales, filter_sold_lines
from shoplens.primitives.joins import lookup
from shoplens.primitives.ordering import quantile_scores
from shoplens.sources.workspace import materialize

COHORT_MONTH_KEYS = ["cohort_month", "activity_month"]


def signup_cohorts(customers: DataFrame) -> DataFrame:
    """Return each customer's ``cohort_month``: the month of their earliest non-null signup date."""
    signups = customers.filter(all_not_null("customer_id", "signup_date"))
    return signups.groupBy("customer_id").agg(
        month_of(F.min("signup_date")).alias("cohort_month")
    )


def monthly_spending(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``revenue`` per non-null customer id for each ``activity_month`` with a purchase."""
    sales = line_sales(
        purchases.filter(all_not_null("customer_id", "purchase_date")), products
    )
    month = month_of("purchase_date").alias("activity_month")
    return sales.groupBy("customer_id", month).agg(F.sum("revenue").alias("revenue"))


def signup_cohort_retention(
    customers: DataFrame, purchases: DataFrame, period: Period
) -> DataFrame:
    """Return the share of each signup cohort that purchased in each month of ``period``, from signup onward."""
    cohorts = signup_cohorts(customers)
    active_months = (
        filter_sold_lines(purchases)
        .filter(period.holds("purchase_date"))
        .select("customer_id", month_of("purchase_date").alias("activity_month"))
        .distinct()
    )
    buyer_counts = (
        lookup(active_months, cohorts, "customer_id")
        .groupBy(COHORT_MONTH_KEYS)
        .agg(count("*").alias("buyers"))
    )
    return (
        _cohort_months(cohorts, period)
        .join(buyer_counts, COHORT_MONTH_KEYS, "left")
        .withColumn("buyers", zeroifnull("buyers"))
        .withColumn("retention", safe_divide("buyers", "cohort_size"))
    )


def cohort_value_curves(
    customers: DataFrame, purchases: DataFrame, products: DataFrame, period: Period
) -> DataFrame:
    """Return monthly revenue and cumulative revenue per customer for each cohort that signed up in ``period``.

    Unlike all-time value, ``value_per_customer`` allows older and newer cohorts to be compared at the same age.
    """
    cohorts = signup_cohorts(customers).filter(period.holds("cohort_month"))
    spending = monthly_spending(
        purchases.filter(period.holds("purchase_date")), products
    )
    cohort_revenue = (
        spending.join(cohorts, "customer_id")
        .groupBy(COHORT_MONTH_KEYS)
        .agg(F.sum("revenue").alias("revenue"))
    )
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy("cohort_month").orderBy("activity_month")
    )
    return (
        _cohort_months(cohorts, period)
        .join(cohort_revenue, COHORT_MONTH_KEYS, "left")
        .withColumn("revenue", zeroifnull("revenue"))
        .withColumns(
            {
                "revenue": as_double("revenue"),
                "value_per_customer": safe_divide(cumulative_revenue, "cohort_size"),
            }
        )
    )


def value_tier_migration(
    purchases: DataFrame, products: DataFrame, period: Period, tiers: int = 5
) -> DataFrame:
    """Count customers per spending tier transition between the preceding months and ``period``.

    Both periods cover the same number of calendar months. Buyers in each are split into ``tiers`` quantiles, with
    tier 1 spending the least; tier 0 means no purchases in that period.
    """
    in_period = period.holds("purchase_date")
    combined_period = Period(period.previous_months().first, period.last)
    lines = purchases.filter(
        all_not_null("customer_id") & combined_period.holds("purchase_date")
    )
    spending = materialize(
        line_sales(lines, products)
        .groupBy("customer_id")
        .agg(
            F.sum(when(~in_period, col("revenue"))).alias("before"),
            F.sum(when(in_period, col("revenue"))).alias("after"),
        )
    )
    scores = quantile_scores(
        spending, {"tier_before": col("before"), "tier_after": col("after")}, tiers
    )
    return (
        spending.groupBy(
            *(zeroifnull(score).alias(name) for name, score in scores.items())
        )
        .agg(
            count("*").alias("customers"),
            zeroifnull(F.sum("before")).cast("double").alias("revenue_before"),
            zeroifnull(F.sum("after")).cast("double").alias("revenue_after"),
        )
        .withColumn(
            "share_of_tier",
            safe_divide(
                "customers", F.sum("customers").over(Window.partitionBy("tier_before"))
            ),
        )
    )


def revenue_bridge(
    purchases: DataFrame, products: DataFrame, period: Period
) -> DataFrame:
    """Break down the month-over-month revenue change by customer ``movement``, excluding null customer ids.

    A customer is ``new`` in their first purchase month, ``returning`` after one or more inactive months and ``lost``
    in the first inactive month. Consecutive active months are ``expansion``, ``contraction`` or ``steady``. Summing
    ``revenue_change`` over a month's movements gives its revenue minus the previous month's.
    """
    month = col("activity_month")
    revenue = col("revenue")
    customer_window = Window.partitionBy("customer_id").orderBy(month)
    is_retained = lag(month).over(customer_window) == add_months(month, -1)
    churns_next_month = (
        ~lead(month).over(customer_window).eqNullSafe(add_months(month, 1))
    )
    change = revenue - when(is_retained, lag(revenue).over(customer_window)).otherwise(
        0
    )
    movement = (
        when(is_retained.isNull(), "new")
        .when(~is_retained, "returning")
        .when(change > 0, "expansion")
        .when(change < 0, "contraction")
        .otherwise("steady")
    )
    is_churn_row = col("months_later") == 1
    return (
        monthly_spending(
            purchases.filter(col("purchase_date") <= period.last), products
        )
        .withColumns(
            {"movement": movement, "change": change, "leaves": churns_next_month}
        )
        .withColumn(
            "months_later", explode(sequence(lit(0), col("leaves").cast("int")))
        )
        .groupBy(
            add_months(month, "months_later").alias("sales_month"),
            when(is_churn_row, "lost").otherwise(col("movement")).alias("movement"),
        )
        .agg(
            count("*").alias("customers"),
            F.sum(when(is_churn_row, -revenue).otherwise(col("change")))
            .cast("double")
            .alias("revenue_change"),
        )
        .filter(period.holds("sales_month"))
    )


def _cohort_months(cohorts: DataFrame, period: Period) -> DataFrame:
    months_since = (
        months_between("activity_month", "cohort_month")
        .cast("int")
        .alias("months_since")
    )
    return (
        cohorts.groupBy("cohort_month")
        .agg(count("*").alias("cohort_size"))
        .withColumn("activity_month", explode(period.month_starts()))
        .filter(col("activity_month") >= col("cohort_month"))
        .select(*COHORT_MONTH_KEYS, months_since, "cohort_size")
    )
