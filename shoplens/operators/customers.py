"""Customer behaviour analytics: profiles, RFM scores and repurchase intervals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    element_at,
    lit,
    size,
    sort_array,
    struct,
    zip_with,
)

from shoplens.functions.nulls import all_not_null
from shoplens.functions.numbers import as_double, cast_column_to_double
from shoplens.operators.conversion import buying_days
from shoplens.operators.sales import customer_sales, line_sales, sum_measures
from shoplens.primitives.ordering import quantile_scores
from shoplens.sources.workspace import materialize


def customer_profile(
    customers: DataFrame, products: DataFrame, purchases: DataFrame, browsing: DataFrame
) -> DataFrame:
    """Return one row of purchase and browsing metrics per id in ``customers``, with zeros and nulls if inactive."""
    purchase_stats = (
        line_sales(purchases.filter(all_not_null("customer_id")), products)
        .groupBy("customer_id")
        .agg(
            *sum_measures(),
            count_distinct("purchase_id").alias("baskets"),
            F.min("purchase_date").alias("first_purchase"),
            F.max("purchase_date").alias("last_purchase"),
        )
    )
    top_categories = (
        customer_sales(purchases, products.filter(all_not_null("category")), "category")
        .groupBy("customer_id")
        .agg(F.min(struct(-col("units"), "category"))["category"].alias("top_category"))
    )
    view_stats = browsing.groupBy("customer_id").agg(
        count("*").alias("views"),
        count_distinct("session_id").alias("sessions"),
        F.max("view_timestamp").alias("last_view"),
    )
    profile = (
        customers.filter(all_not_null("customer_id")).select("customer_id").distinct()
    )
    for stats in (purchase_stats, top_categories, view_stats):
        profile = profile.join(stats, "customer_id", "left")
    return profile.select(
        *(
            "customer_id",
            "baskets",
            "units",
            as_double("revenue"),
            "first_purchase",
            "last_purchase",
        ),
        *("top_category", "views", "sessions", "last_view"),
    ).fillna(0, ["baskets", "units", "revenue", "views", "sessions"])


def compute_rfm_measures(
    purchases: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Return each buyer's days since last purchase, basket count and revenue, using sales up to ``as_of``."""
    lines = purchases.filter(
        all_not_null("customer_id") & (col("purchase_date") <= as_of)
    )
    return (
        line_sales(lines, products)
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("purchase_date")).alias("recency_days"),
            count_distinct("purchase_id").alias("frequency"),
            F.sum("revenue").alias("monetary"),
        )
    )


def rfm_scores(
    purchases: DataFrame, products: DataFrame, as_of: date, num_quantiles: int = 5
) -> DataFrame:
    """Score each RFM measure from 1 to ``num_quantiles``, by the exact fraction of buyers who rank strictly lower."""
    rfm = materialize(compute_rfm_measures(purchases, products, as_of))
    ranking_exprs = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    return cast_column_to_double(
        rfm.withColumns(quantile_scores(rfm, ranking_exprs, num_quantiles)), "monetary"
    )


def buy_again_reminders(
    purchases: DataFrame, as_of: date, min_purchase_days: int = 3
) -> DataFrame:
    """Estimate each repurchase date as the last purchase date plus the median interval between purchases.

    Only customer-product pairs with at least ``min_purchase_days`` distinct purchase dates are included.
    """
    if min_purchase_days < 2:
        raise ValueError(
            f"a gap takes two buying days, got a minimum of {min_purchase_days}"
        )
    dates = col("buying_days")
    num_intervals = size(dates) - 1
    intervals = zip_with(
        F.slice(dates, 2, num_intervals), F.slice(dates, 1, num_intervals), datediff
    )
    return (
        buying_days(purchases.filter(col("purchase_date") <= as_of))
        .filter(size(dates) >= min_purchase_days)
        .select(
            "customer_id",
            "product_id",
            size(dates).cast("long").alias("purchase_days"),
            array_max(dates).alias("last_purchase"),
            element_at(
                sort_array(intervals), ceil(num_intervals / 2).cast("int")
            ).alias("typical_gap"),
        )
        .withColumn("due_date", date_add("last_purchase", "typical_gap"))
        .withColumn("is_due", col("due_date") <= as_of)
    )
