"""Approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
)

from shoplens.functions.dates import Period, day_of, month_of, week_of
from shoplens.functions.nulls import all_not_null
from shoplens.operators.products import product_categories
from shoplens.primitives.crowded import fan_out

# 2^14 one-byte registers: at most 16 kB per sketch, with a standard error below one percent.
REACH_PRECISION = 14
# Each week's partial sketches are first merged into this many buckets, so that no single task reads them all.
MERGE_BUCKETS = 256


def daily_reach_sketches(
    browsing: DataFrame, products: DataFrame, period: Period
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of identified viewers per category and day. Accepts raw tables."""
    views = browsing.filter(
        all_not_null("customer_id") & period.holds("view_timestamp")
    )
    return (
        fan_out(views, product_categories(products), "product_id")
        .groupBy("category", day_of("view_timestamp").alias("view_date"))
        .agg(hll_sketch_agg("customer_id", REACH_PRECISION).alias("sketch"))
    )


def category_reach(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct ``viewers`` per category and month. A null in either marks a total."""
    return (
        sketches.withColumn("view_month", month_of("view_date"))
        .cube("category", "view_month")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("viewers"))
    )


def clv_percentiles(buyers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate percentiles 1 to 99 of revenue per buyer, with a relative rank error of at most ``1 / accuracy``."""
    probabilities = [percent / 100 for percent in range(1, 100)]
    estimates = percentile_approx(
        col("revenue_generated").cast("double"), probabilities, accuracy
    )
    return (
        buyers.agg(count("*").alias("buyers"), estimates.alias("estimates"))
        .select("buyers", posexplode("estimates").alias("place", "revenue"))
        .select((col("place") + 1).alias("percent"), "buyers", "revenue")
    )


def most_viewed(
    browsing: DataFrame, period: Period, inverse_support: int = 1000
) -> DataFrame:
    """Find each week's heavy hitters: products with at least ``1 / inverse_support`` of its views.

    A frequent-items sketch with ``11 * inverse_support`` counters has an error below 25% of that threshold. Filtering
    at 75% of the threshold therefore gives no false negatives, and no false positives below 50% of it.
    """
    merge_bucket = (spark_partition_id() % MERGE_BUCKETS).alias("lane")
    sketch = call_function(
        "approx_top_k_accumulate", "product_id", lit(11 * inverse_support)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", "sketch", lit(11 * inverse_support)
    )
    weekly = (
        browsing.filter(all_not_null("product_id") & period.holds("view_timestamp"))
        .select(
            "product_id", week_of("view_timestamp").alias("week_start"), merge_bucket
        )
        .groupBy("week_start", "lane")
        .agg(count("*").alias("views"), sketch.alias("sketch"))
        .groupBy("week_start")
        .agg(
            F.sum("views").alias("week_views"),
            call_function(
                "approx_top_k_estimate", merged_sketch, lit(2 * inverse_support)
            ).alias("leaders"),
        )
    )
    return weekly.select(
        "week_start", inline("leaders").alias("product_id", "views"), "week_views"
    ).filter(col("views") * (4 * inverse_support) >= col("week_views") * 3)
