"""Period-over-period trends in product views."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    lit,
    sequence,
    when,
)

from shoplens.functions.dates import Period, day_of
from shoplens.functions.nulls import all_not_null
from shoplens.functions.numbers import safe_divide
from shoplens.primitives.lanes import task_count
from shoplens.primitives.ordering import top_k

TREND_DAYS = 7


def product_views_in_window(browsing: DataFrame, period: Period) -> DataFrame:
    """Count each product's views in a period."""
    return (
        browsing.filter(period.holds("view_timestamp"))
        .groupBy("product_id")
        .agg(count("*").alias("views"))
    )


def trending_order() -> list[Column]:
    """Return the sort order for trending products: largest view increase first, then product id."""
    return [desc("view_difference"), asc("product_id")]


def trending_products(
    browsing: DataFrame,
    products: DataFrame,
    days: int = TREND_DAYS,
    as_of: date | None = None,
) -> DataFrame:
    """Return :func:`view_trends`, sorted by descending view increase."""
    return view_trends(browsing, products, days, as_of).orderBy(trending_order())


def view_trends(
    browsing: DataFrame,
    products: DataFrame,
    days: int = TREND_DAYS,
    as_of: date | None = None,
) -> DataFrame:
    """Compare each product's views in the ``days`` up to ``as_of`` (default: today) with the preceding ``days``.

    Products viewed in either period are left-joined to the catalogue, so unmatched ones have null attributes.
    ``growth_rate`` is a fraction, or null if the previous period has no views.
    """
    recent = Period.days_ending(as_of or date.today(), days)
    is_recent = recent.holds("view_timestamp")
    counts = (
        browsing.filter(
            Period(recent.previous().first, recent.last).holds("view_timestamp")
        )
        .groupBy("product_id")
        .agg(
            count_if(is_recent).alias("views_recent"),
            count_if(~is_recent).alias("views_past"),
        )
    )
    enriched = counts.join(
        products.select("product_id", "product_name", "category", "price"),
        "product_id",
        "left",
    )
    return _with_growth(enriched)


def trending_history(
    browsing: DataFrame, period: Period, days: int = TREND_DAYS, top_n: int = 10
) -> DataFrame:
    """Rank the ``top_n`` products by view increase as of each day in a period.

    The aggregation keeps up to one row per product and day, so the partition count scales with the viewed products.
    """
    scan_period = Period(period.first - timedelta(2 * days - 1), period.last)
    views = browsing.filter(
        all_not_null("product_id") & scan_period.holds("view_timestamp")
    )
    daily_counts = views.groupBy(
        "product_id", day_of("view_timestamp").alias("day")
    ).count()
    num_partitions = task_count(
        browsing.sparkSession,
        views.select("product_id").distinct().count() * period.days,
    )
    is_recent = col("age") < days
    counts = (
        # Repartition while there is still one row per product and day, to avoid shuffling the exploded rows.
        daily_counts.repartition(num_partitions, "product_id")
        .withColumn("age", explode(sequence(lit(0), lit(2 * days - 1))))
        .withColumn("as_of", date_add("day", "age"))
        .filter(period.holds("as_of"))
        .groupBy("product_id", "as_of")
        .agg(
            F.sum(when(is_recent, col("count")).otherwise(0)).alias("views_recent"),
            F.sum(when(is_recent, 0).otherwise(col("count"))).alias("views_past"),
        )
    )
    trending = _with_growth(counts).filter(col("view_difference") > 0)
    return top_k(trending, ["as_of"], trending_order(), top_n).select(
        "as_of",
        "rank",
        "product_id",
        "views_recent",
        "views_past",
        "view_difference",
        "growth_rate",
    )


def _with_growth(counts: DataFrame) -> DataFrame:
    difference = col("views_recent") - col("views_past")
    return counts.withColumns(
        {
            "view_difference": difference,
            "growth_rate": safe_divide(difference, "views_past"),
        }
    )
