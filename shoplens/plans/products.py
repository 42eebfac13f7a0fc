"""Product sales, page-view and pricing jobs."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.dates import Period
from shoplens.operators import prices, products, sketches, trends
from shoplens.plans.shop import REPORTING_DAY, Shop, quarter_ending, year_ending
from shoplens.sources.parquet import save_dataset


def top_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, top_n: int = 10
) -> DataFrame:
    """Save the ``top_n`` products by units sold."""
    best_sellers = save_dataset(
        products.top_products(*_load_inputs(spark, data_dir), top_n),
        output_dir,
        "top10_products",
    )
    return best_sellers.orderBy(products.best_seller_order()).limit(top_n)


def top_products_per_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, top_n: int = 10
) -> DataFrame:
    """Save the ``top_n`` best sellers in each category."""
    ranked = products.top_products_per_category(*_load_inputs(spark, data_dir), top_n)
    return save_dataset(ranked, output_dir, "top10_per_category")


def category_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's purchase line count and category."""
    return products.category_popularity(*_load_inputs(spark, data_dir))


def category_monthly_revenue(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Report monthly revenue per category for the last twelve months, with growth, share and running total."""
    return products.category_monthly_revenue(
        *_load_inputs(spark, data_dir), year_ending(as_of)
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes by cumulative revenue share: the first 80%, the next 15% and the rest."""
    return products.product_abc_classes(*_load_inputs(spark, data_dir))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unit return rate of each product."""
    return products.product_return_rates(Shop(spark, data_dir).clean("purchases"))


def price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each product's price history with validity intervals."""
    return save_dataset(
        prices.price_history(Shop(spark, data_dir).raw("price_changes")),
        output_dir,
        "price_history",
    )


def price_change_impact(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY, days: int = 14
) -> DataFrame:
    """Report the change in units sold per category in the ``days`` days after the past year's price cuts and rises."""
    shop = Shop(spark, data_dir)
    changes = shop.raw("price_changes")
    return prices.price_change_impact(
        shop.clean("purchases"), shop.raw("products"), changes, year_ending(as_of), days
    )


def product_views_in_window(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Count each product's views in the last seven days."""
    week = Period.days_ending(as_of, trends.TREND_DAYS)
    return trends.product_views_in_window(Shop(spark, data_dir).clean("browsing"), week)


def trending_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DAY,
    days: int = trends.TREND_DAYS,
) -> DataFrame:
    """Compare each product's views in the last ``days`` days with the preceding window and save the result."""
    shop = Shop(spark, data_dir)
    trending = trends.view_trends(
        shop.clean("browsing"), shop.clean("products"), days, as_of
    )
    return save_dataset(trending, output_dir, "trending_products").orderBy(
        trends.trending_order()
    )


def trending_history(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Rank the top ten trending products for each day with a full two-week lookback within the quarter."""
    period = Period(quarter_ending(as_of).eve + timedelta(2 * trends.TREND_DAYS), as_of)
    return trends.trending_history(Shop(spark, data_dir).clean("browsing"), period)


def approx_most_viewed(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Find heavy hitters (products with at least 0.1% of a week's raw views) in bounded memory."""
    return sketches.most_viewed(
        Shop(spark, data_dir).raw("browsing"), quarter_ending(as_of)
    )


def approx_category_reach(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DAY,
) -> DataFrame:
    """Save daily distinct-viewer sketches per category, then merge them to estimate monthly and total reach."""
    shop = Shop(spark, data_dir)
    daily_sketches = sketches.daily_reach_sketches(
        shop.raw("browsing"), shop.raw("products"), quarter_ending(as_of)
    )
    return sketches.category_reach(
        save_dataset(daily_sketches, output_dir, "daily_reach_sketches")
    )


def _load_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [Shop(spark, data_dir).clean(table) for table in ("purchases", "products")]
