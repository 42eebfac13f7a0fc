"""Customer value and purchase behaviour jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.numbers import cast_column_to_double
from shoplens.operators import (
    customers,
    growth,
    lifetime_value,
    lookalikes,
    prices,
    sketches,
)
from shoplens.plans.shop import REPORTING_DAY, Shop, quarter_ending, year_ending
from shoplens.sources.parquet import save_dataset
from shoplens.sources.workspace import materialize


def customer_lifetime_value(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and save each buyer's lifetime revenue at catalogue prices."""
    return save_dataset(
        cast_column_to_double(
            _compute_customer_clv(spark, data_dir), "revenue_generated"
        ),
        output_dir,
        "revenue_per_customer",
    )


def clv_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all buyers by lifetime value."""
    return cast_column_to_double(
        lifetime_value.clv_rank(materialize(_compute_customer_clv(spark, data_dir))),
        "revenue_generated",
    )


def clv_top_percent(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    percent: float = 5,
) -> DataFrame:
    """Save the top ``percent`` percent of buyers by lifetime value."""
    top_customers = lifetime_value.clv_top_percent(
        materialize(_compute_customer_clv(spark, data_dir)), percent
    )
    return save_dataset(
        cast_column_to_double(top_customers, "revenue_generated"),
        output_dir,
        "top5perc_clv",
    )


def approx_clv_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lifetime value percentiles without ranking the buyers."""
    return sketches.clv_percentiles(_compute_customer_clv(spark, data_dir))


def revenue_at_sale_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's revenue at both purchase-date prices and current catalogue prices."""
    shop = Shop(spark, data_dir)
    return prices.revenue_at_sale_price(
        shop.clean("purchases"), shop.raw("products"), shop.raw("price_changes")
    )


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchase and browsing metrics into one row per customer."""
    shop = Shop(spark, data_dir)
    return customers.customer_profile(
        shop.raw("customers"), *map(shop.clean, ("products", "purchases", "browsing"))
    )


def rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    shop = Shop(spark, data_dir)
    return customers.rfm_scores(shop.clean("purchases"), shop.clean("products"), as_of)


def signup_cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Compute the share of each monthly signup cohort that purchased in each of the last twelve months."""
    shop = Shop(spark, data_dir)
    return growth.signup_cohort_retention(
        shop.raw("customers"), shop.raw("purchases"), year_ending(as_of)
    )


def cohort_value_curves(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Compute cumulative revenue per customer by month for the last twelve monthly signup cohorts."""
    shop = Shop(spark, data_dir)
    purchases = shop.clean("purchases")
    products = shop.clean("products")
    return growth.cohort_value_curves(
        shop.raw("customers"), purchases, products, year_ending(as_of)
    )


def value_tier_migration(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY, tiers: int = 5
) -> DataFrame:
    """Count spending tier transitions between the last two quarters, including customers active in only one."""
    shop = Shop(spark, data_dir)
    return growth.value_tier_migration(
        shop.clean("purchases"), shop.clean("products"), quarter_ending(as_of), tiers
    )


def revenue_bridge(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Break down month-over-month revenue change by new, returning, expanding, contracting and lost customers."""
    shop = Shop(spark, data_dir)
    return growth.revenue_bridge(
        shop.clean("purchases"), shop.clean("products"), year_ending(as_of)
    )


def buy_again_reminders(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Estimate the next purchase date for each product that a customer buys regularly."""
    return customers.buy_again_reminders(Shop(spark, data_dir).raw("purchases"), as_of)


def approx_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer pairs whose purchased products have a Jaccard similarity of at least 0.5, for lookalike offers."""
    return lookalikes.find_similar_customers(Shop(spark, data_dir).raw("purchases"))


def _compute_customer_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return lifetime_value.customer_lifetime_value(
        *map(shop.clean, ("purchases", "products", "customers"))
    )
