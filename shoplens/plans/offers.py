"""Rule-based product recommendation jobs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.dates import day_of
from shoplens.functions.nulls import all_not_null
from shoplens.incremental.served_offers import ServedOffers
from shoplens.operators import blended_offers, browsing_offers, pair_offers
from shoplens.operators.baskets import frequent_pairs
from shoplens.plans.shop import REPORTING_DAY, Shop, month_ending
from shoplens.session import run_concurrently
from shoplens.sources.parquet import save_dataset
from shoplens.sources.workspace import (
    materialize_and_cleanup,
    materialize,
    resolve_output_folder,
)


def customer_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct products that each customer has a purchase line for."""
    return pair_offers.customer_products(Shop(spark, data_dir).raw("purchases"))


def browsed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct categories that each customer has viewed."""
    shop = Shop(spark, data_dir)
    return browsing_offers.browsed_categories(
        shop.raw("browsing"), shop.raw("products")
    )


def recommend_from_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, top_k: int = 5
) -> DataFrame:
    """Save recommendations for the products most often co-purchased with those that a customer has bought."""
    shop = Shop(spark, data_dir)
    product_pairs = frequent_pairs(shop.raw("purchases"), top_k)
    offers = pair_offers.recommend_from_pairs(
        customer_products(spark, data_dir), product_pairs, shop.clean("products")
    )
    return save_dataset(offers, output_dir, "rec_freq_together")


def recommend_from_browsing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save recommendations for all products sold in a customer's viewed categories, excluding their own purchases."""
    return save_dataset(
        browsing_offers.recommend_from_browsing(*_load_inputs(spark, data_dir)),
        output_dir,
        "rec_browsing",
    )


def recommend_unpurchased_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend products with sales in the categories that a customer viewed but never bought from."""
    return browsing_offers.recommend_unpurchased_categories(
        *_load_inputs(spark, data_dir)
    )


def recommend_from_browsing_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most purchased products across each customer's viewed categories, excluding their own purchases."""
    return browsing_offers.recommend_from_browsing_top(*_load_inputs(spark, data_dir))


def multi_hop_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top twenty recommendations per customer by traversing the co-purchase graph from their purchases."""
    product_pairs = frequent_pairs(Shop(spark, data_dir).raw("purchases"))
    return pair_offers.multi_hop_recommendations(
        customer_products(spark, data_dir), product_pairs
    )


def blended_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the top ten recommendations per customer: co-purchase first, then browsing, then best sellers."""
    return save_dataset(
        _make_recommender(Shop(spark, data_dir))(),
        output_dir,
        "blended_recommendations",
    )


def offer_change_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DAY,
    days: int = 7,
) -> DataFrame:
    """Save the changes in blended recommendations over the last ``days`` days and apply them to the serving table."""
    shop = Shop(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    last_run = as_of - timedelta(days)
    recommend = _make_recommender(shop)
    snapshots = run_concurrently(
        spark,
        lambda day: materialize_and_cleanup(spark, lambda: recommend(day)),
        {last_run, as_of},
    )
    serving_table = ServedOffers(spark, f"{folder}/served_offers")
    serving_table.load(snapshots[last_run])
    changes = save_dataset(
        serving_table.changes_to(snapshots[as_of]), folder, "offer_changes"
    )
    serving_table.apply(changes, version=1)
    return changes


def offer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the catalogue coverage and product concentration of the blended recommendations."""
    shop = Shop(spark, data_dir)
    return blended_offers.offer_coverage(
        _make_recommender(shop)(), shop.raw("products")
    )


def pair_offer_backtest(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Backtest co-purchase recommendations, using the last month's purchases as the holdout set."""
    return pair_offers.pair_offer_backtest(
        Shop(spark, data_dir).raw("purchases"), month_ending(as_of)
    )


def _load_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    shop = Shop(spark, data_dir)
    return [shop.raw("browsing"), shop.clean("products"), shop.clean("purchases")]


def _make_recommender(shop: Shop) -> Callable[..., DataFrame]:
    """Clean the tables once and return a function that builds blended recommendations as of an optional cutoff date."""
    products, all_purchases = (
        materialize(shop.clean(table)) for table in ("products", "purchases")
    )

    def recommend(cutoff_date: date | None = None) -> DataFrame:
        purchases = all_purchases
        browsing = shop.raw("browsing")
        if cutoff_date:
            purchases = purchases.filter(
                ~all_not_null("purchase_date")
                | (day_of("purchase_date") <= cutoff_date)
            )
            browsing = browsing.filter(
                ~all_not_null("view_timestamp")
                | (day_of("view_timestamp") <= cutoff_date)
            )
        return blended_offers.blended_recommendations(
            shop.raw("customers"), products, purchases, browsing
        )

    return recommend
