"""Market basket analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import baskets
from shoplens.plans.shop import Shop


def basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct products sold in each basket."""
    return baskets.basket_items(Shop(spark, data_dir).raw("purchases"))


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the baskets containing each product pair."""
    return baskets.pair_counts(Shop(spark, data_dir).raw("purchases"))


def frequent_pairs(spark: SparkSession, data_dir: str, top_k: int = 5) -> DataFrame:
    """Rank the five products most frequently bought together with each product."""
    return baskets.frequent_pairs(Shop(spark, data_dir).raw("purchases"), top_k)


def association_rules(
    spark: SparkSession, data_dir: str, min_baskets: int = 5
) -> DataFrame:
    """Mine association rules between products, with support, confidence and lift."""
    return baskets.association_rules(
        Shop(spark, data_dir).raw("purchases"), min_baskets
    )


def category_rules(
    spark: SparkSession, data_dir: str, min_baskets: int = 5
) -> DataFrame:
    """Mine association rules between categories, for cross-selling."""
    shop = Shop(spark, data_dir)
    return baskets.category_rules(
        shop.raw("purchases"), shop.raw("products"), min_baskets
    )


def frequent_itemsets(
    spark: SparkSession, data_dir: str, min_baskets: int = 10
) -> DataFrame:
    """Find itemsets of up to five products that occur in at least ten baskets, as bundle candidates."""
    return baskets.find_frequent_itemsets(
        Shop(spark, data_dir).raw("purchases"), min_baskets
    )


def product_families(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Group products into the connected components formed by strong co-purchase links."""
    return baskets.product_families(Shop(spark, data_dir).raw("purchases"), min_baskets)
