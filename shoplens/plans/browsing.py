"""Session, navigation and conversion analysis jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.dates import Period
from shoplens.graph.pagerank import pagerank
from shoplens.operators import conversion, engagement, sessions, stitching
from shoplens.plans.shop import REPORTING_DAY, Shop, quarter_ending
from shoplens.sources.parquet import create_overlay, save_clean_table, save_dataset
from shoplens.sources.workspace import materialize, resolve_output_folder


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each session: its customer, time span, view counts and entry and exit products."""
    return sessions.session_summary(Shop(spark, data_dir).clean("browsing"))


def next_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five products most often viewed directly after each product."""
    return sessions.next_viewed_products(Shop(spark, data_dir).raw("browsing"))


def similar_products_by_views(
    spark: SparkSession, data_dir: str, min_sessions: int = 3
) -> DataFrame:
    """Rank the five products most viewed in the same sessions as each product, corrected for popularity."""
    return sessions.similar_products_by_views(
        Shop(spark, data_dir).raw("browsing"), min_sessions
    )


def frequent_view_paths(
    spark: SparkSession, data_dir: str, min_sessions: int = 10
) -> DataFrame:
    """Find first-view sequences of up to four products that occur in at least ten sessions."""
    return sessions.frequent_view_paths(
        Shop(spark, data_dir).raw("browsing"), min_sessions
    )


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank over the graph of view transitions."""
    transitions = sessions.count_product_transitions(
        Shop(spark, data_dir).raw("browsing")
    )
    return pagerank(transitions.toDF("source", "target", "weight")).toDF(
        "product_id", "score"
    )


def view_to_purchase_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each product's viewers who buy it within a week of a view."""
    shop = Shop(spark, data_dir)
    return conversion.view_to_purchase_conversion(
        shop.raw("browsing"), shop.raw("purchases")
    )


def last_view_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each sold line to the buyer's last view of the product within a one-week lookback window."""
    shop = Shop(spark, data_dir)
    return conversion.last_view_attribution(
        shop.clean("purchases"), shop.clean("browsing")
    )


def abandoned_views(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Find the products that a customer viewed in multiple sessions in the last two weeks but didn't buy."""
    shop = Shop(spark, data_dir)
    return conversion.abandoned_views(
        shop.clean("browsing"), shop.raw("purchases"), Period.days_ending(as_of, 14)
    )


def substitute_products(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Rank the three same-category products most often bought instead of each viewed product."""
    shop = Shop(spark, data_dir)
    return conversion.substitute_products(
        shop.raw("browsing"), shop.clean("purchases"), shop.raw("products"), top_n
    )


def daily_engagement(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Count the daily, weekly and monthly active customers on every day of the quarter."""
    shop = Shop(spark, data_dir)
    return engagement.daily_engagement(
        shop.raw("purchases"), shop.raw("browsing"), quarter_ending(as_of)
    )


def stitch_anonymous_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Attribute anonymous views to their session's customer and write the ``stitched`` overlay for the offer jobs."""
    views = materialize(Shop(spark, data_dir).clean("browsing"))
    folder = resolve_output_folder(spark, output_dir)
    overlay_dir = create_overlay(spark, f"{folder}/stitched", data_dir)
    stitched = save_dataset(
        stitching.stitch_anonymous_views(views), folder, "stitched_views"
    )
    resolved = stitched.withColumn(
        "customer_id", stitched["resolved_customer_id"]
    ).select(views.columns)
    save_clean_table(resolved, overlay_dir, "browsing")
    return stitched
