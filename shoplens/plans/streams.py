"""Jobs that backfill a streaming table by replaying historical data from a data directory.

The data is split into ``batches`` batches. The stream stops after each one and resumes from its checkpoint for the
next, as it does in scheduled runs. For a live feed, use :func:`shoplens.streaming.runner.start_stream`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans.shop import REPORTING_DAY, Shop, quarter_ending
from shoplens.sources.deliveries import ReplayBatches
from shoplens.sources.parquet import save_dataset
from shoplens.sources.workspace import materialize, resolve_output_folder
from shoplens.streaming.basket_partners import BasketPartners
from shoplens.streaming.best_sellers import MonthlyBestSellers
from shoplens.streaming.outcomes import ViewOutcomes, union_views_and_purchases
from shoplens.streaming.recently_viewed import RecentlyViewed
from shoplens.streaming.runner import replay
from shoplens.streaming.surges import ViewCounts, detect_surges
from shoplens.streaming.view_archive import ViewArchive, daily_traffic
from shoplens.streaming.visits import Visits


def stream_browsing_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Ingest page views exactly once into a table partitioned by day, and report daily traffic."""
    views = ReplayBatches(spark, data_dir, "browsing", batches)
    archive = ViewArchive(
        spark, f"{resolve_output_folder(spark, output_dir)}/view_archive"
    )
    replay(views.stream(), archive, views)
    return daily_traffic(archive.read())


def stream_trending_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DAY,
    batches: int = 3,
) -> DataFrame:
    """Count incoming views, and find products whose views at least doubled between consecutive 24-hour windows."""
    views = ReplayBatches(spark, data_dir, "browsing", batches)
    view_counts = ViewCounts(
        spark, f"{resolve_output_folder(spark, output_dir)}/view_counts"
    )
    replay(views.stream(), view_counts, views)
    return detect_surges(view_counts.read(), quarter_ending(as_of))


def stream_customer_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DAY,
    batches: int = 3,
) -> DataFrame:
    """Sessionize the quarter's incoming views into visits, using a 30-minute inactivity gap."""
    views = ReplayBatches(spark, data_dir, "browsing", batches)
    visits = Visits(
        spark, f"{resolve_output_folder(spark, output_dir)}/customer_visits"
    )
    replay(
        views.stream().filter(quarter_ending(as_of).holds("view_timestamp")),
        visits,
        views,
    )
    return visits.read()


def stream_recently_viewed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DAY,
    batches: int = 3,
) -> DataFrame:
    """Maintain each customer's five most recently viewed products, ignoring views dated after ``as_of``."""
    views = ReplayBatches(spark, data_dir, "browsing", batches)
    recently_viewed = RecentlyViewed(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/recently_viewed",
        as_of=as_of,
    )
    replay(views.stream(), recently_viewed, views)
    return recently_viewed.read()


def stream_best_sellers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Incrementally update each month's ten best sellers as purchases arrive."""
    purchases = ReplayBatches(spark, data_dir, "purchases", batches)
    products = materialize(Shop(spark, data_dir).clean("products"))
    best_sellers = MonthlyBestSellers(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/monthly_best_sellers",
        products,
    )
    replay(purchases.stream(), best_sellers, purchases)
    return best_sellers.read()


def stream_frequent_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Incrementally update each product's top five co-purchased products as purchase lines arrive."""
    purchases = ReplayBatches(spark, data_dir, "purchases", batches)
    partners = BasketPartners(
        spark, f"{resolve_output_folder(spark, output_dir)}/basket_partners"
    )
    replay(purchases.stream(), partners, purchases)
    return partners.read()


def stream_view_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DAY,
    batches: int = 3,
) -> DataFrame:
    """Match the quarter's view and purchase streams to report which views converted to a sale."""
    views, purchases = (
        ReplayBatches(spark, data_dir, table, batches)
        for table in ("browsing", "purchases")
    )
    output_root = resolve_output_folder(spark, output_dir)
    quarter = quarter_ending(as_of)
    events = union_views_and_purchases(
        views.stream().filter(quarter.holds("view_timestamp")),
        purchases.stream().filter(quarter.holds("purchase_date")),
    )
    outcomes = ViewOutcomes(spark, f"{output_root}/view_outcomes")
    replay(events, outcomes, views, purchases)
    return save_dataset(outcomes.as_of(as_of), output_root, "view_outcome_report")
