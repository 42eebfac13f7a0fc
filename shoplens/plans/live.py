"""Update the incremental and streaming tables from live feeds.

Each table is stored in a folder named after it, which its backfill job also writes to. A live run can therefore
resume from a backfill by using the same output folder; rows processed by both are counted only once.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from shoplens.incremental.base import IncrementalTable
from shoplens.incremental.customer_table import CustomerTable
from shoplens.incremental.lifetime_value import LifetimeValueTable
from shoplens.plans.shop import REPORTING_DAY, Shop
from shoplens.sources.deliveries import read_table_stream
from shoplens.sources.workspace import materialize
from shoplens.streaming.basket_partners import BasketPartners
from shoplens.streaming.best_sellers import MonthlyBestSellers
from shoplens.streaming.outcomes import ViewOutcomes, union_views_and_purchases
from shoplens.streaming.recently_viewed import RecentlyViewed
from shoplens.streaming.runner import process_available, start_stream
from shoplens.streaming.surges import ViewCounts
from shoplens.streaming.view_archive import ViewArchive
from shoplens.streaming.visits import Visits


class LiveTable(NamedTuple):
    """Live table config: the table class, input feeds, static lookup tables and whether it takes ``as_of``."""

    kind: type[IncrementalTable]
    feeds: tuple[str, ...]
    fixed: tuple[str, ...] = ()
    dated: bool = False


LIVE_TABLES = {
    "view_archive": LiveTable(ViewArchive, ("browsing",)),
    "view_counts": LiveTable(ViewCounts, ("browsing",)),
    "customer_visits": LiveTable(Visits, ("browsing",)),
    "recently_viewed": LiveTable(RecentlyViewed, ("browsing",), dated=True),
    "view_outcomes": LiveTable(ViewOutcomes, ("browsing", "purchases")),
    "basket_partners": LiveTable(BasketPartners, ("purchases",)),
    "monthly_best_sellers": LiveTable(
        MonthlyBestSellers, ("purchases",), ("products",)
    ),
    "current_clv": LiveTable(
        LifetimeValueTable, ("purchases",), ("products", "customers")
    ),
    "current_customers": LiveTable(CustomerTable, ("customer_updates",)),
}


def update_live_table(
    name: str,
    shop: Shop,
    landing_dir: str,
    output_dir: str,
    interval: str | None = None,
    as_of: date | None = REPORTING_DAY,
) -> DataFrame:
    """Process the Parquet files added to ``<landing_dir>/<feed>`` since the last run and return the updated table.

    With a trigger ``interval`` such as ``"5 minutes"``, keep running until the application is stopped. ``as_of`` is
    the reporting date, as in the backfill; if None, the date of each batch is used.
    """
    config = LIVE_TABLES[name]
    static_dfs = [materialize(shop.clean(table)) for table in config.fixed]
    table = config.kind(
        shop.spark,
        f"{output_dir}/{name}",
        *static_dfs,
        **({"as_of": as_of} if config.dated else {}),
    )
    if isinstance(table, CustomerTable):
        table.start_from(shop.raw("customers"))
    input_streams = [
        read_table_stream(shop.spark, f"{landing_dir}/{feed}", feed)
        for feed in config.feeds
    ]
    stream = (
        union_views_and_purchases(*input_streams)
        if isinstance(table, ViewOutcomes)
        else input_streams[0]
    )
    checkpoint_dir = f"{table.path}/_checkpoints/live"
    if interval:
        start_stream(stream, table, checkpoint_dir, interval).awaitTermination()
    else:
        process_available(stream, table, checkpoint_dir)
    return table.read()
