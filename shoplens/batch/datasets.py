"""Batch dataset definitions and the control totals used to reconcile a run."""

from __future__ import annotations

import functools
import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, zeroifnull

from shoplens.batch.config import Parameters
from shoplens.functions.numbers import cast_column_to_double
from shoplens.operators.baskets import frequent_pairs
from shoplens.operators.browsing_offers import recommend_from_browsing
from shoplens.operators.cleaning import CLEANERS, clean_browsing
from shoplens.operators.lifetime_value import clv_top_percent, customer_lifetime_value
from shoplens.operators.pair_offers import customer_products, recommend_from_pairs
from shoplens.operators.products import top_products, top_products_per_category
from shoplens.operators.segments import customer_segmentation
from shoplens.operators.trends import trending_products
from shoplens.primitives.joins import union_all
from shoplens.sources.schemas import MAIN_TABLES
from shoplens.sources.workspace import materialize

_CENTS = "cast(revenue_generated as decimal(30,2)) * 100"

# SQL expression summed to compute each dataset's control total.
CONTROL_AMOUNTS = {
    "purchases_per_segment": "total_quantity",
    "top10_products": "total_sold",
    "top10_per_category": "total_sold",
    "trending_products": "views_recent",
    "revenue_per_customer": _CENTS,
    "top5perc_clv": _CENTS,
    "rec_freq_together": "pair_count",
    "rec_browsing": "times_bought",
}
DATASETS = tuple(CONTROL_AMOUNTS)


def stage_table(table: str, raw_df: DataFrame) -> DataFrame:
    """Prepare a raw table for staging as a shared input to all batch datasets.

    All tables are cleaned except ``browsing``, the largest. Only its most recent days need cleaning, for trends.
    """
    return raw_df if table == "browsing" else CLEANERS[table](raw_df)


def get_dataset_builders(
    tables: Mapping[str, DataFrame], params: Parameters
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each dataset, given tables from :func:`stage_table`. Builders can run concurrently."""
    customers, products, purchases, browsing = (tables[table] for table in MAIN_TABLES)
    views = clean_browsing(browsing)
    get_clv = _memoize(
        lambda: materialize(customer_lifetime_value(purchases, products, customers))
    )
    return {
        "purchases_per_segment": lambda: customer_segmentation(
            customers, purchases, products
        ),
        "top10_products": lambda: top_products(
            purchases, products, params.top_n_per_category
        ),
        "top10_per_category": lambda: top_products_per_category(
            purchases, products, params.top_n_per_category
        ),
        "trending_products": lambda: trending_products(
            views, products, params.trending_days, params.as_of
        ),
        "revenue_per_customer": lambda: cast_column_to_double(
            get_clv(), "revenue_generated"
        ),
        "top5perc_clv": lambda: cast_column_to_double(
            clv_top_percent(get_clv(), params.top_clv_percent), "revenue_generated"
        ),
        "rec_freq_together": lambda: recommend_from_pairs(
            customer_products(purchases),
            frequent_pairs(purchases, params.top_k_pairs),
            products,
        ),
        "rec_browsing": lambda: recommend_from_browsing(browsing, products, purchases),
    }


def compute_control_totals(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` and ``control_total`` of each dataset, including empty ones."""
    return union_all(
        df.agg(
            lit(name).alias("dataset"),
            count("*").alias("row_count"),
            zeroifnull(F.sum(expr(CONTROL_AMOUNTS[name])))
            .cast("long")
            .alias("control_total"),
        )
        for name, df in datasets.items()
    )


def _memoize(builder: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    lock = threading.Lock()
    cached_builder = functools.cache(builder)

    def get_or_build() -> DataFrame:
        with lock:
            return cached_builder()

    return get_or_build
