"""Spark jobs for e-commerce analytics and recommendations.

This package re-exports the operators used by the nightly batch. Other operators are in :mod:`shoplens.operators` and
its sibling packages, and runnable jobs are in :mod:`shoplens.plans`.
"""

from shoplens.batch.config import BatchConfig, Parameters
from shoplens.batch.run import run_batch
from shoplens.operators.baskets import frequent_pairs
from shoplens.operators.cleaning import (
    clean_browsing,
    clean_customers,
    clean_products,
    clean_purchases,
)
from shoplens.operators.lifetime_value import (
    clv_rank,
    clv_top_percent,
    customer_lifetime_value,
)
from shoplens.operators.pair_offers import customer_products, recommend_from_pairs
from shoplens.operators.products import top_products, top_products_per_category
from shoplens.operators.segments import customer_segmentation
from shoplens.operators.trends import trending_products
from shoplens.session import start_session
from shoplens.sources.csv_feeds import read_feed
from shoplens.sources.parquet import write_parquet

__version__ = "0.2.0"

__all__ = [
    "BatchConfig",
    "Parameters",
    "clean_browsing",
    "clean_customers",
    "clean_products",
    "clean_purchases",
    "clv_rank",
    "clv_top_percent",
    "customer_lifetime_value",
    "customer_products",
    "customer_segmentation",
    "frequent_pairs",
    "read_feed",
    "recommend_from_pairs",
    "run_batch",
    "start_session",
    "top_products",
    "top_products_per_category",
    "trending_products",
    "write_parquet",
]
