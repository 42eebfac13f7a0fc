"""Incremental batch jobs. Rerunning a job with the same ``output_dir`` updates the existing table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.dates import Period
from shoplens.functions.numbers import cast_column_to_double
from shoplens.incremental import daily_sales
from shoplens.incremental.customer_table import CustomerTable
from shoplens.incremental.lifetime_value import LifetimeValueTable
from shoplens.plans.shop import REPORTING_DAY, Shop
from shoplens.sources.deliveries import ReplayBatches
from shoplens.sources.workspace import materialize, resolve_output_folder


def customers_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Load the initial customer snapshot, then merge inserts, updates and deletes in batches."""
    table = CustomerTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/current_customers"
    )
    table.start_from(Shop(spark, data_dir).raw("customers"))
    for batch in ReplayBatches(spark, data_dir, "customer_updates", batches).batches():
        table.apply(batch)
    return table.read()


def clv_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge purchases into the lifetime value table in batches."""
    products, customers = (
        materialize(Shop(spark, data_dir).clean(table))
        for table in ("products", "customers")
    )
    table = LifetimeValueTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/current_clv",
        products,
        customers,
    )
    for batch in ReplayBatches(spark, data_dir, "purchases", batches).batches():
        table.apply(batch)
    return cast_column_to_double(table.read(), "revenue_generated")


def daily_sales_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DAY,
) -> DataFrame:
    """Backfill the last week of daily sales per category, rebuilding only the affected month partitions.

    The first run on an output folder starts by loading all other days, for which no more late data is expected.
    """
    shop = Shop(spark, data_dir)
    path = f"{resolve_output_folder(spark, output_dir)}/daily_sales"
    purchases = shop.clean("purchases")
    products = shop.clean("products")
    lookback = Period.days_ending(as_of, 7)
    if not daily_sales.is_built(spark, path):
        daily_sales.build_daily_sales(
            purchases.filter(~lookback.holds("purchase_date").eqNullSafe(True)),
            products,
            path,
        )
    for month in sorted({lookback.first.replace(day=1), lookback.last.replace(day=1)}):
        daily_sales.rebuild_month(purchases, products, path, month)
    return daily_sales.read_daily_sales(spark, path).drop("sales_month")
