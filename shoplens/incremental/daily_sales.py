"""Daily sales per category, partitioned by month so that late data only requires rebuilding the affected month."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from shoplens.functions.dates import Period, month_of
from shoplens.functions.numbers import as_double
from shoplens.operators.sales import line_sales, sum_measures
from shoplens.sources.files import Location
from shoplens.sources.parquet import write_parquet
from shoplens.sources.workspace import materialize

_BUILT_MARKER = "_BUILT"
_SCHEMA = "purchase_date date, category string, units bigint, revenue double, baskets bigint, sales_month date"


def daily_sales(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Return units, revenue and distinct baskets per day and category, including null dates and categories."""
    return (
        line_sales(purchases, products, "category")
        .groupBy("purchase_date", "category")
        .agg(*sum_measures(), count_distinct("purchase_id").alias("baskets"))
        .select("purchase_date", "category", "units", as_double("revenue"), "baskets")
    )


def build_daily_sales(purchases: DataFrame, products: DataFrame, path: str) -> None:
    """Overwrite the whole table. Sales with a null date go to a separate partition."""
    _write(daily_sales(purchases, products), path, overwrite="static")
    (Location(purchases.sparkSession, path) / _BUILT_MARKER).create_json({})


def is_built(spark: SparkSession, path: str) -> bool:
    """Return whether :func:`build_daily_sales` has completed for ``path``."""
    return (Location(spark, path) / _BUILT_MARKER).exists()


def rebuild_month(
    purchases: DataFrame, products: DataFrame, path: str, day: date
) -> None:
    """Recompute the partition containing ``day`` from that month's purchases, leaving other partitions untouched."""
    month = Period(
        day.replace(day=1), day.replace(day=calendar.monthrange(day.year, day.month)[1])
    )
    sales = materialize(
        daily_sales(purchases.filter(month.holds("purchase_date")), products)
    )
    if sales.isEmpty():
        # Dynamic overwrite only replaces partitions that receive rows, so clear this one explicitly.
        write_parquet(sales, f"{path}/sales_month={month.first}")
    else:
        _write(sales, path, overwrite="dynamic")


def read_daily_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored table. Filter on ``sales_month`` for partition pruning."""
    return spark.read.schema(_SCHEMA).parquet(path)


def _write(sales: DataFrame, path: str, overwrite: str) -> None:
    monthly = sales.withColumn("sales_month", month_of("purchase_date")).hint(
        "rebalance", "sales_month"
    )
    monthly.write.option("partitionOverwriteMode", overwrite).partitionBy(
        "sales_month"
    ).parquet(path, mode="overwrite")
