"""Sales: purchase lines with a positive quantity, valued at catalogue prices. Returns are not subtracted.

Ids are not unique in the customer and product tables, and a line counts as one sale per matching dimension row.
To avoid join explosion, each dimension is pre-aggregated to one row per id and requested attributes, and its
source row count scales the three additive measures ``sales``, ``units`` and ``revenue``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shoplens.functions.nulls import all_not_null
from shoplens.primitives.crowded import fan_out
from shoplens.primitives.joins import lookup

Join = Callable[[DataFrame, DataFrame, str], DataFrame]

MEASURES = ("sales", "units", "revenue")


def join_reduced(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join two DataFrames with about one row per key. A side just grouped by the join key needs no extra shuffle."""
    return left.join(right, key)


def filter_sold_lines(purchases: DataFrame) -> DataFrame:
    """Keep purchase lines with a positive quantity."""
    return purchases.filter(col("quantity") > 0)


def line_sales(
    purchases: DataFrame, products: DataFrame, *attributes: str
) -> DataFrame:
    """Add the measures and the given product attributes to each sold line whose product is in the catalogue."""
    join = fan_out if attributes else lookup
    return _with_measures(
        join(
            filter_sold_lines(purchases),
            _aggregate_listings(products, attributes),
            "product_id",
        ),
        lines=lit(1),
    )


def product_sales(
    purchases: DataFrame,
    products: DataFrame,
    *attributes: str,
    per: Sequence[Column | str] = (),
) -> DataFrame:
    """Sum the measures by product, the given attributes and ``per``, aggregating before the catalogue join."""
    totals = (
        filter_sold_lines(purchases)
        .groupBy("product_id", *per)
        .agg(count("*").alias("lines"), F.sum("quantity").alias("quantity"))
    )
    join = lookup if per else join_reduced
    sales = _with_measures(
        join(_aggregate_listings(products, attributes), totals, "product_id"),
        col("lines"),
    )
    return sales.drop("lines", "quantity")


def customer_sales(
    purchases: DataFrame, products: DataFrame, *attributes: str
) -> DataFrame:
    """Sum the measures by non-null customer id (including orphan ids) and the given product attributes."""
    lines = line_sales(
        purchases.filter(all_not_null("customer_id")), products, *attributes
    )
    return lines.groupBy("customer_id", *attributes).agg(*sum_measures())


def join_customer_accounts(
    sales: DataFrame, customers: DataFrame, *attributes: str, join: Join = join_reduced
) -> DataFrame:
    """Keep the sales with a match in ``customers`` and add the given account attributes.

    If a customer can have many rows of ``sales``, pass :func:`shoplens.primitives.crowded.fan_out` as the ``join``.
    """
    account_counts = customers.groupBy("customer_id", *attributes).agg(
        count("*").alias("accounts")
    )
    scaled_measures = {measure: col(measure) * col("accounts") for measure in MEASURES}
    return (
        join(sales, account_counts, "customer_id")
        .withColumns(scaled_measures)
        .drop("accounts")
    )


def sum_measures() -> list[Column]:
    """Return a sum expression for each measure, aliased to the measure's name."""
    return [F.sum(measure).alias(measure) for measure in MEASURES]


def _aggregate_listings(products: DataFrame, attributes: Sequence[str]) -> DataFrame:
    return products.groupBy("product_id", *attributes).agg(
        count("*").alias("listings"), F.sum("price").alias("listed_prices")
    )


def _with_measures(df: DataFrame, lines: Column) -> DataFrame:
    measures = {
        "sales": lines * col("listings"),
        "units": col("quantity") * col("listings"),
        "revenue": col("quantity") * col("listed_prices"),
    }
    return df.withColumns(measures).drop("listings", "listed_prices")
