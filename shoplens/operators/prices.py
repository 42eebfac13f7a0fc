"""Price history derived from the price change log, which may contain duplicate and out-of-order rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    expr,
    greatest,
    lag,
    last,
    least,
    lit,
    max_by,
    sqrt,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from shoplens.functions.dates import Period, day_of
from shoplens.functions.nulls import all_not_null
from shoplens.functions.numbers import safe_divide
from shoplens.operators.products import main_categories
from shoplens.operators.sales import filter_sold_lines
from shoplens.primitives.joins import lookup
from shoplens.primitives.ordering import with_row_number, with_offset_value, with_lag
from shoplens.sources.workspace import materialize

PRODUCT_DAY_KEYS = ["product_id", "purchase_date"]


def price_history(price_changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history, with each version valid from ``valid_from`` to ``valid_to`` (exclusive).

    Null or unchanged prices do not create a version. For changes with the same timestamp, the highest
    ``change_id`` is used. The current version has a null ``valid_to``.
    """
    changes = (
        price_changes.filter(all_not_null("price"))
        .groupBy("product_id", col("changed_at").alias("valid_from"))
        .agg(max_by("price", "change_id").alias("price"))
    )
    with_old_price = with_lag(
        materialize(changes), "product_id", ["valid_from"], "price", "old_price"
    )
    effective_changes = with_old_price.filter(
        ~col("price").eqNullSafe(col("old_price"))
    ).drop("old_price")
    versions = with_row_number(effective_changes, ["valid_from"], ["product_id"])
    periods = with_offset_value(versions, "product_id", 1, "valid_from", "valid_to")
    return periods.select(
        "product_id",
        col("place").cast("int").alias("version"),
        "price",
        "valid_from",
        "valid_to",
    )


def with_sale_price(lines: DataFrame, price_changes: DataFrame) -> DataFrame:
    """Add ``sale_price``: the product's price as of 00:00 on ``purchase_date``, or null if unknown.

    This as-of join runs at daily granularity. Changes are reduced to the latest as of each midnight and lines to
    distinct days, so each product's forward-fill window has at most one row per calendar day.
    """
    daily_prices = _price_timeline(
        lines.filter(all_not_null(*PRODUCT_DAY_KEYS)).select(PRODUCT_DAY_KEYS),
        price_changes,
    )
    return lookup(
        lines,
        daily_prices.select(*PRODUCT_DAY_KEYS, "sale_price"),
        PRODUCT_DAY_KEYS,
        "left",
    )


def revenue_at_sale_price(
    purchases: DataFrame, products: DataFrame, price_changes: DataFrame
) -> DataFrame:
    """Compute each customer's revenue at both purchase-date prices and current catalogue prices.

    The catalogue price is the highest listed, or 0, and is the fallback when the log has no earlier price. Pass the
    raw products: a null price filled with 0 during cleaning would mask a negative one.
    """
    catalogue = products.groupBy("product_id").agg(F.max("price").alias("price"))
    lines = with_sale_price(
        filter_sold_lines(purchases).filter(all_not_null("customer_id", "product_id")),
        price_changes,
    )
    catalogue_price = zeroifnull("price")
    sale_price = coalesce("sale_price", catalogue_price)
    return (
        lookup(lines, catalogue, "product_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("num_lines"),
            count_if(sale_price != catalogue_price).alias("repriced_lines"),
            F.sum(col("quantity") * sale_price).cast("double").alias("revenue_at_sale"),
            F.sum(col("quantity") * catalogue_price)
            .cast("double")
            .alias("revenue_at_catalogue"),
        )
    )


def price_change_impact(
    purchases: DataFrame,
    products: DataFrame,
    price_changes: DataFrame,
    period: Period,
    days: int = 14,
) -> DataFrame:
    """Compare the units sold in the ``days`` before and after a price ``cut`` or ``rise``, per category.

    A change is included only if both prices are positive, both windows fall within ``period`` and no other change
    (including the initial price) occurs within ``days``. ``elasticity`` is the relative change in units divided by
    the mean relative change in price. It is descriptive and not adjusted for seasonality or promotions.
    ``elasticity_error`` is its standard error assuming independent unit sales, so it is a lower bound on uncertainty.
    """
    lines = (
        filter_sold_lines(purchases)
        .filter(period.holds("purchase_date"))
        .select(*PRODUCT_DAY_KEYS, "quantity")
    )
    product_window = Window.partitionBy("product_id").orderBy(
        unix_date("purchase_date")
    )
    old_price = col("old_price")
    new_price = col("sale_price")
    windows_in_period = period.holds(date_sub("purchase_date", days)) & period.holds(
        date_add("purchase_date", days - 1)
    )
    changes = (
        _price_timeline(lines, price_changes, F.sum("quantity").alias("units"))
        .withColumn("old_price", lag(new_price).over(product_window))
        .withColumns(
            {
                "before": F.sum("units").over(product_window.rangeBetween(-days, -1)),
                "after": F.sum("units").over(product_window.rangeBetween(0, days - 1)),
                "changes_nearby": count_if(~old_price.eqNullSafe(new_price)).over(
                    product_window.rangeBetween(-days, days)
                ),
            }
        )
        .filter(
            (old_price != new_price)
            & (least(old_price, new_price) > 0)
            & (col("changes_nearby") == 1)
            & windows_in_period
        )
    )
    units_before = col("units_before").cast("double")
    units_after = col("units_after").cast("double")
    unit_change_error = sqrt(
        safe_divide(
            greatest(units_after, lit(1)) * (units_before + units_after),
            units_before**3,
        )
    )
    return (
        changes.join(main_categories(products), "product_id")
        .groupBy(
            "category",
            when(new_price < old_price, "cut").otherwise("rise").alias("direction"),
        )
        .agg(
            count("*").alias("changes"),
            avg(safe_divide(new_price - old_price, old_price)).alias("price_change"),
            zeroifnull(F.sum("before")).alias("units_before"),
            zeroifnull(F.sum("after")).alias("units_after"),
        )
        .withColumn(
            "unit_change",
            safe_divide(col("units_after") - col("units_before"), "units_before"),
        )
        .withColumn("elasticity", safe_divide("unit_change", "price_change"))
        .withColumn(
            "elasticity_error", safe_divide(unit_change_error, F.abs("price_change"))
        )
    )


def _price_timeline(
    lines: DataFrame, price_changes: DataFrame, *aggregations: Column
) -> DataFrame:
    """Return the forward-filled ``sale_price`` and ``aggregations`` per product and day with a line or a new price."""
    first_full_day = date_add(
        day_of(col("changed_at") - expr("interval 1 microsecond")), 1
    )
    new_prices = (
        price_changes.filter(all_not_null("price"))
        .groupBy("product_id", first_full_day.alias("purchase_date"))
        .agg(max_by("price", struct("changed_at", "change_id")).alias("new_price"))
    )
    product_window = Window.partitionBy("product_id").orderBy("purchase_date")
    return (
        new_prices.unionByName(lines, allowMissingColumns=True)
        .groupBy(PRODUCT_DAY_KEYS)
        .agg(F.max("new_price").alias("new_price"), *aggregations)
        .withColumn(
            "sale_price", last("new_price", ignorenulls=True).over(product_window)
        )
    )
