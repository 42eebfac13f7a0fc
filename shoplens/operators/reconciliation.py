"""Reconciliation of the raw purchase feed with reported revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when, zeroifnull

from shoplens.functions.dates import month_of
from shoplens.functions.nulls import all_not_null
from shoplens.primitives.joins import lookup


def revenue_reconciliation(
    customers: DataFrame, products: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return raw line counts, face value and reported revenue per month and reporting ``treatment``.

    ``face_value`` prices every raw line once, at its product's highest listed price. ``reported_revenue`` is the
    line's contribution to lifetime value: zero if it is dropped, and counted once per match if its join keys are
    duplicated in the dimension tables. Takes the raw tables.
    """
    listing_aggs = (
        F.count("*").alias("listings"),
        F.sum("price").alias("prices"),
        F.max("price").alias("top_price"),
    )
    catalogue = products.distinct().groupBy("product_id").agg(*listing_aggs)
    account_counts = (
        customers.distinct().groupBy("customer_id").agg(F.count("*").alias("accounts"))
    )
    lines = purchases.groupBy(*purchases.columns).agg(F.count("*").alias("copies"))
    quantity = zeroifnull("quantity")
    treatment = (
        when(quantity < 0, "return")
        .when(quantity == 0, "no_quantity")
        .when(~all_not_null("listings"), "unknown_product")
        .when(~all_not_null("customer_id"), "guest")
        .when(~all_not_null("accounts"), "unknown_customer")
        .when(col("listings") * col("accounts") > 1, "multiplied")
        .otherwise("counted")
    )

    def build_entry(treatment: Column, count: Column, revenue: Column) -> Column:
        return struct(
            treatment.alias("treatment"), count.alias("count"), revenue.alias("revenue")
        )

    original_entry = build_entry(
        treatment,
        lit(1),
        when(quantity > 0, quantity * col("prices") * col("accounts")),
    )
    duplicate_entry = build_entry(lit("duplicate"), col("copies") - 1, lit(None))
    return (
        lookup(
            lookup(lines, catalogue, "product_id", "left"),
            account_counts,
            "customer_id",
            "left",
        )
        .select("*", inline(array(original_entry, duplicate_entry)))
        .filter(col("count") > 0)
        .groupBy(month_of("purchase_date").alias("sales_month"), "treatment")
        .agg(
            F.sum("count").alias("num_lines"),
            zeroifnull(F.sum(col("count") * quantity * col("top_price")))
            .cast("double")
            .alias("face_value"),
            zeroifnull(F.sum("revenue")).cast("double").alias("reported_revenue"),
        )
    )
