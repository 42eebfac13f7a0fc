"""Deduplication and null handling for the raw tables.

Exact duplicates are dropped before nulls are filled, so two rows that differ only by a null versus its fill value
are both kept. Conflicting rows with the same id are also kept: resolving them is a separate step, see
:mod:`shoplens.operators.accounts`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, zeroifnull

from shoplens.primitives.joins import union_all

UNKNOWN_AGE = -1

# Default values for nulls, by table and column.
FILL_VALUES = {
    "customers": {"age": UNKNOWN_AGE},
    "products": {"price": 0},
    "purchases": {"quantity": 0},
    "browsing": {},
}


def clean_customers(customers: DataFrame) -> DataFrame:
    """Drop exact duplicates, then fill null ages with -1."""
    return fill_missing(customers.distinct(), "customers")


def clean_products(products: DataFrame) -> DataFrame:
    """Drop exact duplicates, then fill null prices with 0."""
    return fill_missing(products.distinct(), "products")


def clean_purchases(purchases: DataFrame) -> DataFrame:
    """Drop exact duplicates, fill null quantities with 0 and parse date strings. Invalid dates become null."""
    filled = fill_missing(purchases.distinct(), "purchases")
    return filled.withColumn("purchase_date", col("purchase_date").try_cast("date"))


def clean_browsing(browsing: DataFrame) -> DataFrame:
    """Drop exact duplicates and parse timestamp strings. Invalid timestamps become null."""
    return browsing.distinct().withColumn(
        "view_timestamp", col("view_timestamp").try_cast("timestamp_ntz")
    )


CLEANERS = {
    "customers": clean_customers,
    "products": clean_products,
    "purchases": clean_purchases,
    "browsing": clean_browsing,
}


def fill_missing(df: DataFrame, table_name: str) -> DataFrame:
    """Fill nulls with the defaults configured for ``table_name``, preserving column types."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            column: coalesce(column, lit(value).cast(dtypes[column]))
            for column, value in FILL_VALUES[table_name].items()
        }
    )


def summarize_cleaning(
    table_name: str, raw_df: DataFrame, clean_df: DataFrame
) -> DataFrame:
    """Return a one-row summary of row counts before and after cleaning, filled values and remaining nulls."""
    nulls_per_row = sum(col(column).isNull().cast("int") for column in clean_df.columns)
    metrics = [
        raw_df.agg(lit("raw_rows").alias("figure"), count("*").alias("amount")),
        clean_df.agg(
            count("*").alias("clean_rows"),
            F.sum(nulls_per_row).alias("remaining_nulls"),
        ).unpivot([], None, "figure", "amount"),
    ]
    for column in FILL_VALUES[table_name]:
        null_rows = raw_df.filter(col(column).isNull()).distinct()
        metrics.append(
            null_rows.agg(
                lit("filled_values").alias("figure"), count("*").alias("amount")
            )
        )
    metric_totals = {
        metric: zeroifnull(F.sum(when(col("figure") == metric, col("amount")))).alias(
            metric
        )
        for metric in ("raw_rows", "clean_rows", "filled_values", "remaining_nulls")
    }
    return (
        union_all(metrics)
        .agg(*metric_totals.values())
        .select(
            lit(table_name).alias("table_name"),
            "raw_rows",
            "clean_rows",
            (col("raw_rows") - col("clean_rows")).alias("removed_rows"),
            "filled_values",
            "remaining_nulls",
        )
    )
