"""Erasure of identifying data for customers who deleted their accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from shoplens.functions.nulls import all_not_null
from shoplens.operators.accounts import get_latest_updates
from shoplens.primitives.joins import lookup
from shoplens.sources.schemas import EVENT_TIME_COLUMNS


def get_deleted_customers(customer_updates: DataFrame) -> DataFrame:
    """Return the ``customer_id`` of every account whose latest update is a deletion."""
    return (
        get_latest_updates(customer_updates).filter("is_deleted").select("customer_id")
    )


def erased(df: DataFrame, table_name: str, deleted_ids: DataFrame) -> DataFrame:
    """Set deleted customers' ``customer_id`` to null in event tables, and drop their rows from other tables.

    Events are kept so that historical sales and traffic metrics don't change.
    """
    if table_name not in EVENT_TIME_COLUMNS:
        return lookup(df, deleted_ids, "customer_id", "anti").select(df.columns)
    flagged = lookup(
        df, deleted_ids.withColumn("deleted", lit(True)), "customer_id", "left"
    )
    return flagged.withColumn(
        "customer_id", when(~all_not_null("deleted"), col("customer_id"))
    ).select(df.columns)


def summarize_erasure(
    table_name: str, before_df: DataFrame, after_df: DataFrame, deleted_ids: DataFrame
) -> DataFrame:
    """Return a one-row summary: rows referencing deleted customers before and after erasure, and final row count."""

    def count_references(df: DataFrame) -> DataFrame:
        return lookup(df, deleted_ids, "customer_id", "semi").agg(count("*"))

    return after_df.agg(count("*").alias("stored_rows")).select(
        lit(table_name).alias("table_name"),
        count_references(before_df).scalar().alias("erased_rows"),
        count_references(after_df).scalar().alias("missed_rows"),
        "stored_rows",
    )
