"""Jobs that ingest the feeds and clean the main tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.cleaning import CLEANERS, summarize_cleaning
from shoplens.plans.shop import Shop
from shoplens.primitives.joins import union_all
from shoplens.session import run_concurrently
from shoplens.sources.csv_feeds import RESTORED_OPTIONS, read_feed, restore_feed
from shoplens.sources.files import Location
from shoplens.sources.parquet import (
    read_table,
    save_clean_table,
    table_path,
    write_parquet,
)
from shoplens.sources.schemas import MAIN_TABLES
from shoplens.sources.workspace import resolve_output_folder, new_scratch_path


def scan_customers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived customer feed as CSV files, without cleaning it."""
    return _scan("customers", spark, data_dir)


def scan_products_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived catalogue feed as CSV files, without cleaning it."""
    return _scan("products", spark, data_dir)


def scan_purchases_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived purchase feed as CSV files, without cleaning it."""
    return _scan("purchases", spark, data_dir)


def scan_browsing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived page-view feed as CSV files, without cleaning it."""
    return _scan("browsing", spark, data_dir)


def load_customers_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and deduplicate the archived customer feed, fill null ages and save the table."""
    return _load_csv_feed("customers", spark, data_dir, output_dir)


def load_products_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and deduplicate the archived catalogue feed, fill null prices and save the table."""
    return _load_csv_feed("products", spark, data_dir, output_dir)


def load_purchases_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and deduplicate the archived purchase feed, fill null quantities and save the table."""
    return _load_csv_feed("purchases", spark, data_dir, output_dir)


def load_browsing_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and deduplicate the archived page-view feed and save the table."""
    return _load_csv_feed("browsing", spark, data_dir, output_dir)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated customers, with null ages set to -1."""
    return Shop(spark, data_dir).clean("customers")


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated products, with null prices set to 0."""
    return Shop(spark, data_dir).clean("products")


def clean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated purchase lines, with null quantities set to 0."""
    return Shop(spark, data_dir).clean("purchases")


def clean_browsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated page views."""
    return Shop(spark, data_dir).clean("browsing")


def export_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "purchases",
    mode: str = "overwrite",
) -> DataFrame:
    """Write a cleaned table as Parquet with the given save mode and return the full output table."""
    folder = _resolve_output_folder(spark, data_dir, output_dir)
    return write_parquet(
        Shop(spark, data_dir).clean(table), table_path(folder, table), mode
    )


def clean_shop_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and save the four main tables, and return counts of removed rows and filled values.

    Downstream jobs that use ``output_dir`` as their ``data_dir`` skip cleaning, the largest shuffle in most jobs.
    """
    shop = Shop(spark, data_dir)
    folder = _resolve_output_folder(spark, data_dir, output_dir)

    def clean_and_save(table: str) -> DataFrame:
        return summarize_cleaning(
            table, shop.raw(table), save_clean_table(shop.clean(table), folder, table)
        )

    return union_all(run_concurrently(spark, clean_and_save, MAIN_TABLES).values())


def _scan(feed: str, spark: SparkSession, data_dir: str) -> DataFrame:
    files = restore_feed(
        read_table(spark, data_dir, "export_lines"), feed, new_scratch_path(spark)
    )
    return read_feed(spark, files, feed, RESTORED_OPTIONS)


def _load_csv_feed(
    feed: str, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    folder = _resolve_output_folder(spark, data_dir, output_dir)
    return save_clean_table(CLEANERS[feed](_scan(feed, spark, data_dir)), folder, feed)


def _resolve_output_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> str:
    folder = resolve_output_folder(spark, output_dir)
    if Location(spark, folder).uri == Location(spark, data_dir).uri:
        raise ValueError(
            f"writing to {folder} would replace its raw tables; choose another output folder"
        )
    return folder
