"""Jobs that report, quarantine or repair inconsistent data.

A repaired table is written to an overlay: a subdirectory of ``output_dir`` that falls back to ``data_dir`` for all
other tables. Any job, including another repair, can use the overlay as its data directory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoplens.functions.nulls import all_not_null
from shoplens.operators import accounts, erasure, quality, reconciliation, sessions
from shoplens.plans.shop import REPORTING_DAY, Shop, quarter_ending
from shoplens.primitives.joins import lookup, union_all
from shoplens.session import run_concurrently
from shoplens.sources.csv_feeds import validate_lines
from shoplens.sources.parquet import (
    create_overlay,
    save_clean_table,
    save_dataset,
    table_path,
    write_parquet,
)
from shoplens.sources.schemas import MAIN_TABLES
from shoplens.sources.workspace import materialize, resolve_output_folder


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, conflicting keys, nulls, non-positive quantities and orphan keys in the raw tables."""
    return quality.data_quality_report(*map(Shop(spark, data_dir).raw, MAIN_TABLES))


def daily_feed_health(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY, factor: float = 2
) -> DataFrame:
    """Flag days in the quarter with missing purchases or views, or with abnormally low or high row counts."""
    shop = Shop(spark, data_dir)
    return quality.daily_feed_health(
        shop.raw("purchases"),
        shop.raw("browsing"),
        quarter_ending(as_of),
        factor=factor,
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw purchases with reported revenue by month, showing what is dropped, counted once or overcounted."""
    shop = Shop(spark, data_dir)
    return reconciliation.revenue_reconciliation(
        shop.raw("customers"), shop.raw("products"), shop.raw("purchases")
    )


def csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each feed's well-formed lines to a typed table in ``parsed``, and quarantine the rest with a reason."""
    lines = Shop(spark, data_dir).raw("export_lines")
    output_root = resolve_output_folder(spark, output_dir)

    def ingest_feed(feed: str) -> DataFrame:
        validated = materialize(validate_lines(lines, feed))
        write_parquet(
            validated.filter(~all_not_null("reason")).select("parsed.*"),
            table_path(f"{output_root}/parsed", feed),
        )
        return validated.filter(all_not_null("reason")).drop("parsed")

    return save_dataset(
        union_all(run_concurrently(spark, ingest_feed, MAIN_TABLES).values()),
        output_root,
        "quarantined_lines",
    )


def purchase_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DAY,
) -> DataFrame:
    """Write valid purchase lines to ``audited``, and quarantine the rest with all of their failure reasons."""
    shop = Shop(spark, data_dir)
    output_root = resolve_output_folder(spark, output_dir)
    overlay_dir = create_overlay(spark, f"{output_root}/audited", data_dir)
    audit = quality.audit_purchases(
        shop.raw("purchases"), shop.raw("customers"), shop.raw("products"), as_of
    )
    audited = materialize(audit)
    is_valid = col("reasons") == ""
    save_clean_table(
        audited.filter(is_valid).drop("copies", "reasons"), overlay_dir, "purchases"
    )
    return save_dataset(audited.filter(~is_valid), output_root, "quarantined_purchases")


def crawler_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_pace: int = 20,
) -> DataFrame:
    """Detect crawler sessions, and write the remaining cleaned views to ``accepted`` for downstream jobs."""
    browsing = materialize(Shop(spark, data_dir).clean("browsing"))
    output_root = resolve_output_folder(spark, output_dir)
    overlay_dir = create_overlay(spark, f"{output_root}/accepted", data_dir)
    crawlers = save_dataset(
        sessions.crawler_sessions(browsing, max_pace), output_root, "crawler_sessions"
    )
    save_clean_table(
        lookup(browsing, crawlers, "session_id", "anti"), overlay_dir, "browsing"
    )
    return crawlers


def resolve_customer_conflicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one merged row per customer id to ``resolved``, so conflicting rows no longer duplicate sales in joins."""
    customers = Shop(spark, data_dir).raw("customers")
    output_root = resolve_output_folder(spark, output_dir)
    overlay_dir = create_overlay(spark, f"{output_root}/resolved", data_dir)
    resolved = save_dataset(
        accounts.resolve_customer_conflicts(customers),
        output_root,
        "resolved_customers",
    )
    write_parquet(resolved.drop("versions"), table_path(overlay_dir, "customers"))
    return resolved


def impute_missing_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or out-of-range ages with the city median, so that fewer customers are unclassified."""
    return accounts.impute_missing_ages(Shop(spark, data_dir).raw("customers"))


def duplicate_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of duplicate accounts that belong to the same person."""
    return accounts.find_duplicate_account_groups(
        Shop(spark, data_dir).raw("customers")
    )


def erase_deleted_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write copies of the tables with deleted accounts erased, and return an erasure summary per table.

    The copies go to ``erased`` in the output directory. Deleting the source tables is left to their owner.
    """
    shop = Shop(spark, data_dir)
    overlay_dir = create_overlay(
        spark, f"{resolve_output_folder(spark, output_dir)}/erased", data_dir
    )
    deleted_customers = materialize(
        erasure.get_deleted_customers(shop.raw("customer_updates"))
    )

    def erase_from_table(table: str) -> DataFrame:
        if table in MAIN_TABLES:
            before = shop.clean(table)
            after = save_clean_table(
                erasure.erased(before, table, deleted_customers), overlay_dir, table
            )
        else:
            before = shop.raw(table)
            after = write_parquet(
                erasure.erased(before, table, deleted_customers),
                table_path(overlay_dir, table),
            )
        return erasure.summarize_erasure(table, before, after, deleted_customers)

    return union_all(
        run_concurrently(
            spark,
            erase_from_table,
            ("customers", "purchases", "browsing", "customer_updates"),
        ).values()
    )
