"""Jobs that run the full batch pipeline on a data folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from shoplens.batch.config import BatchConfig, Parameters
from shoplens.batch.datasets import DATASETS
from shoplens.batch.repair import repair_tables
from shoplens.batch.run import build_release, publish_release, run_batch, write_datasets
from shoplens.plans.shop import REPORTING_DAY, Shop
from shoplens.primitives.joins import union_all
from shoplens.session import run_concurrently
from shoplens.sources.csv_feeds import RESTORED_OPTIONS, restore_feed
from shoplens.sources.parquet import create_overlay, table_path, write_parquet
from shoplens.sources.schemas import MAIN_TABLES
from shoplens.sources.workspace import resolve_output_folder, new_scratch_path


def batch_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DAY,
) -> DataFrame:
    """Restore the four archived CSV feeds, write the eight datasets from them and report their control totals."""
    lines = Shop(spark, data_dir).raw("export_lines")
    folder = resolve_output_folder(spark, output_dir)
    config = BatchConfig(
        inputs=run_concurrently(
            spark,
            lambda feed: restore_feed(lines, feed, new_scratch_path(spark)),
            MAIN_TABLES,
        ),
        outputs={dataset: f"{folder}/{dataset}" for dataset in DATASETS},
        params=Parameters(as_of),
        csv_options=RESTORED_OPTIONS,
    )
    return run_batch(spark, config)


def batch_resume_and_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DAY,
    stop_after: int = 4,
) -> DataFrame:
    """Build part of the daily release, then resume from the output on disk and publish it."""
    folder = resolve_output_folder(spark, output_dir)
    name = f"release-{as_of}"
    params = Parameters(as_of)
    build_release(spark, data_dir, folder, name, params, DATASETS[:stop_after])
    return publish_release(spark, data_dir, folder, name, params)


def repair_and_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DAY,
) -> DataFrame:
    """Write the repaired tables and quarantined rows, then write the eight datasets from the repaired data.

    The ``repaired`` overlay reads products from the original data folder. Returns the datasets' control totals, plus
    the row count and distinct customer count of each repaired table.
    """
    source = Shop(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    shop = Shop(spark, create_overlay(spark, f"{folder}/repaired", data_dir))
    repaired, quarantined = repair_tables(
        {table: source.raw(table) for table in (*MAIN_TABLES, "customer_updates")},
        as_of,
    )
    dfs_by_path = {
        table_path(shop.data_dir, table): df for table, df in repaired.items()
    }
    dfs_by_path |= {
        table_path(f"{folder}/quarantine", table): df
        for table, df in quarantined.items()
    }
    run_concurrently(
        spark, lambda path: write_parquet(dfs_by_path[path], path), dfs_by_path
    )

    def compute_control_totals(table: str) -> DataFrame:
        counts = shop.raw(table).agg(
            lit(table), count("*"), count_distinct("customer_id")
        )
        return counts.toDF("dataset", "row_count", "control_total")

    outputs = {dataset: f"{folder}/{dataset}" for dataset in DATASETS}
    input_tables = {table: shop.raw(table) for table in MAIN_TABLES}
    totals = write_datasets(
        spark, input_tables, outputs, Parameters(as_of), from_parquet=True
    )
    return union_all([totals, *map(compute_control_totals, repaired)])
