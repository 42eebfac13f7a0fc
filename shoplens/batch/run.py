"""Entry points for running the batch and publishing releases."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from shoplens.batch.config import BatchConfig, Parameters
from shoplens.batch.datasets import (
    DATASETS,
    compute_control_totals,
    get_dataset_builders,
    stage_table,
)
from shoplens.session import run_concurrently
from shoplens.sources.csv_feeds import read_feed
from shoplens.sources.parquet import (
    find_table,
    is_clean,
    read_validated_table,
    write_parquet,
)
from shoplens.sources.releases import Release, read_published
from shoplens.sources.schemas import MAIN_TABLES
from shoplens.sources.workspace import materialize


def run_batch(spark: SparkSession, config: BatchConfig) -> DataFrame:
    """Read and clean the four CSV feeds, overwrite the configured datasets, and return the output's control totals."""
    _validate_dataset_names(config.outputs)
    raw_tables = {
        table: read_feed(spark, path, table, config.csv_options)
        for table, path in config.inputs.items()
    }
    return write_datasets(spark, raw_tables, config.outputs, config.params)


def write_datasets(
    spark: SparkSession,
    raw_tables: Mapping[str, DataFrame],
    outputs: Mapping[str, str],
    params: Parameters,
    from_parquet: bool = False,
) -> DataFrame:
    """Clean the four tables, overwrite the datasets at ``outputs``, and return control totals for the written data.

    If ``from_parquet`` is true, tables that need no cleaning are read in place instead of being materialized.
    """

    def stage(table: str) -> DataFrame:
        staged_df = stage_table(table, raw_tables[table])
        return (
            staged_df
            if from_parquet and staged_df is raw_tables[table]
            else materialize(staged_df)
        )

    # Parse and clean each table once; each dataset then reads only the columns it needs.
    builders = get_dataset_builders(run_concurrently(spark, stage, raw_tables), params)
    return compute_control_totals(
        run_concurrently(
            spark, lambda name: write_parquet(builders[name](), outputs[name]), outputs
        )
    )


def build_release(
    spark: SparkSession,
    data_dir: str,
    path: str,
    name: str,
    params: Parameters,
    datasets: Collection[str] = DATASETS,
) -> Release:
    """Build any ``datasets`` missing from release ``name`` using the Parquet input tables, without publishing.

    Input schemas are validated before anything is written. The tables are then staged with the release, so a resumed
    run neither repeats the cleaning nor picks up data that arrived later.
    """
    _validate_dataset_names(datasets)
    paths = {table: find_table(spark, data_dir, table) for table in MAIN_TABLES}
    raw_tables = run_concurrently(
        spark, lambda table: read_validated_table(spark, paths[table], table), paths
    )
    release = Release(
        spark,
        path,
        name,
        {**asdict(params), "as_of": params.as_of.isoformat(), "data_dir": data_dir},
    )

    def stage(table: str) -> DataFrame:
        staged_df = (
            raw_tables[table]
            if is_clean(spark, data_dir, table)
            else stage_table(table, raw_tables[table])
        )
        return release.ensure(table, lambda: staged_df)

    builders = get_dataset_builders(run_concurrently(spark, stage, raw_tables), params)
    run_concurrently(
        spark, lambda dataset: release.ensure(dataset, builders[dataset]), datasets
    )
    return release


def publish_release(
    spark: SparkSession, data_dir: str, path: str, name: str, params: Parameters
) -> DataFrame:
    """Build or resume a release, publish it atomically, and return control totals for the published datasets."""
    build_release(spark, data_dir, path, name, params).publish(DATASETS)
    return compute_control_totals(read_published(spark, path))


def _validate_dataset_names(datasets: Collection[str]) -> None:
    if not datasets or not set(datasets) <= set(DATASETS):
        raise ValueError(
            f"choose datasets among {', '.join(DATASETS)}, got {', '.join(datasets) or 'none'}"
        )
