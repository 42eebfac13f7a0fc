"""Read and write Parquet tables and datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.files import CommitLog, Location
from shoplens.sources.schemas import (
    COLUMNS,
    EVENT_TIME_COLUMNS,
    check_schema,
    get_schema_ddl,
)
from shoplens.sources.workspace import resolve_output_folder

_CLEAN_MARKER = "_CLEAN"
_BASE_LOG = "_base"


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path in a data folder. It may be a single file or a folder of files."""
    return f"{data_dir}/{table}.parquet"


def find_table(spark: SparkSession, data_dir: str, table: str) -> str:
    """Resolve a table's path in a data folder, falling back to the base folder's table if it is an overlay."""
    path = table_path(data_dir, table)
    if Location(spark, path).exists():
        return path
    _, base_paths = CommitLog(Location(spark, data_dir) / _BASE_LOG).latest()
    return (base_paths or {}).get(table, path)


def create_overlay(spark: SparkSession, overlay_dir: str, data_dir: str) -> str:
    """Set up ``overlay_dir`` as a data folder that falls back to ``data_dir`` for missing tables, and return it.

    This lets a job that repairs one table produce a valid input folder for all other jobs without copying the rest.
    """
    root = Location(spark, overlay_dir)
    base_paths = {
        table: Location(spark, find_table(spark, data_dir, table)).uri
        for table in COLUMNS
    }
    if any(path == table_path(root.uri, table) for table, path in base_paths.items()):
        raise ValueError(
            f"writing to {overlay_dir} would replace tables that the job reads; choose another output folder"
        )
    log = CommitLog(root / _BASE_LOG)
    version, current_paths = log.latest()
    if base_paths != current_paths:
        log.add(base_paths, after=version)
    return overlay_dir


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(get_schema_ddl(table)).parquet(
        find_table(spark, data_dir, table)
    )


def read_validated_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a raw table after validating that its files have the declared columns and types."""
    df = spark.read.parquet(path)
    check_schema(df, table)
    return df.select(*COLUMNS[table])


def check_tables(spark: SparkSession, data_dir: str) -> None:
    """Validate the schemas of a data folder's tables, since :func:`read_table` reads missing columns as null."""
    for table in COLUMNS:
        if Location(spark, path := find_table(spark, data_dir, table)).exists():
            read_validated_table(spark, path, table)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` with the given save mode and read back the full contents of ``path``."""
    df.write.parquet(path, mode=mode)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_dataset(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Overwrite the dataset ``name`` in an output folder and return the saved rows."""
    return write_parquet(
        df, f"{resolve_output_folder(df.sparkSession, output_dir)}/{name}"
    )


def save_clean_table(df: DataFrame, data_dir: str, table: str) -> DataFrame:
    """Overwrite a table in a data folder with cleaned rows, mark it as clean and return the saved rows.

    Event tables are sorted by event time within each file, so that a job reading a few days can skip most of the data.
    """
    path = table_path(data_dir, table)
    saved = write_parquet(
        (
            df.sortWithinPartitions(EVENT_TIME_COLUMNS[table])
            if table in EVENT_TIME_COLUMNS
            else df
        ),
        path,
    )
    folder = Location(df.sparkSession, path)
    (folder / _CLEAN_MARKER).create_json(
        {"files": folder.file_count(), "bytes": folder.size()}
    )
    return saved


def is_clean(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether a table's file count and size still match the marker written by :func:`save_clean_table`.

    A clean table is not cleaned again, because that would deduplicate rows that became identical when nulls were filled.
    """
    folder = Location(spark, find_table(spark, data_dir, table))
    if not folder.is_folder() or not (marker := folder / _CLEAN_MARKER).exists():
        return False
    return marker.read_json() == {
        "files": folder.file_count() - 1,
        "bytes": folder.size() - marker.size(),
    }
