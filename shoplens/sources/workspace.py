"""Utilities for materializing intermediate results in a checkpoint folder shared by all executors."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import run_concurrently
from shoplens.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder in local mode only."""
    context = spark.sparkContext
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if context.master.split("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="shoplens-"))
    return context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, chosen: str | None) -> str:
    """Return ``chosen`` if set, otherwise a new output folder under the checkpoint folder."""
    return (
        chosen
        or Location(spark, get_checkpoint_folder(spark))
        .new_folder("shoplens-output")
        .path
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint folder, valid until the application or scratch scope ends."""
    return f"{_scope_folder.get() or _create_scratch_folder(spark, get_checkpoint_folder(spark))}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, so they do not accumulate in long-running jobs."""
    with _scoped_scratch_folder(spark) as folder:
        token = _scope_folder.set(folder.path)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet in the checkpoint folder and return a DataFrame that reads it back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    return _store(rows, new_scratch_path(rows.sparkSession), compression)


def materialize_concurrently(
    spark: SparkSession, *builders: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Build and materialize independent DataFrames concurrently."""
    return list(
        run_concurrently(spark, lambda build: materialize(build()), builders).values()
    )


def materialize_and_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete any intermediate results it wrote."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return _store(build(), path)


@contextmanager
def rolling(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of :func:`materialize` for checkpointing the state of an iterative algorithm.

    Each call deletes the previous checkpoint after writing the new one. The last is deleted when the block exits.
    """
    with ExitStack() as stack:

        def checkpoint(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                return _store(
                    rows,
                    (stack.enter_context(_scoped_scratch_folder(spark)) / "rows").path,
                )

        yield checkpoint


def _store(rows: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _scoped_scratch_folder(spark: SparkSession) -> AbstractContextManager[Location]:
    return Location(spark, get_checkpoint_folder(spark)).passing_folder(
        "shoplens-scratch"
    )


@functools.lru_cache(maxsize=16)
def _create_scratch_folder(spark: SparkSession, parent: str) -> str:
    return Location(spark, parent).new_folder("shoplens-scratch", temporary=True).path
