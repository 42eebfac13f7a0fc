"""Spark session setup for the CLI, and concurrent execution of independent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    # Skewed joins rely on adaptive query execution to split their partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A megabyte of IDs can expand into a million pairs or offers, which is worth spreading over idle cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Iterative and streaming jobs reuse more generated classes than fit in the default cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes building long plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    app_name: str = "shoplens", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults, overridden by ``config``. Sizing is left to the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SPARK_CONFIG, **(config or {})})
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Run ``action`` for all keys concurrently, so that one job's straggler tasks don't leave the cluster idle.

    All actions run to completion before the first failure is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            key: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), key
            )
            for key in keys
        }
    return {key: future.result() for key, future in futures.items()}
