"""Data skew helpers that detect hot keys, so that only those keys incur the cost of being split across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shoplens.primitives.joins import lookup
from shoplens.sources.workspace import materialize

LANE_SIZE = 16


def split_by_size(
    rows: DataFrame, key: str, threshold: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into those whose ``key`` has at most ``threshold`` rows and the hot-key rows (None if empty)."""
    hot_keys = materialize(_find_hot_keys(rows, key, threshold))
    if hot_keys.isEmpty():
        return rows, None
    return lookup(rows, hot_keys, key, "anti"), lookup(rows, hot_keys, key, "semi")


def fan_out(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    lane_size: int = LANE_SIZE,
) -> DataFrame:
    """Join ``rows`` to ``table`` (``inner`` or ``left``) when the join key may be skewed on both sides.

    Adaptive query execution sizes tasks by their input, so it misses skew caused by join fan-out. Hot keys in ``table``
    are salted into buckets of about ``lane_size`` rows, and the matching ``rows`` are replicated to every bucket.
    """
    hot_keys = _find_hot_keys(table, key, lane_size)
    if hot_keys.isEmpty():
        return lookup(rows, table, key, how)
    hot_keys = materialize(hot_keys)
    num_buckets = coalesce(ceil(col("_rows") / lane_size), lit(1))
    replicated = lookup(rows, hot_keys, key, "left").withColumn(
        "_lane", explode(sequence(lit(0), num_buckets - 1))
    )
    salted = lookup(table, hot_keys, key, "left").withColumn(
        "_lane", pmod(xxhash64(*table.columns), num_buckets)
    )
    joined = lookup(
        replicated, salted.withColumnRenamed("_rows", "_met"), [key, "_lane"], how
    )
    # Drop replicas sent to empty salt buckets, which a left join would otherwise return as unmatched rows.
    return joined.filter(col("_rows").isNull() | col("_met").isNotNull()).drop(
        "_lane", "_rows", "_met"
    )


def _find_hot_keys(rows: DataFrame, key: str, threshold: int) -> DataFrame:
    key_counts = (
        rows.filter(col(key).isNotNull()).groupBy(key).agg(count("*").alias("_rows"))
    )
    return key_counts.filter(col("_rows") > threshold)
