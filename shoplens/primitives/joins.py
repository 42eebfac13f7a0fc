"""Skew-resistant equi-joins that spread hot keys across tasks."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    inline,
    lit,
    struct,
    xxhash64,
)

MAX_BROADCAST_HASHES = 1_000_000
PAIRS_PER_TASK = 20_000_000


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a lookup ``table`` with few rows per key.

    Spark broadcasts the table if it measures it as small. Otherwise adaptive query execution (AQE) splits the skewed
    partitions, but only if the join reads directly from two shuffles and nothing downstream reuses its partitioning.
    A table that was just aggregated by the join key breaks the first condition, and a subsequent aggregation on that
    key breaks the second. A dummy join key gives the join its own partitioning, so both hold. The dummy key is
    always 0, but is not a literal, which the optimizer would remove.
    """
    keys = [on] if isinstance(on, str) else list(on)
    dummy_key = {"_keyed": F.hash(keys[0]).bitwiseAND(0)}
    return (
        rows.withColumns(dummy_key)
        .join(table.withColumns(dummy_key), [*keys, *dummy_key], how)
        .drop(*dummy_key)
    )


def repartition_by_tile(
    rows: DataFrame, keys: Sequence[str], num_pairs: int, min_tasks: int = 1
) -> DataFrame:
    """Repartition one side of :func:`join_tiles` by its tile ``keys``, so grouping within tiles needs no extra shuffle.

    The partition count is based on the expected output size, ``num_pairs``, because AQE sizes tasks by their input
    and would coalesce all the tiles into a few partitions.
    """
    num_partitions = max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        num_pairs // PAIRS_PER_TASK,
    )
    return rows.repartition(max(num_partitions, min_tasks), *keys)


def join_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    num_pairs: int,
    min_tasks: int = 1,
) -> DataFrame:
    """Join two DataFrames, split into tiles of bounded size, on their tile ``keys``, yielding about ``num_pairs`` rows.

    The join never broadcasts, because size estimates ignore the rows that tiling replicates.
    """
    left, right = (
        repartition_by_tile(side, keys, num_pairs, min_tasks) for side in (left, right)
    )
    return left.join(right.hint("merge"), list(keys))


def find_new_rows(rows: DataFrame, existing: DataFrame, row_count: int) -> DataFrame:
    """Return the distinct rows that are not in ``existing``, using null-safe equality. Column types must match.

    Unlike ``subtract``, this needs a single shuffle, preceded by map-side deduplication. If ``row_count``, the number
    of ``rows``, is small, a broadcast semi join on their hashes filters out most of ``existing`` before that shuffle.
    """
    if row_count <= MAX_BROADCAST_HASHES:
        digest = xxhash64(*existing.columns)
        existing = existing.join(
            broadcast(rows.select(digest.alias("_hash"))),
            digest == col("_hash"),
            "semi",
        )
    tagged = rows.withColumn("_seen", lit(False)).unionByName(
        existing.withColumn("_seen", lit(True))
    )
    return (
        tagged.groupBy(*existing.columns)
        .agg(bool_or("_seen").alias("_seen"))
        .filter(~col("_seen"))
        .drop("_seen")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return functools.reduce(lambda acc, df: acc.unionByName(df), dfs)


def to_directed_pairs(pairs: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Expand each pair (``a``, ``b``) into one row per direction in a single pass, keeping the other columns."""
    forward = struct(col("a").alias(source_col), col("b").alias(target_col))
    backward = struct(col("b").alias(source_col), col("a").alias(target_col))
    other_cols = [column for column in pairs.columns if column not in ("a", "b")]
    return pairs.select(inline(array(forward, backward)), *other_cols)


def join_pair_attributes(
    pairs: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``table`` to both sides (``a`` and ``b``) of each pair, suffixing its columns with ``_a`` and ``_b``."""
    for side in ("a", "b"):
        renamed = table.toDF(
            *(side if column == key else f"{column}_{side}" for column in table.columns)
        )
        pairs = lookup(pairs, renamed, side, how)
    return pairs
