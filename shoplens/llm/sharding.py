"""Assign documents to shards by best-fit-decreasing bin packing, keeping identical texts together.

Groups of the same size are interchangeable, and the best-fit shard stays the best fit until it has no room for
another. The exact packing can therefore be planned from a histogram of group sizes. For a total size of ``n``, the
histogram has fewer than ``sqrt(2 * n)`` entries; groups and rows stay on the executors.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    octet_length,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
)

from shoplens.llm.arrays import lengths_to_offsets
from shoplens.llm.frames import with_computed_columns, digest, utf8_bytes
from shoplens.llm.search_tree import SearchTree
from shoplens.primitives.joins import lookup
from shoplens.primitives.ordering import MAX_SORTED, with_row_number, running_totals
from shoplens.sources.workspace import materialize_and_cleanup, materialize

Histogram = Sequence[tuple[int, int]]

_PAGE_BITS = 6
# Relative tolerance of the binary search for the minimum capacity.
_PRECISION = 1e-4


class ShardRun(NamedTuple):
    """A run of consecutive groups, in descending size order, assigned to one shard."""

    shard: int
    groups: int


def shard_by_capacity(documents: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack documents into shards of at most ``capacity``, adding ``size``, ``shard`` and ``slot`` columns.

    A document's size is the UTF-8 byte length of its text plus 1. Documents with identical text (null is treated as
    empty) form a group that is never split; a group that exceeds the capacity gets its own shard. Shards, and the
    slots within each shard, are numbered consecutively from 0. Slots are ordered by text digest and then by
    ``doc_id``, nulls first. Duplicate rows each get their own slot.
    """
    if capacity < 1:
        raise ValueError(f"a shard needs room for a byte, got {capacity}")
    return _assign_shards(
        documents, functools.partial(best_fit_decreasing, capacity=capacity)
    )


def shard_by_count(documents: DataFrame, shards: int) -> DataFrame:
    """Like :func:`shard_by_capacity`, but balance sizes using the minimum capacity that fits in ``shards`` shards."""
    if shards < 1:
        raise ValueError(f"there must be a shard, got {shards}")
    return _assign_shards(documents, functools.partial(tightest_packing, shards=shards))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``. Reading a shard's files in name order gives slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def best_fit_decreasing(histogram: Histogram, capacity: int) -> list[ShardRun]:
    """Assign groups, given as ``(size, count)`` pairs, largest first to the fullest shard they fit in, or a new one.

    Ties go to the lowest shard ID.
    """
    open_shards: SearchTree[tuple[int, int]] = SearchTree()
    runs, n_shards = [], 0
    for size, n_remaining in sorted(histogram, reverse=True):
        while n_remaining:
            free_space, shard = open_shards.pop_at_least((size, 0)) or (
                max(capacity, size),
                n_shards,
            )
            n_shards = max(n_shards, shard + 1)
            n_assigned = min(free_space // size, n_remaining)
            runs.append(ShardRun(shard, n_assigned))
            n_remaining -= n_assigned
            open_shards.add((free_space - n_assigned * size, shard))
    return runs


def tightest_packing(histogram: Histogram, shards: int) -> list[ShardRun]:
    """Binary search for the lowest-capacity :func:`best_fit_decreasing` packing with at most ``shards`` shards."""

    def try_pack(capacity: int) -> list[ShardRun] | None:
        runs = best_fit_decreasing(histogram, capacity)
        return runs if all(run.shard < shards for run in runs) else None

    lower_bound = _target_shard_size(histogram, shards) - 1
    step = tolerance = max(int(lower_bound * _PRECISION), 1)
    while (best := try_pack(lower_bound + step)) is None:
        lower_bound, step = lower_bound + step, 2 * step
    while (step := step // 2) >= tolerance:
        if (runs := try_pack(lower_bound + step)) is None:
            lower_bound += step
        else:
            best = runs
    return best


def _target_shard_size(histogram: Histogram, shards: int) -> int:
    """Return the mean size of the remaining shards after each group larger than that mean gets its own shard."""
    total = sum(size * count for size, count in histogram)
    for size, count in sorted(histogram, reverse=True):
        if size * shards <= total:
            break
        total = total - size * count
        shards = shards - count
    return max(-(-total // shards), 1)


def _assign_shards(
    documents: DataFrame, planner: Callable[[Histogram], list[ShardRun]]
) -> DataFrame:
    def assign_slots(rows: DataFrame) -> DataFrame:
        placements = materialize_and_cleanup(
            rows.sparkSession, lambda: _compute_placements(rows, planner)
        )
        if placements.filter(col("rows") > MAX_SORTED).isEmpty():
            row_number = F.row_number().over(
                Window.partitionBy("member").orderBy("member")
            )
            assigned = rows.withColumn("place", row_number).join(placements, "member")
        else:
            numbered = with_row_number(
                rows.withColumn("origin", spark_partition_id()), ["origin"], ["member"]
            )
            assigned = lookup(numbered, placements, "member")
        return assigned.withColumn("slot", col("first_slot") + col("place") - 1)

    member_key = struct(digest().alias("group"), col("doc_id"))
    size = octet_length(utf8_bytes()).cast("long") + 1
    return with_computed_columns(
        documents,
        {"member": member_key, "size": size},
        assign_slots,
        ["size", "shard", "slot"],
    )


def _compute_placements(
    rows: DataFrame, planner: Callable[[Histogram], list[ShardRun]]
) -> DataFrame:
    """Return the ``shard``, row count (``rows``) and ``first_slot`` of each ``member``, a (digest, doc_id) key."""
    members = materialize(
        rows.groupBy("member").agg(
            F.count("*").alias("rows"), F.sum("size").alias("size")
        )
    )
    groups = materialize(
        members.groupBy("member.group").agg(F.sum("size").alias("size"))
    )
    histogram = groups.groupBy("size").count().toArrow()
    runs = planner(
        list(zip(histogram["size"].to_pylist(), histogram["count"].to_pylist()))
    )
    assigned = lookup(
        members.select("member", "rows", "member.group"),
        _map_groups_to_shards(groups, runs),
        "group",
    ).drop("group")
    cumulative = running_totals(assigned, ["member"], {"slots": col("rows")}, ["shard"])
    return cumulative.select(
        "member",
        "shard",
        "rows",
        (col("slots_so_far") - col("rows")).alias("first_slot"),
    )


def _map_groups_to_shards(groups: DataFrame, runs: list[ShardRun]) -> DataFrame:
    """Map each ``group`` to the ``shard`` of the run containing its rank. Binning the ranks makes this an equi-join."""
    shards, counts = np.array(runs, np.int64).reshape(-1, 2).T
    offsets = lengths_to_offsets(counts)
    run_ranges = pa.table(
        {
            "shard": shards.astype(np.int32),
            "first": offsets[:-1] + 1,
            "last": offsets[1:],
        }
    )
    bins = sequence(shiftright("first", _PAGE_BITS), shiftright("last", _PAGE_BITS))
    binned_runs = groups.sparkSession.createDataFrame(run_ranges).withColumn(
        "page", explode(bins)
    )
    ranked = with_row_number(groups, [desc("size"), "group"]).withColumn(
        "page", shiftright("place", _PAGE_BITS)
    )
    return (
        ranked.join(binned_runs.hint("merge"), "page")
        .filter("place BETWEEN first AND last")
        .select("group", "shard")
    )
