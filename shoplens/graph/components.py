"""Connected components by randomized contraction (Boegeholz, Brand and Todor, 2020)."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from shoplens.primitives.joins import lookup, join_pair_attributes
from shoplens.sources.workspace import materialize_and_cleanup, materialize, rolling

# Number of Arrow batches a task holds in memory at once (one million edges at the default batch size).
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a component ``label`` for each non-isolated ``node``. The label is an arbitrary node in the component.

    In each iteration, every task computes components over its local edges, and each node is merged into the
    lowest-hash node that any task connected it to. The contracted graph shrinks by at least a constant factor, so even
    long chains need only a logarithmic number of iterations. High-degree nodes are only aggregated or looked up.

    Args:
        edges: Undirected edges between integer nodes ``a`` and ``b``. Duplicates are allowed.
    """
    return materialize_and_cleanup(
        edges.sparkSession, lambda: _contract_graph(_canonicalize_edges(edges))
    )


def relabel(labels: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Remap each ``label`` by looking it up as a ``node`` in ``label_mapping``. Unmatched labels are unchanged."""
    joined = lookup(
        labels,
        label_mapping.select("node", "label").toDF("label", "next"),
        "label",
        "left",
    )
    return joined.select("node", coalesce("next", "label").alias("label"))


def assign_group_ids(labels: DataFrame) -> DataFrame:
    """Convert arbitrary labels to ``node``, ``group_id`` (the group's minimum node id) and ``group_size``."""
    labels = materialize(labels)
    groups = labels.groupBy("label").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return lookup(labels, groups, "label").select("node", "group_id", "group_size")


def _contract_graph(edges: DataFrame) -> DataFrame:
    mappings = []
    empty_labels = edges.limit(0).toDF("node", "label")
    with rolling(edges.sparkSession) as checkpoint:
        while not (edges := checkpoint(edges)).isEmpty():
            mappings.append(materialize(_elect_leaders(edges, seed=len(mappings))))
            edges = _canonicalize_edges(
                join_pair_attributes(edges, mappings[-1], "node")
                .select("label_a", "label_b")
                .toDF("a", "b")
            )
    labels = mappings.pop() if mappings else empty_labels
    while mappings:
        labels = relabel(mappings.pop(), labels)
    return labels


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(itertools.islice(batches, _BATCHES_PER_CHUNK)):
            a, b, hash_a, hash_b = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            # The hash is collision-free on integers, so this indexes the nodes in hash order.
            _, first_idx, endpoints = np.unique(
                np.concatenate([hash_a, hash_b]), return_index=True, return_inverse=True
            )
            nodes = np.concatenate([a, b])[first_idx]
            roots = np.arange(len(first_idx))
            left, right = np.split(endpoints, 2)
            while (left != right).any():
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while (roots != roots[roots]).any():
                    roots = roots[roots]
                left, right = roots[left], roots[right]
            yield pa.record_batch({"a": nodes, "b": nodes[roots]})

    hashed_edges = edges.select(
        "a", "b", *(xxhash64(lit(seed), col).alias(f"hash_{col}") for col in ("a", "b"))
    )
    local_roots = hashed_edges.mapInArrow(find_local_roots, edges.schema).toDF(
        "node", "option"
    )
    return local_roots.groupBy("node").agg(
        min_by("option", xxhash64(lit(seed), "option")).alias("label")
    )
