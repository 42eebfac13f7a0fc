"""Tests for sharding against a best-fit decreasing reference that assigns one group at a time."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from shoplens.llm import sharding
from shoplens.llm.search_tree import SearchTree
from shoplens.llm.sharding import (
    best_fit_decreasing,
    shard_by_count,
    shard_by_capacity,
    write_shards,
)
from tests.comparing import collect_multiset, collect_rows
from tests.llm.texts import DOCUMENTS_SCHEMA, edge_case_documents, prose


def reference_sharding(sizes, capacity):
    shard_sizes, assignments = [], []
    for size in sorted(sizes, reverse=True):
        candidates = [
            (-shard_size, shard)
            for shard, shard_size in enumerate(shard_sizes)
            if shard_size + size <= capacity
        ]
        if not candidates:
            shard_sizes.append(0)
        assignments.append(min(candidates)[1] if candidates else len(shard_sizes) - 1)
        shard_sizes[assignments[-1]] += size
    return assignments, shard_sizes


def validate_and_get_shard_sizes(sharded_df, rows):
    """Check that all rows are present, identical texts share a shard and slots are contiguous; return shard sizes."""
    result_rows = collect_rows(sharded_df)
    shards_by_text = defaultdict(set)
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for _, text, size, shard, slot in result_rows:
        assert size == len((text or "").encode()) + 1
        shards_by_text[text or ""].add(shard)
        slots_by_shard[shard].append(slot)
        shard_sizes[shard] += size
    assert Counter(row[:2] for row in result_rows) == Counter(rows) and all(
        len(shards) == 1 for shards in shards_by_text.values()
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert sorted(shard_sizes) == list(range(len(shard_sizes)))
    return [shard_sizes[shard] for shard in sorted(shard_sizes)]


@pytest.mark.parametrize("capacity", [1, 20, 35, 400])
def test_best_fit_on_size_histogram_matches_reference(capacity):
    sizes = random.Random(capacity).choices(range(1, 31), k=500)
    runs = best_fit_decreasing(list(Counter(sizes).items()), capacity)
    assert [run.shard for run in runs for _ in range(run.groups)] == reference_sharding(
        sizes, capacity
    )[0]


def test_search_tree_stays_balanced_with_sorted_inserts():
    tree = SearchTree()
    for key in range(0, 40_000, 2):
        tree.add(key)
    assert [tree.pop_at_least(key) for key in (7, 7, 12, -1, 39_999)] == [
        8,
        10,
        12,
        0,
        None,
    ]


@pytest.mark.parametrize("max_sorted", [1, 10_000])
def test_shard_by_capacity_matches_best_fit_reference(
    frame, as_if_large, monkeypatch, max_sorted
):
    monkeypatch.setattr(sharding, "MAX_SORTED", max_sorted)
    rows = [
        *edge_case_documents(),
        *((doc_id, prose(doc_id % 150, doc_id % 150)) for doc_id in range(200)),
    ]
    group_sizes = Counter()
    for _, text in rows:
        group_sizes[text or ""] += len((text or "").encode()) + 1
    assert (
        validate_and_get_shard_sizes(
            shard_by_capacity(frame(DOCUMENTS_SCHEMA, rows), 5000), rows
        )
        == reference_sharding(group_sizes.values(), 5000)[1]
    )


def test_skewed_group_leaves_other_shards_balanced(frame):
    rows = [
        (doc_id, prose(doc_id, doc_id % 90) if doc_id % 3 else prose(0, 45))
        for doc_id in range(900)
    ]
    skewed_size, *other_sizes = validate_and_get_shard_sizes(
        shard_by_count(frame(DOCUMENTS_SCHEMA, rows), 8), rows
    )
    assert (
        skewed_size == 300 * (len(prose(0, 45).encode()) + 1)
        and len(other_sizes) == 7
        and min(other_sizes) > 0.99 * max(other_sizes)
    )


def test_tie_breaking_is_independent_of_partitioning(frame):
    documents_df = frame(
        DOCUMENTS_SCHEMA, [(doc_id, f"{doc_id:03}") for doc_id in range(80)]
    )
    sharded_df = shard_by_count(documents_df, 8)
    assert collect_multiset(sharded_df.select("shard")) == {
        (shard,): 10 for shard in range(8)
    }
    assert collect_multiset(sharded_df) == collect_multiset(
        shard_by_count(documents_df.repartition(3), 8)
    )


def test_shards_are_written_in_slot_order(frame, as_if_large, tmp_path):
    sharded_df = shard_by_count(
        frame(DOCUMENTS_SCHEMA, [(doc_id, prose(doc_id, 9)) for doc_id in range(50)]), 3
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=*/part-*"))
    written_rows = [
        (text,) for file in files for text in pq.read_table(file)["text"].to_pylist()
    ]
    assert written_rows == collect_rows(
        sharded_df.orderBy("shard", "slot").select("text")
    )
