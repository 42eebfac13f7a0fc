"""Tests for sequence packing: textbook Karmarkar-Karp differencing examples and token ID round trips."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoplens.llm.packing import (
    difference,
    balance_windows,
    join_sequences,
    pack_documents,
)
from tests.comparing import collect_multiset, collect_rows
from tests.llm.texts import DOCUMENTS_SCHEMA, edge_case_documents, prose


def partition_loads(lengths, num_bins):
    return sorted(
        load
        for load, _ in difference(
            [(length, index) for index, length in enumerate(lengths)], num_bins
        )
    )


def reference_differencing(lengths, num_bins):
    partitions = [[0] * (num_bins - 1) + [length] for length in lengths]
    while len(partitions) > 1:
        partitions.sort(key=lambda sums: sums[-1] - sums[0])
        partitions.append(
            sorted(map(sum, zip(partitions.pop(), reversed(partitions.pop()))))
        )
    return [load for load in partitions[0] if load]


def test_differencing_matches_textbook_partitions():
    assert partition_loads([8, 7, 6, 5, 4], 2) == [14, 16]
    assert partition_loads([8, 7, 6, 5, 4], 3) == [8, 11, 11]


@pytest.mark.parametrize("count", [1, 2, 5, 17, 80])
def test_heap_based_differencing_matches_reference(count):
    lengths = random.Random(count).sample(range(1, 10**12), 60)
    assert partition_loads(lengths, count) == reference_differencing(lengths, count)


def test_window_count_increases_until_all_items_fit():
    lengths = [8, 7, 6, 5, 4, 15]
    assert sorted(
        sum(lengths[index] for index in window)
        for window in balance_windows(lengths, 15)
    ) == [8, 11, 11, 15]
    assert len(balance_windows([6] * 7, 10)) == 7 and balance_windows([], 10) == []


@pytest.mark.parametrize(("capacity", "grain"), [(1024, 256), (64, 100)])
def test_sequences_contain_every_token_exactly_once(frame, tokenizer, capacity, grain):
    rows = [
        *edge_case_documents(),
        *((doc_id, prose(doc_id, doc_id * 7)) for doc_id in range(60)),
        (70, " the" * (capacity - 1)),
    ]
    pieces_df = pack_documents(
        frame(DOCUMENTS_SCHEMA, rows), capacity, grain=grain, pool_bytes=50_000
    )
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids, _ in collect_rows(join_sequences(pieces_df))
    }
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for doc_id, start, length, doc_tokens, _, sequence_id, offset in collect_rows(
        pieces_df.orderBy("sequence_id", "offset")
    ):
        assert (
            offset == sequence_lengths[sequence_id]
            and length > 0
            and (length == doc_tokens or doc_tokens > capacity)
        )
        sequence_lengths[sequence_id] += length
        actual.update(
            (doc_id, doc_tokens, *token)
            for token in enumerate(
                sequences[sequence_id][offset : offset + length], start
            )
        )
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    assert (
        sequence_lengths
        == {sequence_id: len(ids) for sequence_id, ids in sequences.items()}
        and max(sequence_lengths.values()) == capacity
    )


def test_packing_needs_little_padding_and_is_independent_of_partitioning(
    spark, sample_dir
):
    documents_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    pieces_df = pack_documents(documents_df)
    assert (
        pieces_df.selectExpr(
            "sum(length) / 1024 / count(DISTINCT sequence_id)"
        ).first()[0]
        > 0.97
    )
    assert collect_multiset(pieces_df) == collect_multiset(
        pack_documents(documents_df.repartition(5))
    )


def test_duplicate_rows_are_distributed_across_pools(frame):
    pieces_df = pack_documents(
        frame(DOCUMENTS_SCHEMA, [(None, None)] * 1000), pool_bytes=25_700
    )
    sizes = collect_multiset(pieces_df.select("sequence_id")).values()
    assert len(sizes) == 10 and sum(sizes) == 1000 and max(sizes) < 150
