"""Tests for repeated passage detection against a brute-force sliding-window count."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from shoplens.llm import corpus, repeats
from shoplens.llm.repeats import bucket_pointers, find_repeats, remove_repeats
from tests.comparing import collect_multiset, final_plan, collect_rows
from tests.llm.texts import DOCUMENTS_SCHEMA, edge_case_documents, prose


def brute_force(rows, length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[start : start + length]
        for _, data in encoded
        for start in range(len(data) - length + 1)
    )
    for doc_id, data in encoded:
        repeat_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if window_counts[data[start : start + length]] > 1:
                repeat_mask[start : start + length] = True
        boundaries = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).tolist()
        yield doc_id, tuple(zip(boundaries[::2], boundaries[1::2])), bytes(
            itertools.compress(data, ~repeat_mask)
        )


def assert_matches_brute_force(frame, rows, length):
    result_rows = collect_rows(
        find_repeats(frame(DOCUMENTS_SCHEMA, rows), length).drop("text")
    )
    actual = Counter(
        (doc_id, tuple((span["start"], span["end"]) for span in spans), kept_bytes)
        for doc_id, spans, kept_bytes in result_rows
    )
    assert actual == Counter(brute_force(rows, length))


@pytest.mark.parametrize("depth", [1, 5, 8, 9, 21, 200])
def test_bucket_pointers_order_suffixes_by_prefix(depth):
    rng = random.Random(depth)
    passage = bytes(rng.choices(b"\0ab\xff", k=300))
    data = (
        passage
        + b"a" * 250
        + passage[40:]
        + bytes(rng.choices(b"ab", k=400))
        + b"\0" * 220
    )
    pointers = bucket_pointers(np.frombuffer(data, np.uint8), depth)
    sorted_prefixes = sorted(
        (data[start : start + depth], pointers[start])
        for start in range(len(data) - depth + 1)
    )
    for (prefix, pointer), (next_prefix, next_pointer) in itertools.pairwise(
        sorted_prefixes
    ):
        assert (
            pointer == next_pointer if prefix == next_prefix else pointer < next_pointer
        )


@pytest.mark.parametrize("length", [1, 7, 16])
def test_small_alphabet_texts_match_brute_force_across_blocks(
    frame, as_if_large, monkeypatch, length
):
    monkeypatch.setattr(corpus, "BLOCK_BYTES", 1000)
    rng = random.Random(length)
    halves = [
        ["".join(rng.choices("abé", k=rng.randrange(60))) for _ in range(2)]
        for _ in range(80)
    ]
    rows = [(doc_id, chr(40 + doc_id).join(pair)) for doc_id, pair in enumerate(halves)]
    assert_matches_brute_force(frame, rows, length)


def test_handles_boundaries_overlaps_and_edge_cases(frame):
    passage, other_passage = (prose(seed).replace("é", "e") for seed in (1, 2))
    rows = [
        (1, f"<{passage[:200]}>"),
        (2, f"[{passage[:200]}]"),
        (3, f"<{other_passage[:199]}>"),
        (4, f"[{other_passage[:199]}]"),
        (5, passage[300:450]),
        (6, passage[450:]),
        (7, passage[300:]),
        (8, "y" * 200),
        (9, "z" * 201),
        (10, "ab " * 30_000),
        (11, prose(920, 40_000)[65_000:66_000] + prose(920, 40_000)[-300:]),
    ]
    assert_matches_brute_force(frame, [*rows, *edge_case_documents()], 200)


def test_skewed_anchors_are_split_without_missing_repeats(
    frame, as_if_large, monkeypatch
):
    monkeypatch.setattr(repeats, "MAX_SNIPPETS_PER_ANCHOR", 3)
    monkeypatch.setattr(repeats, "_ARRAY_BYTES", 2000)
    passage = prose(0, 60)
    rows = [
        (
            doc_id,
            f"{prose(doc_id, 40)}{passage if doc_id % 3 == 0 else ''}{prose(-doc_id - 1, 40)}",
        )
        for doc_id in range(1, 240)
    ]
    assert_matches_brute_force(frame, rows, 200)


def test_removal_preserves_valid_utf8_and_drops_emptied_documents(frame):
    passage = prose(1)
    unchanged_rows = [(4, prose(4)), (5, None), (6, " "), (7, "short"), (7, "short")]
    rows = [
        (1, f"first ä{passage}é end"),
        (2, f"second Ĥ{passage}è end"),
        (3, f" {passage}\n"),
        *unchanged_rows,
    ]
    assert collect_multiset(remove_repeats(frame(DOCUMENTS_SCHEMA, rows))) == Counter(
        [(1, "first  end"), (2, "second  end"), *unchanged_rows]
    )


def test_span_join_does_not_shuffle_a_copy_of_the_text(spark, odd_corpus, as_if_large):
    documents_df = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    result_df = find_repeats(documents_df)
    assert result_df.columns == [*documents_df.columns, "spans", "kept"]
    assert not re.search(r"text#\d+ AS _\d", final_plan(result_df))
