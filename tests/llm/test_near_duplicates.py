"""Tests for near-duplicate detection against brute-force pairwise weighted Jaccard similarity."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from shoplens.llm import corpus, near_duplicates
from shoplens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
    weighted_minhash,
)
from tests.comparing import collect_multiset
from tests.llm.texts import DOCUMENTS_SCHEMA, replace_words, edge_case_documents, prose


def brute_force(rows, config):
    def count_shingles(text):
        words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        starts = range(max(len(words) - config.width + 1, bool(words)))
        return Counter(tuple(words[start : start + config.width]) for start in starts)

    shingle_counts = [count_shingles(text) for _, text in rows]
    doc_freq = Counter(shingle for doc in shingle_counts for shingle in doc)
    n = len(rows)
    weights = [
        {
            s: (1 + math.log(tf)) * (1 + math.log(n / doc_freq[s], n))
            for s, tf in doc.items()
        }
        for doc in shingle_counts
    ]
    totals, labels = [sum(doc.values()) for doc in weights], list(range(n))
    for a, b in itertools.combinations(range(n), 2):
        overlap = sum(
            min(weights[a][s], weights[b][s])
            for s in weights[a].keys() & weights[b].keys()
        )
        is_similar = (
            overlap and overlap / (totals[a] + totals[b] - overlap) >= config.threshold
        )
        if is_similar or (rows[a][1] or "") == (rows[b][1] or ""):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for row, label in zip(rows, labels):
        member_ids = [
            doc_id
            for (doc_id, _), other_label in zip(rows, labels)
            if other_label == label
        ]
        yield *row, min(
            (doc_id for doc_id in member_ids if doc_id is not None), default=None
        ), len(member_ids)


def assert_matches_brute_force(frame, rows, config=SimilarityConfig()):
    expected = Counter(brute_force(rows, config))
    assert (
        collect_multiset(near_duplicate_classes(frame(DOCUMENTS_SCHEMA, rows), config))
        == expected
    )
    return Counter(size for *_, size in expected)


@pytest.mark.parametrize("size", [3, 700])
def test_minhash_match_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    hashes = rng.integers(2**64, size=size + size // 3, dtype=np.uint64)
    weights_a, weights_b = rng.uniform(0.2, 6, size=(2, len(hashes)))
    weights_a[size:] = 0
    match_rate = np.mean(
        weighted_minhash(hashes[:size], weights_a[:size], 8000)
        == weighted_minhash(hashes, weights_b, 8000)
    )
    assert match_rate == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.02,
    )


def test_variants_near_threshold_match_brute_force_across_blocks(
    frame, as_if_large, monkeypatch
):
    monkeypatch.setattr(corpus, "BLOCK_BYTES", 5000)
    rng = random.Random(1)
    rows = [
        (
            doc_id,
            replace_words(
                prose(doc_id % 25), *rng.sample(range(100), rng.randint(0, 3))
            ),
        )
        for doc_id in range(150)
    ]
    size_counts = assert_matches_brute_force(frame, rows)
    assert size_counts[1] > 10 and size_counts.total() - size_counts[1] > 50


def test_transitive_matches_form_one_class(frame):
    words = prose(1, 400).split()
    assert assert_matches_brute_force(
        frame,
        [
            (doc_id, " ".join(words[7 * doc_id : 7 * doc_id + 100]))
            for doc_id in range(40)
        ],
    ) == {40: 40}


def test_finds_pairs_missed_by_initial_pivots_in_large_buckets(frame):
    template = prose(0, 150)
    rows = [
        (doc_id, f"{template} {prose(1 + doc_id // 2, 24)} v{doc_id}")
        for doc_id in range(120)
    ]
    assert assert_matches_brute_force(
        frame, rows, SimilarityConfig(bands=4, rows=1)
    ) == {2: 120}


def test_handles_edge_cases_short_texts_and_edit_at_end_of_long_text(frame):
    rows = [
        (1, replace_words(prose(920, 40_000), 39_990)),
        (2, prose(920, 20_000)),
        (3, "X!"),
        (4, "x y"),
        (5, "?"),
        (6, "?"),
    ]
    assert_matches_brute_force(
        frame, [*rows, *edge_case_documents(), (7, replace_words(prose(925), 0))]
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs verified in each pass."""
    pair_counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    return pair_counts


def test_large_groups_and_shared_passage_need_few_comparisons(frame, compared):
    exact_copies = [(doc_id, prose(1)) for doc_id in range(1000)]
    near_copies = [(doc_id, f"{prose(2)} v{doc_id}") for doc_id in range(1000, 2000)]
    paired_rows = [
        (doc_id, f"{prose(3)} {prose(doc_id // 2, 40)} v{doc_id}")
        for doc_id in range(2000, 3000)
    ]
    classes_df = near_duplicate_classes(
        frame(DOCUMENTS_SCHEMA, [*exact_copies, *near_copies, *paired_rows])
    )
    assert collect_multiset(classes_df.select("class_size")) == {
        (1000,): 2000,
        (2,): 1000,
    }
    assert sum(compared) < 10_000


def test_variants_just_below_threshold_avoid_all_pairs_comparison(frame, compared):
    rng = random.Random(1)
    variants = [
        (doc_id, replace_words(prose(0, 150), *rng.sample(range(150), doc_id % 5)))
        for doc_id in range(600)
    ]
    assert (
        assert_matches_brute_force(
            frame, [*variants, *((doc_id, None) for doc_id in range(600, 900))]
        )[1]
        > 100
    )
    assert sum(compared) < 10_000


def test_deduplication_keeps_one_row_per_class(frame):
    expected = [
        (1, replace_words(prose(1), 0)),
        (3, prose(3)),
        (3, prose(4)),
        (None, prose(5)),
        (6, None),
    ]
    duplicates = [
        (2, prose(1)),
        (None, prose(1)),
        (3, prose(3)),
        (None, prose(5)),
        (7, ""),
    ]
    assert collect_multiset(
        drop_near_duplicates(frame(DOCUMENTS_SCHEMA, [*duplicates, *expected]))
    ) == Counter(expected)
