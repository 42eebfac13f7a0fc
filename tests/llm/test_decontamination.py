"""Tests for benchmark decontamination against a brute-force sliding-window reference implementation."""

import random
import re
from collections import Counter

import pytest

from shoplens.llm import decontamination
from shoplens.llm.decontamination import benchmark_overlap, drop_contaminated
from tests.comparing import collect_multiset, collect_rows
from tests.llm.texts import DOCUMENTS_SCHEMA, edge_case_documents, prose, words

ITEMS_SCHEMA = "item_id bigint, text string"


def split(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(documents, items, window_size, shingle_size, min_containment):
    windows = [
        (item_id, item_words[start : start + window_size])
        for item_id, text in items
        if (item_words := split(text))
        for start in range(max(len(item_words) - window_size + 1, 1))
    ]
    for doc_id, text in documents:
        doc_words = split(text)
        matched_positions = set()
        matched_item_ids = set()
        for item_id, item_window in windows:
            offsets = range(max(len(item_window) - shingle_size + 1, 1))
            for start in range(len(doc_words) - len(item_window) + 1):
                doc_window = doc_words[start : start + len(item_window)]
                if sum(
                    doc_window[i : i + shingle_size]
                    == item_window[i : i + shingle_size]
                    for i in offsets
                ) >= min_containment * len(offsets):
                    matched_positions.update(range(start, start + len(item_window)))
                    matched_item_ids.add(item_id)
        yield doc_id, len(doc_words), tuple(sorted(matched_positions)), tuple(
            sorted(matched_item_ids - {None})
        )


def overlap(frame, documents, items, *settings):
    result = benchmark_overlap(
        frame(DOCUMENTS_SCHEMA, documents), frame(ITEMS_SCHEMA, items), *settings
    ).drop("text")
    return Counter(
        (doc_id, count, tuple(positions), tuple(ids))
        for doc_id, count, positions, ids in collect_rows(result)
    )


@pytest.mark.parametrize("settings", [(6, 3, 1.0), (7, 2, 0.75), (5, 1, 0.8)])
def test_overlap_matches_brute_force_on_small_vocabulary(frame, as_if_large, settings):
    rng = random.Random(1)

    def random_text(min_words, max_words):
        return " ".join(
            rng.choices(
                ["a", "B", "c,", "é", "É", "9"], k=rng.randint(min_words, max_words)
            )
        )

    documents = [(doc_id, random_text(0, 60)) for doc_id in range(80)]
    items = [(item_id, random_text(4, 14)) for item_id in range(25)] + [
        (30, "9 9"),
        (None, "é é é"),
        (31, None),
        (32, "..."),
    ]
    assert overlap(frame, documents, items, *settings) == Counter(
        brute_force(documents, items, *settings)
    )


def test_overlap_handles_edge_cases_and_match_at_end_of_long_document(frame):
    suffix = " ".join(words(920, 40_000)[-12:])
    items = [
        (1, suffix),
        (1, suffix),
        (2, prose(923, 10)),
        (None, prose(925, 15)),
        (3, "X"),
    ]
    assert overlap(frame, edge_case_documents(), items) == Counter(
        brute_force(edge_case_documents(), items, 10, 3, 1)
    )


def test_saturated_filter_does_not_change_results(frame, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
    documents = [(doc_id, prose(doc_id)) for doc_id in range(8)]
    items = [(item_id, prose(item_id, 50)) for item_id in range(4)]
    assert overlap(frame, documents, items) == Counter(
        brute_force(documents, items, 10, 3, 1)
    )


def test_drops_documents_with_ten_word_match_ignoring_case_and_punctuation(frame):
    item = "one two three four five six seven eight nine ten"
    clean_rows = [
        (1, item.removesuffix(" ten")),
        (2, "ten"),
        (3, " ".join(reversed(item.split()))),
        (4, None),
        (4, None),
    ]
    documents = frame(
        DOCUMENTS_SCHEMA, [*clean_rows, (1, f"So: {item.upper().replace(' ', ', ')}!")]
    )
    assert collect_multiset(
        drop_contaminated(documents, frame(ITEMS_SCHEMA, [(1, item)]))
    ) == Counter(clean_rows)
    assert drop_contaminated(documents, frame(ITEMS_SCHEMA, [])).count() == 6


def test_shared_prompt_matches_all_items_and_drop_does_not_require_item_ids(frame):
    prompt = prose(500, 10)
    clean_rows = [(0, prose(0))]
    items = frame(
        ITEMS_SCHEMA,
        [(item_id, f"{prompt} question {item_id}") for item_id in range(2000)],
    )
    documents = frame(
        DOCUMENTS_SCHEMA,
        [
            *clean_rows,
            *((doc_id, f"{prose(doc_id)} {prompt}") for doc_id in range(1, 30)),
        ],
    )
    assert collect_multiset(
        benchmark_overlap(documents, items).selectExpr("size(items)")
    ) == {(2000,): 29, (0,): 1}
    assert (
        collect_rows(drop_contaminated(documents, items.drop("item_id"))) == clean_rows
    )
