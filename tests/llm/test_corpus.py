"""Tests for corpus-wide counts against ``collections.Counter``, with both direct and multi-stage fan-out."""

from collections import Counter

import numpy as np
import pytest

from shoplens.llm import corpus
from shoplens.llm.corpus import Corpus, HashCounts
from shoplens.llm.words import Words
from tests.comparing import collect_multiset
from tests.llm.texts import DOCUMENTS_SCHEMA, prose


@pytest.mark.parametrize("max_fan_out", [2, corpus.MAX_FAN_OUT])
def test_map_counted_provides_global_word_counts_per_distinct_text(
    frame, as_if_large, monkeypatch, max_fan_out
):
    for name, value in {
        "BLOCK_BYTES": 2000,
        "HASHES_PER_RANGE": 100,
        "MAX_FAN_OUT": max_fan_out,
    }.items():
        monkeypatch.setattr(corpus, name, value)

    def count_words(block):
        text_indices, _, hashes = Words(block["text"]).shingles(1)
        return HashCounts.of(hashes, block["copies"].to_numpy()[text_indices])

    def emit_word_totals(block, totals):
        text_indices, positions, hashes = Words(block["text"]).shingles(1)
        yield np.asarray(block["text"])[text_indices], positions, totals(hashes)

    texts = [prose(doc_id % 150, doc_id % 30) for doc_id in range(200)]
    text_corpus = Corpus(frame(DOCUMENTS_SCHEMA, [*enumerate(texts), (None, None)]))
    actual = text_corpus.map_counted(
        text_corpus.count(count_words, 6),
        emit_word_totals,
        "text string, position long, total long",
    )
    totals = Counter(" ".join(texts).split())
    expected = Counter(
        (text, pos, totals[word])
        for text in set(texts)
        for pos, word in enumerate(text.split())
    )
    assert collect_multiset(actual) == expected and text_corpus.n_documents == 201
