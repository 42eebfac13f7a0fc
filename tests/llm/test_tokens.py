"""Tests for token counts and IDs against the tokenizers library."""

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from shoplens.llm.tokens import Encoder, count_tokens, load_encoder
from tests.comparing import collect_rows
from tests.llm.texts import DOCUMENTS_SCHEMA, edge_case_documents, prose

CHARACTERS = " \n\t\xa0\x85\x1c\u2003'sStremldv1².!<é😀\u0301\0"
FRAGMENTS = [
    *CHARACTERS,
    "'s",
    "'ll",
    "'re",
    "  ",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]
TEXTS = st.one_of(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), st.text(max_size=20)
)


def assert_encodes_like(tokenizer, encoder, texts):
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    assert encoder.count(pa.array(texts, pa.string())).tolist() == [
        len(expected_ids) for expected_ids in expected
    ]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, max_size=20))
def test_token_ids_match_reference_tokenizer(tokenizer, texts):
    assert_encodes_like(tokenizer, load_encoder(), texts)


def test_encoding_matches_reference_across_unicode_planes(tokenizer):
    characters = [
        chr(code_point)
        for code_point in (*range(0x3100), *range(0xE000, 0x110000, 211))
    ]
    assert_encodes_like(
        tokenizer,
        load_encoder(),
        [f"a{char}1{char}! {char}{char}'s" for char in characters],
    )


def test_whole_token_lookup_excludes_tokens_unreachable_by_merges():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    encoder = Encoder(tokenizer)
    assert encoder.whole.keys() == {b"a", b"b", b"c", b"bc", b"ab"}
    assert_encodes_like(tokenizer, encoder, ["abc", "ab", "abab"])


def test_counts_tokens_for_edge_cases_and_very_long_texts(frame, tokenizer):
    rows = [*edge_case_documents(), (1, prose(1, 400_000)), (2, "ab" * 50_000)]
    actual = collect_rows(count_tokens(frame(DOCUMENTS_SCHEMA, rows).coalesce(1)))
    assert actual == [
        (*row, len(tokenizer.encode(row[1] or "", add_special_tokens=False)))
        for row in rows
    ]


def test_invalid_utf8_counts_as_replacement_character(spark, tokenizer):
    # The input is deliberately invalid UTF-8.
    counts_df = count_tokens(spark.sql("SELECT string(X'61FF62') AS text"))
    assert collect_rows(counts_df.select("n_tokens")) == [
        (len(tokenizer.encode("a\ufffdb")),)
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="byte-level BPE"):
        load_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
