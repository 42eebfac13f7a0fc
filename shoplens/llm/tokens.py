"""Token counts and ids of a byte-level BPE vocabulary, merging only what isn't a whole token already.

A vocabulary string is *whole* if the merges, run on it alone, end in just that token. This is proved once, before
any text is read. Texts are then split into pre-tokens many at a time; whole ones count 1 without further work, and
only the distinct others are merged.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from shoplens.llm.arrays import lengths_to_offsets, pack, unpack
from shoplens.llm.tasks import apply_text_udf

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
MAX_CACHE_ENTRIES = 300_000

# Byte-level vocabularies map visible Latin-1 bytes to themselves, and the rest to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = {byte: byte for byte in range(256)} | {
    byte: 256 + i for i, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}

# Contraction suffixes that form one pre-token with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_UNSEEN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)


def count_tokens(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text``, matching the ``tokenizers`` library with no special tokens added.

    A special token that occurs in the text counts as one token, as in the library. Null or empty text counts as 0.

    Args:
        vocabulary: path to a tokenizer file; see :func:`load_encoder`.
    """
    spark = documents.sparkSession
    encoder = spark.sparkContext.broadcast(load_encoder(vocabulary))
    n_tokens = apply_text_udf(
        spark,
        lambda texts: pa.array(encoder.value.count(texts)),
        "long",
        valid_utf8_text(),
    )
    return documents.withColumn("n_tokens", n_tokens)


def valid_utf8_text() -> Column:
    """Return ``text`` with invalid UTF-8 bytes replaced by U+FFFD, as :class:`Encoder` requires."""
    return make_valid_utf8("text")


def load_encoder(vocabulary: str | None = None) -> Encoder:
    """Load a tokenizer file, by default the 50k vocabulary in ``TOKENIZER_DIR``. Executors don't need the file."""
    return _read_encoder(
        vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )


class Encoder:
    """A byte-level BPE tokenizer with its proved whole tokens. Its size depends on the vocabulary alone."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        _check_supported(json.loads(tokenizer.to_str()))
        self._model = tokenizer.model
        self._splitter = tokenizer.pre_tokenizer
        special_tokens = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._special = re.compile(
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self.whole = {
            token_str.translate(_UNICODE_TO_BYTE).encode("latin-1"): token_id
            for token_str, token_id in tokenizer.get_vocab(
                with_added_tokens=False
            ).items()
            if [token.id for token in self._model.tokenize(token_str)] == [token_id]
        } | {content.encode(): token_id for content, token_id in special_tokens.items()}
        self._whole_strings = pa.array(list(self.whole), pa.large_binary())
        self._whole_ids = pack(
            np.array(list(self.whole.values()), "<u4"), np.arange(len(self.whole) + 1)
        )
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)
        self._merged: dict[bytes, bytes] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        ids, indices, offsets = self._pre_token_ids(texts)
        return np.diff(
            lengths_to_offsets((pc.binary_length(ids).to_numpy() // 4)[indices])[
                offsets
            ]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and each text's offsets into it."""
        ids, indices, offsets = self._pre_token_ids(texts)
        values, pre_token_offsets = unpack(ids.take(indices), "<u4")
        return values, pre_token_offsets[offsets]

    def _pre_token_ids(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return packed ids per distinct pre-token, the dictionary index of each occurrence, and per-text offsets."""
        pre_tokens, offsets = self._split(texts)
        encoded = pre_tokens.dictionary_encode()
        ids = self._whole_ids.take(pc.index_in(encoded.dictionary, self._whole_strings))
        unmatched = encoded.dictionary.filter(ids.is_null()).to_numpy(
            zero_copy_only=False
        )
        get_cached = self._merged.get
        merged = pa.array(
            [
                get_cached(pre_token) or self._merge(pre_token)
                for pre_token in unmatched
            ],
            ids.type,
        )
        return (
            pc.replace_with_mask(ids, ids.is_null(), merged),
            encoded.indices.to_numpy(),
            offsets,
        )

    def _merge(self, pre_token: bytes) -> bytes:
        ids = [
            token.id
            for token in self._model.tokenize(
                pre_token.decode("latin-1").translate(_BYTE_TO_UNICODE)
            )
        ]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self._merged) < MAX_CACHE_ENTRIES and len(pre_token) <= 32:
            self._merged[pre_token] = packed
        return packed

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of all texts, including special tokens, and per-text offsets."""
        data, text_byte_offsets = unpack(texts)
        joined = data.tobytes().decode()
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        char_byte_offsets = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
        text_char_offsets = np.searchsorted(
            char_byte_offsets, text_byte_offsets
        ).tolist()
        special_spans = [
            match.span()
            for start, end in zip(text_char_offsets, text_char_offsets[1:])
            for match in self._special.finditer(joined, start, end)
        ]
        is_boundary = np.zeros(len(char_byte_offsets), bool)
        is_boundary[
            text_char_offsets + [offset for span in special_spans for offset in span]
        ] = True
        is_start = _pre_token_starts(
            code_points, self._classify(code_points), is_boundary
        )
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        split_offsets = char_byte_offsets[np.flatnonzero(is_start)]
        return pack(data, split_offsets), np.searchsorted(
            split_offsets, text_byte_offsets
        )

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Return each code point's character class, probing the library's pre-tokenizer to match its Unicode version."""
        char_classes = self._kinds.take(code_points)
        if char_classes.all():
            return char_classes
        for code_point in np.unique(code_points[char_classes == _UNSEEN]).tolist():
            matching_classes = (
                char_class
                for char_class, sample in (
                    (_LETTER, "a"),
                    (_NUMBER, "1"),
                    (_OTHER, "!"),
                )
                if len(self._splitter.pre_tokenize_str(sample + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matching_classes, _SPACE)
        return self._kinds.take(code_points)


def _pre_token_starts(
    code_points: np.ndarray, char_classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token starts and the end of input. No pre-token crosses a position in ``is_boundary``."""
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    # Split the last whitespace character before a word from its run, and attach it to the word if it is a plain space.
    is_last_space = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_boundary[1:-1]
    )
    is_start[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
    is_start[:-2] |= is_last_space
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


@functools.lru_cache(maxsize=4)
def _read_encoder(path: str) -> Encoder:
    return Encoder(Tokenizer.from_file(path))


def _check_supported(config: dict) -> None:
    splitter = config["pre_tokenizer"] or {}
    model = config["model"]
    splitter_ok = (
        splitter.get("type") == "ByteLevel"
        and splitter["use_regex"]
        and not splitter["add_prefix_space"]
    )
    has_token_flags = any(
        token[flag]
        for token in config["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    )
    if (
        not splitter_ok
        or has_token_flags
        or config["normalizer"]
        or model["type"] != "BPE"
        or model["dropout"]
    ):
        raise ValueError(
            "only byte-level BPE without a normalizer, prefix space or dropout is supported"
        )
