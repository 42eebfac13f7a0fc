"""Vectorized word tokenization and shingling for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from shoplens.llm.arrays import (
    lengths_to_offsets,
    lists,
    lengths_to_sequence_ids,
    pack,
    concat_ranges,
    mix64,
    unpack,
)

# Maps each word byte to its case-folded value, and each separator byte to 0.
_CASE_FOLD_TABLE = bytes(
    ord(bytes([byte]).lower()) if byte > 127 or bytes([byte]).isalnum() else 0
    for byte in range(256)
)
_POSITION_MULTIPLIER = 0x9E3779B97F4A7C15


class Shingles(NamedTuple):
    """Word n-grams in text order, as parallel arrays of text index, starting word position and hash."""

    owner: np.ndarray
    position: np.ndarray
    hashes: np.ndarray


class Words:
    """A batch of texts split into words: runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        data, offsets = unpack(texts)
        delimited = np.frombuffer(
            np.insert(data, offsets, 0).tobytes().translate(_CASE_FOLD_TABLE), np.uint8
        )
        is_word_byte = delimited != 0
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self._values = pack(
            delimited[is_word_byte],
            lengths_to_offsets(word_boundaries[1::2] - word_boundaries[::2]),
        )
        self._bounds = (
            np.searchsorted(word_boundaries, offsets + np.arange(len(offsets))) // 2
        )
        self.counts = np.diff(self._bounds)

    def shingles(self, width: int) -> Shingles:
        """Return all shingles of ``width`` words. A non-empty text with fewer words yields a single shingle."""
        encoded = self._values.dictionary_encode()
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        # Zero-pad each text so that a short text's shingle doesn't include words from the next one.
        padded = np.insert(
            word_hashes[encoded.indices.to_numpy()],
            np.repeat(self._bounds[1:], width),
            0,
        )
        sums = np.zeros(max(len(padded) - width, 0), np.uint64)
        for offset in range(width):
            sums += padded[offset : offset + len(sums)] * np.uint64(
                pow(_POSITION_MULTIPLIER, offset, 1 << 64)
            )
        counts = self.run_counts(width)
        starts = self._bounds[:-1] + width * np.arange(len(counts))
        return Shingles(
            lengths_to_sequence_ids(counts),
            concat_ranges(0, counts),
            mix64(sums[concat_ranges(starts, counts)]),
        )

    def run_counts(self, width: int) -> np.ndarray:
        """Return the number of shingles in each text."""
        return np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))

    def excerpts(
        self, text_indices: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> pa.ListArray:
        """Return the words in each span, given its text index, starting word position and length."""
        return lists(
            self._values.take(
                concat_ranges(self._bounds[text_indices] + positions, lengths)
            ),
            lengths,
        )
