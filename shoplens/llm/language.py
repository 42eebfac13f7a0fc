"""Language identification with a small byte-level convolutional network (based on Kim, 2014), trained in NumPy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
)

from shoplens.llm.arrays import lengths_to_sequence_ids, concat_ranges, unpack
from shoplens.llm.frames import utf8_bytes, with_struct_fields
from shoplens.llm.tasks import apply_text_udf
from shoplens.primitives.ordering import top_k

UNDETERMINED = "und"
WINDOW = 128
FILTER_WIDTHS = (1, 2, 3, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 12

_PADDING_ID = 256
_OVERLAP = max(FILTER_WIDTHS) - 1
_BATCH_SIZE = 32
_LEARNING_RATE = 0.01


def train_identifier(
    labelled_df: DataFrame,
    rows_per_language: int = 1000,
    max_rows: int = 50_000,
    excerpt_bytes: int = 1024,
    steps: int = 1500,
    seed: int = 0,
) -> ByteNetwork:
    """Train a network on a bounded sample of ``text`` and ``lang``. Rows with no label or no letters are ignored.

    Args:
        rows_per_language, max_rows: sample size limits. Rows are sampled by a hash of ``doc_id`` and text. If there
            are too many languages for ``max_rows``, each contributes equally. Duplicates count once.
        excerpt_bytes: the size of the excerpt taken from each sampled text, at an offset derived from its hash.
        steps: the number of gradient steps.
    """
    valid_df = labelled_df.filter(col("lang").isNotNull() & _has_letter()).select(
        col("lang").cast("string"),
        "text",
        xxhash64(lit(seed), "doc_id", "text").alias("lot"),
    )
    start = pmod(
        xxhash64("text"), greatest(octet_length("text") - excerpt_bytes, lit(0)) + 1
    ).cast("int")
    excerpts = valid_df.withColumn(
        "text", substring(utf8_bytes(), start + 1, excerpt_bytes)
    )
    sample = _sample_per_language(excerpts, rows_per_language, max_rows).toArrow()
    distinct_sample = sample.group_by(["lang", "text"], use_threads=False).aggregate([])
    languages, labels = np.unique(
        distinct_sample["lang"].to_numpy(), return_inverse=True
    )
    network = ByteNetwork(languages.tolist(), seed)
    if len(languages) > 1:
        windows, text_indices, _ = split_into_windows(distinct_sample["text"])
        network.fit(windows, labels[text_indices], steps)
    return network


def identify_language(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, the mean probability over the windows of ``text``, weighted by byte length.

    Ties resolve to the first language in sorted order. Null texts and texts with no letters get ``und`` and a score
    of 0, as do all texts if the network has no languages.
    """
    spark = documents.sparkSession
    network_bc = spark.sparkContext.broadcast(network)
    text_bytes = when(_has_letter(), utf8_bytes())
    schema = "lang_pred string, score double"
    return with_struct_fields(
        documents,
        apply_text_udf(
            spark, lambda texts: network_bc.value.identify(texts), schema, text_bytes
        ),
    )


def split_into_windows(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ASCII-lowercased texts into padded windows that overlap so that the filters cover every byte n-gram.

    Returns:
        The windows as rows of byte ids, each window's text index, and its length in bytes excluding the overlap.
    """
    data, offsets = unpack(texts)
    window_counts = -(-np.diff(offsets) // WINDOW)
    text_indices = lengths_to_sequence_ids(window_counts)
    starts = offsets[text_indices] + concat_ranges(0, window_counts) * WINDOW
    remaining_bytes = offsets[text_indices + 1] - starts
    lowercased = np.frombuffer(
        data.tobytes().lower() + bytes(WINDOW + _OVERLAP), np.uint8
    )
    windows = sliding_window_view(lowercased, WINDOW + _OVERLAP)[starts].astype(
        np.int16
    )
    windows[np.arange(WINDOW + _OVERLAP) >= remaining_bytes[:, None]] = _PADDING_ID
    return windows, text_indices, np.minimum(remaining_bytes, WINDOW)


class ByteNetwork:
    """A CNN with byte embeddings, filters of several widths, max pooling, ReLU, and a softmax over ``languages``.

    Narrow filters are zero-padded to the maximum width, so one matrix multiplication applies them all.
    """

    def __init__(self, languages: Sequence[str], seed: int = 0) -> None:
        self.languages = list(languages)
        self._random = np.random.default_rng(seed)
        fan_ins = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH) * EMBEDDING_SIZE
        self._used = np.arange(fan_ins.max())[:, None] < fan_ins
        weights = {
            "embedding": self._random.normal(size=(_PADDING_ID + 1, EMBEDDING_SIZE))
            * 0.3,
            "filters": self._random.normal(size=self._used.shape)
            * self._used
            / np.sqrt(fan_ins),
            "filter_bias": np.zeros(len(fan_ins)),
            "output": self._random.normal(size=(len(fan_ins), len(self.languages)))
            / np.sqrt(len(fan_ins)),
            "output_bias": np.zeros(len(self.languages)),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text, with its probability."""
        windows, text_indices, lengths = split_into_windows(texts)
        # Column 0 (undetermined) stays 0, so argmax selects it only for a text with no windows.
        weighted_probs = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages and len(windows):
            batches = [
                self.probabilities(windows[i : i + _BATCH_SIZE])
                for i in range(0, len(windows), _BATCH_SIZE)
            ]
            np.add.at(
                weighted_probs[:, 1:],
                text_indices,
                np.concatenate(batches) * lengths[:, None],
            )
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            weighted_probs.argmax(axis=1)
        )
        scores = weighted_probs.max(axis=1) / np.maximum(
            weighted_probs.sum(axis=1), 1e-9
        )
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["lang_pred", "score"]
        )

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int) -> None:
        """Minimize cross-entropy with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
        moment1, moment2 = (
            {name: np.zeros_like(values) for name, values in self.weights.items()}
            for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch = self._random.integers(len(windows), size=_BATCH_SIZE)
            # Randomly truncate windows so that the network also learns to classify short texts.
            mask = np.arange(windows.shape[1]) < self._random.integers(
                8, 2 * WINDOW, size=(_BATCH_SIZE, 1)
            )
            step_size = (
                _LEARNING_RATE
                * (1 - (step - 1) / steps)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(
                np.where(mask, windows[batch], _PADDING_ID), labels[batch]
            ).items():
                moment1[name] += 0.1 * (gradient - moment1[name])
                moment2[name] += 0.001 * (gradient**2 - moment2[name])
                self.weights[name] -= (
                    step_size * moment1[name] / (np.sqrt(moment2[name]) + 1e-8)
                )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the language probabilities for each window."""
        return self._classify(self._convolve(windows)[1].max(axis=0))[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradients of the mean cross-entropy. They flow only through each filter's argmax position."""
        patches, feature_maps = self._convolve(windows)
        rows = np.arange(len(windows))[:, None]
        max_positions = feature_maps.argmax(axis=0)
        hidden, probabilities = self._classify(feature_maps.max(axis=0))
        grad_logits = (
            probabilities - (labels[:, None] == np.arange(len(self.languages)))
        ) / len(windows)
        grad_pooled = grad_logits @ self.weights["output"].T * (hidden > 0)
        byte_ids = sliding_window_view(windows, _OVERLAP + 1, axis=1)[
            rows, max_positions
        ].astype(np.int64)
        flat_indices = byte_ids[..., None] * EMBEDDING_SIZE + np.arange(EMBEDDING_SIZE)
        grad_patches = grad_pooled[:, :, None] * self.weights["filters"].T
        grad_embedding = np.bincount(
            flat_indices.ravel(), grad_patches.ravel(), self.weights["embedding"].size
        )
        return {
            "embedding": grad_embedding.reshape(-1, EMBEDDING_SIZE),
            "filters": np.einsum(
                "wfi,wf->if", patches[max_positions, rows], grad_pooled
            )
            * self._used,
            "filter_bias": grad_pooled.sum(axis=0),
            "output": hidden.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patches and feature maps, indexed by position, then window."""
        filters = self.weights["filters"]
        embedded = (
            self.weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)
        )
        patches = (
            sliding_window_view(embedded, len(filters), axis=1)[:, ::EMBEDDING_SIZE]
            .swapaxes(0, 1)
            .copy()
        )
        return patches, (patches.reshape(-1, len(filters)) @ filters).reshape(
            WINDOW, len(windows), -1
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.weights["filter_bias"], 0)
        logits = hidden @ self.weights["output"] + self.weights["output_bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _sample_per_language(
    df: DataFrame, rows_per_language: int, max_rows: int
) -> DataFrame:
    """Sample each language, downsampling map-side to about twice its quota so that no task ranks all its rows."""
    lang_counts = df.groupBy("lang").count().orderBy("lang").limit(max_rows)
    downsampled = df.join(broadcast(lang_counts), "lang").filter(
        pmod("lot", "count") < 2 * rows_per_language
    )
    return (
        top_k(downsampled, ["lang"], ["lot"], rows_per_language)
        .orderBy("rank", "lang")
        .limit(max_rows)
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")
