"""Detect benchmark text in a corpus with a prefix-filtered set similarity join (Xiao, Wang, Lin and Yu, 2008).

Each window of a benchmark item is a set of positional shingles. Any text that contains enough of a window must
contain one of its few rarest shingles (its *prefix*), so only those are joined to the corpus. A size-bounded Bloom
filter drops nearly all other corpus shingles before the shuffles; the benchmark itself can be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
)

from shoplens.llm.arrays import (
    lengths_to_offsets,
    lists,
    lengths_to_sequence_ids,
    concat_ranges,
)
from shoplens.llm.frames import with_computed_columns, digest, utf8_bytes
from shoplens.llm.tasks import Columns, map_slices, apply_text_udf
from shoplens.llm.words import Shingles, Words
from shoplens.primitives.crowded import fan_out
from shoplens.primitives.joins import lookup
from shoplens.sources.workspace import materialize_and_cleanup, materialize

MAX_FILTER_BITS = 1 << 28

_BITS_PER_SHINGLE = 64
_PROBE_SHIFTS = (0, 18, 36)


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    shingle_size: int = 3,
    min_containment: float = 1.0,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (sorted, 0-based positions of matched words) and the matched benchmark ``items``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased; null text has no words.
    A non-empty item shorter than ``window_size`` forms a single window. Each ``item_id`` is listed once, even if
    several rows share it; items with a null ID still contribute to ``hit_words``.

    Args:
        benchmark: a DataFrame with ``item_id`` and ``text`` columns.
        window_size, shingle_size: the window and shingle lengths in words.
        min_containment: the minimum fraction of a window's shingles that a document span of the same length must
            contain at the same positions. A value of 1 requires an exact match.
    """
    spark = documents.sparkSession
    hits = materialize_and_cleanup(
        spark,
        lambda: _aggregate_hits(
            _matches(documents, benchmark, window_size, shingle_size, min_containment)
        ),
    )
    n_words = apply_text_udf(
        spark, lambda texts: pa.array(Words(texts).counts), "long", utf8_bytes()
    )

    def join_hits(texts: DataFrame) -> DataFrame:
        filled_cols = {name: coalesce(name, array()) for name in ("hit_words", "items")}
        return lookup(texts, hits, "digest", "left").withColumns(filled_cols)

    return with_computed_columns(
        documents,
        {"digest": digest(), "n_words": n_words},
        join_hits,
        ["n_words", "hit_words", "items"],
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    shingle_size: int = 3,
    min_containment: float = 1.0,
) -> DataFrame:
    """Return the documents with no :func:`benchmark_overlap` matches unchanged, including those with null text.

    Only the benchmark's ``text`` is read, so a prompt that all its items share costs no more than any other window.
    """
    benchmark_without_ids = benchmark.select(
        "text", lit(None).cast("long").alias("item_id")
    )

    def find_contaminated_digests() -> DataFrame:
        return (
            _matches(
                documents,
                benchmark_without_ids,
                window_size,
                shingle_size,
                min_containment,
            )
            .select("digest")
            .distinct()
        )

    hits = materialize_and_cleanup(documents.sparkSession, find_contaminated_digests)
    return with_computed_columns(
        documents,
        {"digest": digest()},
        lambda texts: lookup(texts, hits, "digest", "anti"),
    )


class _BloomFilter:
    """A Bloom filter over a DataFrame's ``shingle`` hashes, capped at :data:`MAX_FILTER_BITS` bits."""

    def __init__(self, tokens: DataFrame) -> None:
        count, self._widths = tokens.agg(F.count("*"), collect_set("width")).first()
        self._mask = (
            min(1 << (_BITS_PER_SHINGLE * (count + 1)).bit_length(), MAX_FILTER_BITS)
            - 1
        )
        probes = array(
            *(
                shiftrightunsigned("shingle", shift).bitwiseAND(self._mask)
                for shift in _PROBE_SHIFTS
            )
        )
        cells = (
            tokens.select(explode(probes).alias("bit"))
            .groupBy(shiftright("bit", 6).alias("cell"))
            .agg(bit_or(expr("shiftleft(1L, int(bit & 63))")).alias("bits"))
            .toArrow()
        )
        self._cells = np.zeros(self._mask // 64 + 1, np.int64)
        self._cells[cells["cell"].to_numpy()] = cells["bits"].to_numpy()

    def sift(self, words: Words) -> Iterator[Shingles]:
        """Yield the shingles that pass the filter, for each indexed width. False positives are possible."""
        for width in self._widths:
            row_indices, positions, hashes = words.shingles(width)
            shingles = Shingles(row_indices, positions, hashes.view(np.int64))
            for shift in _PROBE_SHIFTS:
                bits = (shingles.hashes >> shift) & self._mask
                candidate_indices = np.flatnonzero(
                    (self._cells[bits >> 6] >> (bits & 63)) & 1
                )
                shingles = Shingles(*(column[candidate_indices] for column in shingles))
            yield shingles


def _matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int,
    shingle_size: int,
    min_containment: float,
) -> DataFrame:
    """Return benchmark window matches, each with the text's ``digest``, ``hit_words`` and the window's ``items``."""
    if not (1 <= shingle_size <= window_size and 0 < min_containment <= 1):
        raise ValueError(
            "a shingle must fit into a window, and min_containment lie above 0 and not above 1"
        )
    tokens = materialize(
        _build_window_shingles(benchmark, window_size, shingle_size, min_containment)
    )
    prefixes = materialize(
        _select_prefix_shingles(tokens, _count_shingle_frequencies(documents, tokens))
    )
    start = col("position") - col("offset")
    length = size("words")
    matching_positions = F.filter(
        sequence(lit(1), col("n_shingles")),
        lambda pos: F.slice("context", col("lead") - col("offset") + pos, "width")
        == F.slice("words", pos, "width"),
    )
    return (
        fan_out(
            _find_candidate_occurrences(documents, prefixes, window_size),
            prefixes,
            "shingle",
        )
        .filter((col("n_words") >= length) & start.between(0, col("n_words") - length))
        .filter(size(matching_positions) >= col("needed"))
        .select(
            "digest", sequence(start, start + length - 1).alias("hit_words"), "items"
        )
    )


def _aggregate_hits(matches: DataFrame) -> DataFrame:
    def union_arrays(name: str) -> Column:
        return sort_array(array_distinct(flatten(collect_set(name)))).alias(name)

    return matches.groupBy("digest").agg(
        union_arrays("hit_words"), union_arrays("items")
    )


def _build_window_shingles(
    benchmark: DataFrame, window_size: int, shingle_size: int, min_containment: float
) -> DataFrame:
    """Return one row per shingle of each distinct window. ``needed`` is the number of shingles a match requires."""

    def extract_windows(items: pa.RecordBatch) -> Iterator[Columns]:
        words = Words(items["text"])
        window_counts = words.run_counts(window_size)
        row_indices = lengths_to_sequence_ids(window_counts)
        positions = concat_ranges(0, window_counts)
        lengths = np.minimum(words.counts[row_indices], window_size)
        shingle_counts = np.maximum(lengths - shingle_size + 1, 1)
        shingle_indices = concat_ranges(
            lengths_to_offsets(words.run_counts(shingle_size))[row_indices] + positions,
            shingle_counts,
        )
        hashes = words.shingles(shingle_size).hashes[shingle_indices].view(np.int64)
        yield items["item_id"].take(row_indices), words.excerpts(
            row_indices, positions, lengths
        ), lists(hashes, shingle_counts)

    items = benchmark.select("item_id", utf8_bytes().alias("text"))
    windows = map_slices(
        items,
        extract_windows,
        f"item_id {items.dtypes[0][1]}, words array<binary>, shingles array<long>",
    )
    return (
        windows.groupBy("words", "shingles")
        .agg(collect_set("item_id").alias("items"))
        .select(
            "words",
            "items",
            least(size("words"), lit(shingle_size)).alias("width"),
            size("shingles").alias("n_shingles"),
            ceil(size("shingles") * lit(min_containment).cast("decimal(10,9)")).alias(
                "needed"
            ),
            posexplode("shingles").alias("offset", "shingle"),
        )
    )


def _count_shingle_frequencies(documents: DataFrame, tokens: DataFrame) -> DataFrame:
    bloom_filter = documents.sparkSession.sparkContext.broadcast(_BloomFilter(tokens))

    def count_shingles(texts: pa.RecordBatch) -> Iterator[Columns]:
        for shingles in bloom_filter.value.sift(Words(texts["text"])):
            yield np.unique(shingles.hashes, return_counts=True)

    counts = map_slices(
        documents.select(utf8_bytes().alias("text")),
        count_shingles,
        "shingle long, frequency long",
    )
    return counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _select_prefix_shingles(tokens: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Select each window's ``n_shingles - needed + 1`` rarest shingles, then drop those absent from the corpus."""
    frequency_window = Window.partitionBy("words").orderBy(
        col("frequency").asc_nulls_first(), "offset"
    )
    return (
        lookup(tokens, frequencies, "shingle", "left")
        .withColumn("rank", row_number().over(frequency_window))
        .filter(
            (col("rank") <= col("n_shingles") - col("needed") + 1)
            & col("frequency").isNotNull()
        )
        .drop("rank", "frequency")
    )


def _find_candidate_occurrences(
    documents: DataFrame, prefixes: DataFrame, window_size: int
) -> DataFrame:
    """Return candidate prefix shingle occurrences with their ``context`` words, ``lead`` of them before the shingle."""
    bloom_filter = documents.sparkSession.sparkContext.broadcast(_BloomFilter(prefixes))

    def find_candidates(texts: pa.RecordBatch) -> Iterator[Columns]:
        words = Words(texts["text"])
        for row_indices, positions, hashes in bloom_filter.value.sift(words):
            n_preceding = np.minimum(positions, window_size - 1)
            n_words = words.counts[row_indices]
            context = words.excerpts(
                row_indices,
                positions - n_preceding,
                n_preceding + np.minimum(n_words - positions, window_size),
            )
            yield texts["digest"].take(
                row_indices
            ), hashes, positions, n_words, n_preceding, context

    schema = "digest binary, shingle long, position int, n_words int, lead int, context array<binary>"
    return map_slices(
        documents.select(digest().alias("digest"), utf8_bytes().alias("text")),
        find_candidates,
        schema,
    )
