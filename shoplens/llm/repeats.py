"""Exact substring deduplication using suffix arrays built by bucket-pointer refinement.

A *window* is a substring of the minimum repeat length. A single suffix array would be many times the size of the
corpus, so suffixes are partitioned into many small arrays, with identical windows always in the same one:

1. A window's *anchor* is its minimizer, the fixed-length substring with the lowest hash (Schleimer, Wilkerson and
   Aiken, 2003), so identical windows have the same anchor. Consecutive windows that share an anchor form a *snippet*.
2. Anchors are counted across the corpus. A snippet with a unique anchor cannot contain a repeat.
3. The remaining snippets are deduplicated and partitioned into suffix arrays by anchor. A skewed anchor, one with
   too many distinct snippets, is lengthened until they split into smaller groups.
4. Each array reports the windows in singleton buckets. All other windows in those snippets are repeats, which
   avoids sending a result back to every occurrence of a common passage.

Hashes are only used for routing. Windows are compared by their bytes.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    substring,
    when,
    xxhash64,
)

from shoplens.llm.arrays import (
    lengths_to_offsets,
    lengths_to_sequence_ids,
    pack,
    concat_ranges,
    find_run_offsets,
    mix64,
    unpack,
)
from shoplens.llm.corpus import Corpus, HashCounts, materialize_large
from shoplens.llm.frames import with_computed_columns, digest, utf8_bytes
from shoplens.llm.tasks import Columns, map_groups
from shoplens.primitives.joins import lookup, union_all
from shoplens.sources.workspace import materialize_and_cleanup, materialize

MAX_SNIPPETS_PER_ANCHOR = 2000

_ARRAY_BYTES = 1 << 18
_STRIDE = 1 << 16
_SNIPPETS_AT_ONCE = 1 << 13
_NARROWING = 5
_HASH_BASE = 0x9E3779B97F4A7C15
_SNIPPETS = "anchor long, lead int, bytes binary, copies long, text_no long, start long, end long"
_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def find_repeats(documents: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Add ``spans``, the repeated byte ranges of each ``text``, and ``kept``, the bytes left after removing them.

    A byte is repeated if it is part of a substring of ``min_bytes`` that also starts at another position in any row,
    including its own. Every occurrence counts, including the first, so duplicate rows lose all their text unless it
    is shorter than ``min_bytes``. Spans are maximal ``[start, end)`` ranges of UTF-8 byte offsets and may split a
    multi-byte character. Null text is treated as empty.
    """
    edges = _materialize_edges(documents, min_bytes)
    add_spans = functools.partial(
        _with_repeats_removed, edges=edges, min_bytes=min_bytes, whole_characters=False
    )
    # List the text as an output so it doesn't go through the join a second time as a passthrough column.
    return with_computed_columns(
        documents, {"text": col("text")}, add_spans, ["text", "spans", "kept"]
    )


def remove_repeats(documents: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from each ``text``, along with any characters they split.

    Documents left with only whitespace are dropped. Documents without repeats, including null texts, are unchanged.
    """
    edges = _materialize_edges(documents, min_bytes)

    def clean_texts(texts: DataFrame) -> DataFrame:
        with_spans = _with_repeats_removed(
            texts, edges, min_bytes, whole_characters=True
        )
        has_no_repeats = size("spans") == 0
        text = when(has_no_repeats, col("text")).otherwise(col("kept").cast("string"))
        return with_spans.withColumn("text", text).filter(
            has_no_repeats | col("text").rlike(r"\S")
        )

    return with_computed_columns(
        documents, {"text": col("text")}, clean_texts, ["text"]
    )


def bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes of ``data`` by their first ``depth`` bytes (Schuermann and Stoye, 2007).

    Suffixes are initially bucketed by their first eight bytes. Each bucket with multiple suffixes is then sorted and
    split by the pointers of the suffixes at a fixed offset. Since those pointers have also been refined, the sorted
    prefix length doubles on each pass.

    Returns:
        The start index of each suffix's bucket in the suffix array. Two suffixes of at least ``depth`` bytes have
        the same pointer if and only if their first ``depth`` bytes match.
    """
    sorted_depth = min(depth, 8)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    keys = np.ndarray(len(data), ">u8", padded, strides=(1,)) >> np.uint64(
        64 - 8 * sorted_depth
    )
    pointers = np.full(len(data) + depth, -1)
    # The suffixes that still share a bucket, and their positions in the suffix array.
    suffixes = positions = np.arange(len(data))
    while True:
        order = np.argsort(keys)
        suffixes = suffixes[order]
        bucket_offsets = find_run_offsets(keys[order])
        sizes = np.diff(bucket_offsets)
        pointers[suffixes] = np.repeat(positions[bucket_offsets[:-1]], sizes)
        if sorted_depth == depth:
            return pointers[: len(data)]
        is_tied = np.repeat(sizes > 1, sizes)
        suffixes = suffixes[is_tied]
        positions = positions[is_tied]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = (pointers[suffixes] << 32) + pointers[suffixes + offset]
        sorted_depth += offset


class _Snippets(NamedTuple):
    """Runs of ``count`` consecutive windows from ``start``, each sharing an ``anchor`` at relative offset ``lead``."""

    start: np.ndarray
    count: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray


def _count_anchor_positions(min_bytes: int) -> int:
    """Return the number of positions in a window where its anchor can start."""
    return max(min_bytes * 5 // 8, 1)


def _materialize_edges(documents: DataFrame, min_bytes: int) -> DataFrame:
    if min_bytes < 1:
        raise ValueError(f"a repeat needs at least a byte, got {min_bytes}")
    return materialize_and_cleanup(
        documents.sparkSession, lambda: _edges(Corpus(documents), min_bytes)
    )


def _edges(corpus: Corpus, min_bytes: int) -> DataFrame:
    """Return the window offsets where runs of repeated windows start and end, for each ``digest`` with repeats."""
    snippets = materialize_large(_find_shared_snippets(corpus, min_bytes))
    distinct = _split_skewed_anchors(snippets, min_bytes)
    n_arrays = (
        distinct.count()
        * (min_bytes + _count_anchor_positions(min_bytes) // 2)
        // _ARRAY_BYTES
        + 1
    )
    bucketed = distinct.withColumn("array", pmod(xxhash64("anchor"), n_arrays)).drop(
        "anchor", "lead"
    )
    unique_ranges = map_groups(
        bucketed,
        "array",
        lambda rows: _find_unique_windows(rows, min_bytes),
        "text_no long, start long, end long",
    )
    boundaries = (
        unique_ranges.union(snippets.select(unique_ranges.columns))
        .select("text_no", explode(array("start", "end")).alias("edge"))
        .groupBy("text_no", "edge")
        .count()
        .filter(col("count") % 2 == 1)
        .groupBy("text_no")
        .agg(sort_array(collect_list("edge")).alias("edges"))
    )
    is_full_repeat = (col("copies") > 1) & (col("n_bytes") >= min_bytes)
    edges = when(
        is_full_repeat, array(lit(0), col("n_bytes") - min_bytes + 1)
    ).otherwise(col("edges"))
    return (
        corpus.texts.join(materialize_large(boundaries), "text_no", "left")
        .select("digest", edges.alias("edges"))
        .dropna()
    )


def _find_shared_snippets(corpus: Corpus, min_bytes: int) -> DataFrame:
    def count_anchors(texts: pa.Table) -> HashCounts:
        return HashCounts(
            *np.unique(
                _split_into_snippets(*unpack(texts["text"]), min_bytes).anchor,
                return_counts=True,
            )
        )

    def extract_shared(texts: pa.Table, anchor_counts: HashCounts) -> Iterator[Columns]:
        snippets = _split_into_snippets(*unpack(texts["text"]), min_bytes)
        shared_indices = np.flatnonzero(anchor_counts(snippets.anchor) > 1)
        for start in range(0, len(shared_indices), _SNIPPETS_AT_ONCE):
            batch = _Snippets(
                *(
                    column[shared_indices[start : start + _SNIPPETS_AT_ONCE]]
                    for column in snippets
                )
            )
            yield _build_snippet_rows(batch, texts, min_bytes)

    return corpus.map_counted(
        corpus.count(count_anchors, (_count_anchor_positions(min_bytes) + 1) // 2),
        extract_shared,
        _SNIPPETS,
    )


def _build_snippet_rows(
    snippets: _Snippets, texts: pa.Table, min_bytes: int
) -> Columns:
    """Extract snippets from their texts, merging consecutive duplicates (as in periodic text) into one row."""
    (start, count, lead, anchor), (data, offsets) = snippets, unpack(texts["text"])
    text_idx = np.searchsorted(offsets, start, "right") - 1
    end = start + count
    lengths = count + min_bytes - 1
    content = pack(data[concat_ranges(start, lengths)], lengths_to_offsets(lengths))
    extends_run = (
        (start[1:] == end[:-1])
        & (text_idx[1:] == text_idx[:-1])
        & np.asarray(pc.equal(content[1:], content[:-1]))
    )
    run_offsets = np.flatnonzero(np.concatenate([[True], ~extends_run, [True]]))
    first = run_offsets[:-1]
    last = run_offsets[1:] - 1
    text_idx = text_idx[run_offsets[:-1]]
    copies = texts["copies"].to_numpy()[text_idx] * np.diff(run_offsets)
    text_no = texts["text_no"].to_numpy()[text_idx]
    window_ranges = start[first] - offsets[text_idx], end[last] - offsets[text_idx]
    return (
        anchor[first].view(np.int64),
        lead[first],
        content.take(first),
        copies,
        text_no,
        *window_ranges,
    )


def _split_into_snippets(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> _Snippets:
    """Group the windows of a batch of texts into snippets, processing the bytes in chunks that fit the CPU cache."""
    n_positions = _count_anchor_positions(min_bytes)
    pos_bits = (_STRIDE + min_bytes).bit_length()
    lengths = np.diff(offsets)
    n_windows = np.maximum(lengths - min_bytes + 1, 0)
    in_bounds = np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack([n_windows, lengths - n_windows]).ravel(),
    )
    chunks = [_Snippets(*np.empty((3, 0), np.int64), np.empty(0, np.uint64))]
    for base in range(0, len(data) - min_bytes + 1, _STRIDE):
        hashes = _rolling_hashes(
            data[base : base + _STRIDE + min_bytes - 1], min_bytes - n_positions + 1
        )
        # Pack the position into the low bits so the minimum hash carries its position and ties go to the leftmost.
        minima = _sliding_minimum(
            (hashes >> pos_bits << pos_bits) | np.arange(len(hashes), dtype=np.uint64),
            n_positions,
        )
        anchor_pos = np.where(
            in_bounds[base : base + len(minima)],
            minima.view(np.int64) & ((1 << pos_bits) - 1),
            -1,
        )
        run_offsets = find_run_offsets(anchor_pos)
        is_valid = anchor_pos[run_offsets[:-1]] >= 0
        starts = run_offsets[:-1][is_valid]
        anchors = mix64(hashes[anchor_pos[starts]])
        chunks.append(
            _Snippets(
                base + starts,
                np.diff(run_offsets)[is_valid],
                anchor_pos[starts] - starts,
                anchors,
            )
        )
    return _Snippets(*map(np.concatenate, zip(*chunks)))


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    powers, inverses = _hash_base_powers(1 << len(data).bit_length())
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
    return (prefix_sums[length:] - prefix_sums[:-length]) * inverses[
        : len(prefix_sums) - length
    ]


@functools.cache
def _hash_base_powers(count: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(count, pow(_HASH_BASE, sign, 1 << 64), np.uint64))
        for sign in (1, -1)
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _split_skewed_anchors(snippets: DataFrame, min_bytes: int) -> DataFrame:
    """Deduplicate snippets and lengthen anchors until none is skewed. A full-window anchor has only one snippet."""
    parts = []
    n_positions = _count_anchor_positions(min_bytes)
    while True:
        # Only snippets that occur once can contain unique windows, so the source location of the rest is irrelevant.
        aggregations = (
            F.sum("copies").alias("copies"),
            F.min("text_no").alias("text_no"),
            F.min("start").alias("start"),
        )
        distinct = materialize_large(
            snippets.groupBy("anchor", "lead", "bytes").agg(*aggregations)
        )
        skewed_anchors = materialize(
            distinct.groupBy("anchor")
            .count()
            .filter(col("count") > MAX_SNIPPETS_PER_ANCHOR)
        )
        if n_positions == 1 or skewed_anchors.isEmpty():
            return union_all([*parts, distinct])
        parts.append(lookup(distinct, skewed_anchors, "anchor", "anti"))
        n_positions = -(-n_positions // _NARROWING)
        snippets = _reanchor_snippets(
            lookup(distinct, skewed_anchors, "anchor", "semi"), min_bytes, n_positions
        )


def _reanchor_snippets(
    snippets: DataFrame, min_bytes: int, n_positions: int
) -> DataFrame:
    """Split snippets every ``n_positions`` windows, counting back from the anchor, and re-anchor each part.

    The new anchor is the full overlap of the part's windows. A window's new anchor depends only on its own bytes, so
    identical windows stay co-located.
    """
    last_window = octet_length("bytes") - min_bytes
    first = greatest(col("place") - n_positions + 1, lit(0))
    last = least("place", last_window)
    return (
        snippets.withColumn(
            "place", explode(sequence("lead", lit(0), lit(-n_positions)))
        )
        .filter(first <= last)
        .select(
            xxhash64(
                substring("bytes", col("place") + 1, min_bytes - n_positions + 1)
            ).alias("anchor"),
            (col("place") - first).alias("lead"),
            substring("bytes", first + 1, last - first + min_bytes).alias("bytes"),
            "copies",
            "text_no",
            (col("start") + first).alias("start"),
        )
    )


def _find_unique_windows(snippets: pa.Table, min_bytes: int) -> Iterator[Columns]:
    """Build one suffix array and yield the start-offset ranges of windows that occur exactly once."""
    data, offsets = unpack(snippets["bytes"])
    n_windows = np.diff(offsets) - min_bytes + 1
    snippet_idx = lengths_to_sequence_ids(n_windows)
    window_offsets = concat_ranges(0, n_windows)
    buckets = bucket_pointers(data, min_bytes)[offsets[snippet_idx] + window_offsets]
    is_unique = (
        np.bincount(buckets, snippets["copies"].to_numpy()[snippet_idx])[buckets] == 1
    )
    run_offsets = find_run_offsets(np.where(is_unique, snippet_idx, -1))
    is_unique_run = is_unique[run_offsets[:-1]]
    first = run_offsets[:-1][is_unique_run]
    starts = snippets["start"].to_numpy()[snippet_idx[first]] + window_offsets[first]
    yield snippets["text_no"].to_numpy()[snippet_idx[first]], starts, starts + np.diff(
        run_offsets
    )[is_unique_run]


def _with_repeats_removed(
    texts: DataFrame, edges: DataFrame, min_bytes: int, whole_characters: bool
) -> DataFrame:
    def strip_repeats(texts: pa.Array, edges: pa.Array) -> pa.Array:
        spans = [
            _edges_to_byte_spans(text_edges or [], min_bytes)
            for text_edges in edges.to_pylist()
        ]
        cleaned = [
            _remove_spans(text.as_py(), text_spans, whole_characters)
            for text, text_spans in zip(texts, spans)
        ]
        return pa.StructArray.from_arrays(
            [pa.array(spans, _SPANS), pa.array(cleaned, pa.binary())], ["spans", "kept"]
        )

    # Mark the UDF nondeterministic so Spark doesn't evaluate it again when filtering on its result.
    strip_udf = arrow_udf(
        strip_repeats, "spans array<struct<start long, end long>>, kept binary"
    ).asNondeterministic()
    joined = lookup(texts.withColumn("digest", digest()), edges, "digest", "left")
    return joined.withColumn("cut", strip_udf(utf8_bytes(), "edges")).select(
        "*", "cut.*"
    )


def _edges_to_byte_spans(edges: list[int], min_bytes: int) -> list[tuple[int, int]]:
    """Convert ranges of window start offsets to the byte spans they cover, merging overlapping or adjacent spans."""
    spans: list[tuple[int, int]] = []
    for start, end in zip(edges[::2], edges[1::2]):
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, end + min_bytes - 1))
    return spans


def _remove_spans(
    text: bytes, spans: list[tuple[int, int]], whole_characters: bool
) -> bytes:
    boundaries = [0, *itertools.chain.from_iterable(spans), len(text)]
    parts = [text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
    return b"".join(
        part.decode(errors="ignore").encode() if whole_characters and spans else part
        for part in parts
    )
