"""Group near-duplicate documents into classes using weighted MinHash over TF-IDF shingles.

Signatures come from improved consistent weighted sampling (Ioffe, 2010). Texts whose signatures match in an LSH
band are candidates, and a candidate pair becomes an edge if its exact weighted Jaccard similarity meets the
threshold. Classes are the connected components of the resulting graph.

Candidate buckets are never expanded into all pairs. Members are compared with a single pivot, which resolves a
group of near duplicates in about one comparison each. If a bucket still contains several classes, no candidate is
dropped: its texts go through an exact prefix-filtering search, since near duplicates must share one of their
rarest shingles.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    inline,
    isnull,
    struct,
)

from shoplens.graph.components import connected_components
from shoplens.llm.arrays import find_in_sorted, find_run_offsets, mix64
from shoplens.llm.corpus import Corpus, HashCounts, materialize_large
from shoplens.llm.frames import with_computed_columns, digest
from shoplens.llm.tasks import Columns, map_batches, slice_by_bytes
from shoplens.llm.words import Words
from shoplens.primitives.joins import lookup, join_pair_attributes
from shoplens.primitives.ordering import top_k
from shoplens.sources.workspace import materialize_and_cleanup, materialize

_BYTES_PER_WORD = 6
_SHINGLES_AT_ONCE = 256
_FIRST_PIVOTS, _LATER_PIVOTS = 30, 900
_VECTORS = (
    "text_no long, own double, total double, hashes binary, weights binary, "
    "bands array<long>, rarest array<long>, limits array<double>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle width and LSH parameters for near-duplicate detection.

    A shingle of ``width`` words that occurs ``tf`` times in a text and in ``df`` of ``n`` documents has weight
    ``(1 + ln tf) * (1 + ln(n / df) / ln n)``. Boilerplate is therefore downweighted by at most half. With undamped
    IDF, the text shared by a large group of near duplicates would carry almost no weight, and minor differences
    would split the group.

    A pair with similarity ``s`` is a candidate with probability ``1 - (1 - s ** rows) ** bands``. The defaults
    miss 7 in 100,000 pairs at 0.8, and fewer than one in a billion at 0.9.
    """

    threshold: float = 0.8
    width: int = 5
    bands: int = 24
    rows: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.width, self.bands, self.rows) < 1:
            raise ValueError(
                "the threshold must lie above 0 and not above 1, and all counts be positive"
            )

    @property
    def cut(self) -> float:
        """The threshold minus a tolerance, so that rounding errors in weight sums do not reject borderline pairs."""
        return self.threshold * (1 - 1e-9)


def near_duplicate_classes(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``class_id`` (the lowest ``doc_id`` in the document's class) and ``class_size`` (the class's row count).

    ASCII case and punctuation are ignored, and a text shorter than the shingle width forms a single shingle.
    Identical texts always share a class, with null treated as empty; texts with no words match only exact duplicates.
    Rows are grouped by text alone, so ids need not be unique. The class id is null if no member has an id.
    """
    classes = _materialize_classes(documents, similarity)
    output_cols = ["class_id", "class_size"]
    return with_computed_columns(
        documents,
        {"digest": digest()},
        lambda df: lookup(df, classes, "digest", "left"),
        output_cols,
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping exactly one unchanged row per class of :func:`near_duplicate_classes`.

    Keeps the row with the lowest ``doc_id`` (nulls last), then the lowest digest. Remaining ties break arbitrarily.
    """
    representatives = (
        _materialize_classes(documents, similarity).filter("leads").select("digest")
    )

    def deduplicate(rows: DataFrame) -> DataFrame:
        return top_k(rows, ["digest"], [asc_nulls_last("id")], 1).join(
            representatives, "digest"
        )

    return with_computed_columns(
        documents, {"digest": digest(), "id": col("doc_id")}, deduplicate
    )


def weighted_minhash(
    hashes: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Draw consistent samples of a weighted set. Each sample's collision probability is the weighted Jaccard."""
    seeds = (
        mix64(np.arange(1, 5 * num_samples + 1, dtype=np.uint64))
        .astype(np.uint32)
        .reshape(5, num_samples, 1)
        | 1
    )
    sample_indices = np.arange(num_samples)
    min_scores = np.full(num_samples, np.inf, np.float32)
    samples = np.zeros(num_samples, np.uint64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        chunk = slice(start, start + _SHINGLES_AT_ONCE)
        # Five uniform values in the open interval (0, 1) that depend only on the element and the sample index.
        states = mix64(
            hashes[chunk] + np.arange(1, 6, dtype=np.uint64)[:, None, None]
        ).astype(np.uint32)
        u = (((states * seeds) >> 8) | 1).view(np.int32).astype(
            np.float32
        ) * np.float32(2**-24)
        r = -np.log(u[0] * u[1])
        c = -np.log(u[2] * u[3])
        beta = u[4]
        level = np.floor(np.log(weights[chunk], dtype=np.float32) / r + beta)
        score = np.log(c) - r * (level - beta + 1)
        min_indices = score.argmin(axis=1)
        sample = hashes[chunk][min_indices] + mix64(
            level[sample_indices, min_indices].astype(np.int64).view(np.uint64)
        )
        samples = np.where(
            score[sample_indices, min_indices] < min_scores, sample, samples
        )
        min_scores = np.minimum(score[sample_indices, min_indices], min_scores)
    return samples


def _materialize_classes(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``class_id``, ``class_size`` and ``leads`` (true for the class representative) for each ``digest``."""

    def build_classes() -> DataFrame:
        corpus = Corpus(documents, F.min("doc_id").alias("first_id"))
        labels = _assign_class_labels(
            materialize_large(_build_weighted_vectors(corpus, similarity)), similarity
        )
        texts = corpus.texts.select("text_no", "digest", "first_id", "copies")
        labelled_texts = texts.join(labels, "text_no")
        sort_key = struct(isnull("first_id"), "first_id", "digest")
        classes = labelled_texts.groupBy("label").agg(
            F.min(sort_key).alias("leader"), F.sum("copies").alias("rows")
        )
        return texts.join(lookup(labels, classes, "label"), "text_no", "left").select(
            "digest",
            coalesce("leader.first_id", "first_id").alias("class_id"),
            coalesce("rows", "copies").alias("class_size"),
            (coalesce("leader.digest", "digest") == col("digest")).alias("leads"),
        )

    return materialize_and_cleanup(documents.sparkSession, build_classes)


def _shingle_counts(
    texts: pa.Table, width: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the row index, sorted distinct shingle hashes and their term frequencies for each text with words."""
    for chunk in slice_by_bytes(texts["text"]):
        text_indices, _, hashes = Words(texts["text"][chunk]).shingles(width)
        for start, end in itertools.pairwise(find_run_offsets(text_indices)):
            sorted_hashes = np.sort(hashes[start:end])
            run_offsets = find_run_offsets(sorted_hashes)
            yield chunk.start + text_indices[start], sorted_hashes[
                run_offsets[:-1]
            ], run_offsets[1:] - run_offsets[:-1]


def _build_weighted_vectors(corpus: Corpus, similarity: SimilarityConfig) -> DataFrame:
    """Compute TF-IDF weights and MinHash signatures for texts with enough shared weight to meet the threshold.

    ``own`` is the fraction of a text's ``total`` weight on shingles unique to it; ``hashes`` and ``weights`` hold
    the remaining shingles. Any two texts that meet the threshold share one of their ``rarest`` shingles. For each of
    these, ``limits`` bounds the other text's total weight, given that it is the rarest shingle the two share.
    """
    log_documents = math.log(max(corpus.n_documents, 2))

    def count_doc_frequencies(texts: pa.Table) -> HashCounts:
        shingles = {
            row: hashes for row, hashes, _ in _shingle_counts(texts, similarity.width)
        }
        copies = np.repeat(
            texts["copies"].to_numpy()[list(shingles)],
            [len(hashes) for hashes in shingles.values()],
        )
        return HashCounts.of(
            np.concatenate([np.empty(0, np.uint64), *shingles.values()]), copies
        )

    def compute_signatures(
        texts: pa.Table, doc_frequencies: HashCounts
    ) -> Iterator[Columns]:
        text_ids = texts["text_no"].to_numpy()
        copies = texts["copies"].to_numpy()
        vectors = []
        for row, hashes, term_freq in _shingle_counts(texts, similarity.width):
            doc_freq = doc_frequencies(hashes)
            weights = (
                (1 + np.log(term_freq)) * (2 - np.log(doc_freq) / log_documents)
            ).astype(np.float32)
            is_shared = doc_freq > copies[row]
            total_weight = weights.sum(dtype=float)
            unique_ratio = weights[~is_shared].sum(dtype=float) / total_weight
            if 1 - unique_ratio < similarity.cut:
                continue
            frequency_order = np.argsort(-doc_freq, kind="stable")[
                : np.count_nonzero(is_shared)
            ]
            max_overlaps = np.cumsum(weights[frequency_order], dtype=float)
            in_prefix = max_overlaps >= similarity.cut * total_weight
            weight_limits = (
                max_overlaps[in_prefix] * (1 + 1 / similarity.cut) - total_weight
            )
            samples = weighted_minhash(
                hashes, weights, similarity.bands * similarity.rows
            )
            bands = (
                mix64(samples + np.arange(len(samples), dtype=np.uint64))
                .reshape(similarity.bands, -1)
                .sum(1)
            )
            keys = (
                bands.view(np.int64),
                hashes[frequency_order[in_prefix]].view(np.int64),
                weight_limits,
            )
            vectors.append(
                (
                    text_ids[row],
                    unique_ratio,
                    total_weight,
                    hashes[is_shared].tobytes(),
                    weights[is_shared].tobytes(),
                    *keys,
                )
            )
        if vectors:
            yield [list(column) for column in zip(*vectors)]

    return corpus.map_counted(
        corpus.count(count_doc_frequencies, _BYTES_PER_WORD),
        compute_signatures,
        _VECTORS,
    )


def _assign_class_labels(vectors: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign a class ``label`` to each ``text_no`` that has a signature.

    An LSH bucket's pivot is the text with the lowest fraction of unique weight, which is central to a group of near
    duplicates. The exact search buckets by rare shingle and picks pivots in ascending order of total weight. A text
    whose weight limit excludes these pivots also excludes all heavier ones, so it is pruned without comparing them.
    """
    labels = vectors.select("text_no", col("text_no").alias("label"))
    lsh_buckets = vectors.selectExpr(
        "text_no",
        "text_no AS label",
        "total",
        "own AS turn",
        "explode(bands) AS bucket",
        "double('inf') AS limit",
    )
    label_merges, pending = _compare_with_pivots(lsh_buckets, 1, vectors, similarity)
    labels = _apply_label_merges(labels, label_merges)

    unresolved = vectors.join(
        _filter_multi_class_buckets(pending).select("text_no", "label").distinct(),
        "text_no",
    )
    shingles = inline(arrays_zip("rarest", "limits")).alias("bucket", "limit")
    pending = materialize(
        unresolved.select(
            "text_no", "label", "total", col("total").alias("turn"), shingles
        )
    )
    num_pivots = _FIRST_PIVOTS
    while not (
        members := materialize(
            _filter_multi_class_buckets(_filter_by_weight_bounds(pending))
        )
    ).isEmpty():
        label_merges, pending = _compare_with_pivots(
            members, num_pivots, vectors, similarity
        )
        labels = materialize(_apply_label_merges(labels, label_merges))
        num_pivots = _LATER_PIVOTS
    return labels


def _compare_with_pivots(
    members: DataFrame,
    num_pivots: int,
    vectors: DataFrame,
    similarity: SimilarityConfig,
) -> tuple[DataFrame, DataFrame]:
    """Compare each bucket's members with its next ``num_pivots`` pivots. Return label merges and remaining members."""
    pivots = materialize(top_k(members, ["bucket"], ["turn", "text_no"], num_pivots))
    pairs = (
        lookup(members, pivots.select("bucket", struct("*").alias("pivot")), "bucket")
        .filter(
            "label != pivot.label AND total <= pivot.limit AND pivot.total <= limit"
        )
        .select(
            "text_no",
            col("pivot.text_no").alias("b"),
            "label",
            col("pivot.label").alias("label_b"),
        )
        .distinct()
    )
    label_merges = connected_components(
        materialize_large(_verified(pairs, vectors, similarity))
    )
    return label_merges, materialize(
        _apply_label_merges(
            members.join(pivots, ["bucket", "text_no"], "anti"), label_merges
        )
    )


def _apply_label_merges(rows: DataFrame, label_merges: DataFrame) -> DataFrame:
    joined = lookup(rows, label_merges.toDF("label", "merged"), "label", "left")
    return joined.withColumn("label", coalesce("merged", "label")).drop("merged")


def _filter_multi_class_buckets(members: DataFrame) -> DataFrame:
    """Keep the buckets that contain more than one class."""
    mixed_buckets = (
        members.groupBy("bucket")
        .agg((F.min("label") != F.max("label")).alias("mixed"))
        .filter("mixed")
    )
    return lookup(members, mixed_buckets, "bucket", "semi")


def _filter_by_weight_bounds(members: DataFrame) -> DataFrame:
    bounds = members.groupBy("bucket").agg(
        F.min("total").alias("lightest"), F.max("limit").alias("widest")
    )
    return (
        lookup(members, bounds, "bucket")
        .filter("lightest <= limit AND total <= widest")
        .select(members.columns)
    )


def _verified(
    pairs: DataFrame, vectors: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the labels ``a`` and ``b`` of the pairs whose weighted Jaccard similarity meets the threshold."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            columns = batch.select(
                ["hashes_a", "weights_a", "hashes_b", "weights_b"]
            ).columns
            overlap = np.array(
                [
                    _weighted_intersection(*(value.as_buffer() for value in row))
                    for row in zip(*columns)
                ]
            )
            union = batch["total_a"].to_numpy() + batch["total_b"].to_numpy() - overlap
            yield batch.select(["label_a", "label_b"]).filter(
                overlap >= similarity.cut * union
            ).columns

    text_weights = vectors.select("text_no", "total", "hashes", "weights")
    pairs_with_weights = join_pair_attributes(
        pairs.toDF("a", "b", "label_a", "label_b"), text_weights, "text_no"
    )
    return map_batches(pairs_with_weights, verify_pairs, "a long, b long")


def _weighted_intersection(
    hashes_a: pa.Buffer, weights_a: pa.Buffer, hashes_b: pa.Buffer, weights_b: pa.Buffer
) -> float:
    in_a, in_b = find_in_sorted(
        np.frombuffer(hashes_a, np.uint64), np.frombuffer(hashes_b, np.uint64)
    )
    min_weights = np.minimum(
        np.frombuffer(weights_a, np.float32)[in_a],
        np.frombuffer(weights_b, np.float32)[in_b],
    )
    return min_weights.sum(dtype=float)
