"""Pack tokenized documents into training sequences using multiway differencing (Karmarkar and Karp, 1982)."""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from shoplens.llm.arrays import (
    lengths_to_offsets,
    lengths_to_sequence_ids,
    pack,
    concat_ranges,
)
from shoplens.llm.tasks import Columns, map_batches, map_groups, slice_by_bytes
from shoplens.llm.tokens import load_encoder, valid_utf8_text

POOL_BYTES = 4 << 20

# Per-row overhead added to each document's size, which bounds the row count of a pool of empty documents.
_ROW_BYTES = 256

Subset = tuple[int, list[int]]


def pack_documents(
    documents: DataFrame,
    capacity: int = 1024,
    end_id: int = 0,
    vocabulary: str | None = None,
    grain: int = 256,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize documents, split them into pieces and pack these into sequences of at most ``capacity`` tokens.

    Each document is encoded as its token ids followed by ``end_id``, so a null or empty text yields only ``end_id``.
    Documents that fit in a sequence are not split. Longer ones fill whole sequences, and the remainder is split every
    ``grain`` tokens to fill gaps in other sequences. A smaller ``grain`` reduces padding but preserves less context.

    A single shuffle hash-partitions the pieces into pools of about ``pool_bytes`` of text, and each pool is packed by
    :func:`balance_windows`. All rows are packed, including duplicates and null ids; other columns are ignored.

    Returns:
        One row per piece: ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens``, the ``ids`` as
        little-endian 32-bit integers, ``sequence_id`` (unique, not consecutive) and ``offset`` (contiguous from 0).
    """
    if min(capacity, grain) < 1:
        raise ValueError(
            f"sequences and pieces need room for a token, got {capacity} and {grain}"
        )
    total_bytes = (
        documents.agg(F.sum(zeroifnull(octet_length("text")) + _ROW_BYTES)).first()[0]
        or 0
    )
    num_pools = total_bytes // pool_bytes + 1

    def pack_pool(pool: pa.Table) -> Iterator[Columns]:
        pieces = pool.sort_by(
            [("salt", "ascending"), ("start", "ascending")]
        ).to_batches()[0]
        lengths = pieces["length"].to_numpy()
        windows = balance_windows(lengths.tolist(), capacity)
        order = np.concatenate(windows)
        piece_counts = np.array([len(window) for window in windows])
        pool_offsets = lengths_to_offsets(lengths[order])
        offsets = pool_offsets[:-1] - np.repeat(
            pool_offsets[lengths_to_offsets(piece_counts)[:-1]], piece_counts
        )
        sequence_ids = (
            lengths_to_sequence_ids(piece_counts) * num_pools
            + pieces["pool"][0].as_py()
        )
        yield *pieces.drop_columns(["salt", "pool"]).take(
            order
        ).columns, sequence_ids, offsets

    pieces = _pieces(documents, capacity, grain, end_id, vocabulary)
    pooled = pieces.withColumn("pool", pmod(xxhash64("salt", "start"), num_pools))
    return map_groups(
        pooled,
        "pool",
        pack_pool,
        f"{pieces.drop('salt').schema.toDDL()}, sequence_id long, offset long",
    )


def join_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate the pieces from :func:`pack_documents` into ``ids`` per ``sequence_id``, with their ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, piece: concat(acc, piece)
    )
    return pieces.groupBy("sequence_id").agg(
        ids.alias("ids"), sorted_pieces["offset"].alias("offsets")
    )


def balance_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items no longer than ``capacity`` into balanced windows of that capacity, as lists of item indices.

    The window count starts at its lower bound and grows by half a percent until differencing leaves no window over
    capacity. Items that fill a whole window are excluded from balancing.
    """
    full_windows = [[item] for item, length in enumerate(lengths) if length == capacity]
    items = [(length, item) for item, length in enumerate(lengths) if length < capacity]
    num_windows = -(-sum(length for length, _ in items) // capacity)
    while (subsets := difference(items, num_windows)) and max(subsets)[0] > capacity:
        num_windows += max(num_windows // 200, 1)
    return full_windows + [members for _, members in subsets]


def difference(items: Sequence[tuple[int, int]], num_subsets: int) -> list[Subset]:
    """Partition ``(length, item)`` pairs into at most ``num_subsets`` balanced ``(load, items)`` subsets.

    Each item starts as its own partition. The two partitions with the largest load spread are merged, pairing the
    lightest subsets of one with the heaviest of the other, until one remains. Each partition is a heap of its
    non-empty subsets, so the cost of a merge scales with the smaller partition.
    """
    queue = [(-length, item, length, [(length, [item])]) for length, item in items]
    heapq.heapify(queue)
    while len(queue) > 1:
        (_, tiebreaker, max_load, first), (_, _, other_max, second) = heapq.heappop(
            queue
        ), heapq.heappop(queue)
        small, large = sorted((first, second), key=len)
        small.sort()
        # The heaviest subsets of the smaller partition fill the empty slots; only the rest need merging.
        num_merges = max(len(small) + len(large) - num_subsets, 0)
        merged = [
            _merge_subsets(heapq.heappop(large), subset)
            for subset in reversed(small[:num_merges])
        ] + small[num_merges:]
        for subset in merged:
            heapq.heappush(large, subset)
        max_load = max(max_load, other_max, max(merged)[0])
        min_load = large[0][0] if len(large) == num_subsets else 0
        heapq.heappush(queue, (min_load - max_load, tiebreaker, max_load, large))
    return queue[0][3] if queue else []


def _merge_subsets(first: Subset, second: Subset) -> Subset:
    return first[0] + second[0], first[1] + second[1]


def _pieces(
    documents: DataFrame, capacity: int, grain: int, end_id: int, vocabulary: str | None
) -> DataFrame:
    encoder_bc = documents.sparkSession.sparkContext.broadcast(load_encoder(vocabulary))

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        hash_counts: Counter[int] = Counter()
        for rows in (
            batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["text"])
        ):
            ids, offsets = encoder_bc.value.encode(rows["text"])
            doc_lengths = np.diff(offsets) + 1
            doc_indices, starts, lengths = _split_into_pieces(
                doc_lengths, capacity, grain
            )
            packed = pack(
                np.insert(ids, offsets[1:], end_id), lengths_to_offsets(lengths)
            )
            salts = _salt_duplicate_hashes(rows["salt"].to_pylist(), hash_counts)
            yield rows["doc_id"].take(doc_indices), starts, lengths, doc_lengths[
                doc_indices
            ], packed, salts[doc_indices]

    texts = documents.select(
        "doc_id",
        valid_utf8_text().alias("text"),
        xxhash64("doc_id", "text").alias("salt"),
    )
    schema = f"doc_id {texts.dtypes[0][1]}, start long, length long, doc_tokens long, ids binary, salt long"
    return map_batches(texts, tokenize_and_split, schema)


def _split_into_pieces(
    doc_lengths: np.ndarray, capacity: int, grain: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, start offset and length of each piece."""
    num_full, remainder = np.divmod(doc_lengths, capacity)
    step = np.where(num_full > 0, grain, capacity)
    piece_counts = num_full - (-remainder // step)
    doc_indices = lengths_to_sequence_ids(piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    tail_indices = piece_indices - num_full[doc_indices]
    starts = np.where(
        tail_indices < 0,
        piece_indices * capacity,
        num_full[doc_indices] * capacity + tail_indices * step[doc_indices],
    )
    return (
        doc_indices,
        starts,
        np.where(
            tail_indices < 0,
            capacity,
            np.minimum(doc_lengths[doc_indices] - starts, step[doc_indices]),
        ),
    )


def _salt_duplicate_hashes(hashes: list[int], hash_counts: Counter[int]) -> np.ndarray:
    """Salt the hashes of duplicate rows to spread them across pools. Salts are deterministic across task retries."""
    partition_id = TaskContext.get().partitionId()
    salts = []
    for row_hash in hashes:
        salts.append(
            hash((row_hash, partition_id, hash_counts[row_hash]))
            if hash_counts[row_hash]
            else row_hash
        )
        hash_counts[row_hash] += 1
    return np.array(salts, np.int64)
