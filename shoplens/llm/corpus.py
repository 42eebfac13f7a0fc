"""Count hashed features, such as shingles, across a corpus and join the counts back to its texts.

A corpus has far more features than rows, so features are shuffled in packed rows (*packets*). Each block of texts
sends one packet of pre-aggregated counts per hash range, and receives totals only for hashes that occur more than
once. Even a feature present in every text therefore costs one entry per block, and no join has a hot key.

Beyond a few hundred gigabytes there are so many ranges that packets would be nearly empty. They are then aggregated
in two stages via intermediate groups (*relays*), each stage with the square root of the original fan-out. The
resulting counts are the same.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from shoplens.llm.arrays import find_in_sorted, pack, find_run_offsets, unpack
from shoplens.llm.frames import digest, utf8_bytes
from shoplens.llm.tasks import Columns, groups, map_batches, map_groups
from shoplens.sources.workspace import materialize

BLOCK_BYTES = 8 << 20
HASHES_PER_RANGE = 1 << 20
MAX_FAN_OUT = 1 << 15

_RANGES_IF_SMALL = 64
_PACKETS = "block long, range long, hashes binary, counts binary"
_BULK_SETTINGS = {
    # Otherwise Spark keeps shuffle files until their plan is garbage-collected, so disk usage accumulates across steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit the batch size because each worker holds a few batches at a time outside Spark-managed memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": f"{BLOCK_BYTES}b",
}


class HashCounts(NamedTuple):
    """Distinct hashes in ascending order, with a count for each."""

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, counts: np.ndarray) -> HashCounts:
        order = np.argsort(hashes)
        run_starts = find_run_offsets(hashes[order])[:-1]
        return cls(
            hashes[order[run_starts]], np.add.reduceat(counts[order], run_starts)
        )

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """Return the count of each hash, defaulting to 1 for hashes that aren't listed."""
        counts = np.ones(len(hashes), np.int64)
        found, indices = find_in_sorted(hashes, self.hashes)
        counts[found] = self.counts[indices]
        return counts


class Corpus:
    """Deduplicated document texts, stored in blocks of a few megabytes. Null text is treated as empty.

    Attributes:
        texts: ``text`` as bytes, its ``digest``, ``n_bytes`` and number of ``copies``, a unique ``text_no``, its
            ``block``, and the ``aggregates`` over its documents.
        n_documents: the number of documents, including duplicates.
    """

    def __init__(self, documents: DataFrame, *aggregates: Column) -> None:
        distinct_texts = documents.groupBy(utf8_bytes().alias("text")).agg(
            F.count("*").alias("copies"), *aggregates
        )
        metadata = {
            "digest": digest(),
            "n_bytes": octet_length("text"),
            "text_no": monotonically_increasing_id(),
        }
        materialized = materialize_large(distinct_texts.withColumns(metadata))
        totals = materialized.agg(
            F.count("*"), *(zeroifnull(F.sum(name)) for name in ("copies", "n_bytes"))
        )
        n_texts, self.n_documents, self._n_bytes = totals.first()
        texts_per_block = max(
            BLOCK_BYTES * n_texts // max(self._n_bytes + 64 * n_texts, 1), 1
        )
        self.texts = materialized.withColumn(
            "block", shiftright("text_no", texts_per_block.bit_length() - 1)
        )

    def count(
        self, count_features: Callable[[pa.Table], HashCounts], bytes_per_feature: int
    ) -> DataFrame:
        """Sum feature counts across all blocks, and materialize each block's features whose total exceeds 1."""
        n_partitions = int(
            self.texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_ranges = max(
            self._n_bytes // bytes_per_feature // HASHES_PER_RANGE,
            min(n_partitions, _RANGES_IF_SMALL),
            2,
        )
        fan_out = n_ranges if n_ranges <= MAX_FAN_OUT else math.isqrt(n_ranges) + 1

        def build_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return (
                _build_count_packets(block, count_features(texts), fan_out)
                for block, texts in groups(batches, "block")
            )

        packets = map_batches(
            self.texts.select("block", "text", "copies"), build_packets, _PACKETS
        )
        return materialize_large(
            _aggregate_packets(packets)
            if fan_out == n_ranges
            else _aggregate_packets_via_relays(packets, fan_out)
        )

    def map_counted(
        self,
        counts: DataFrame,
        func: Callable[[pa.Table, HashCounts], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block's texts and its feature totals from :meth:`count`."""

        def process_block(rows: pa.Table) -> Iterable[Columns]:
            return func(
                rows.select(["text_no", "text", "copies"]).drop_null(),
                _merge_replies(rows),
            )

        texts = self.texts.select("block", "text_no", "text", "copies")
        return map_groups(
            texts.unionByName(counts.drop("range"), allowMissingColumns=True),
            "block",
            process_block,
            schema,
        )


def materialize_large(rows: DataFrame) -> DataFrame:
    """Materialize a step with a corpus-sized shuffle, and clean up its shuffle files immediately."""
    conf = rows.sparkSession.conf
    original_settings = {
        name: conf.get(name)
        for name, value in _BULK_SETTINGS.items()
        if conf.get(name) != value
    }
    for name in original_settings:
        conf.set(name, _BULK_SETTINGS[name])
    try:
        return materialize(rows, compression="zstd")
    finally:
        for name, value in original_settings.items():
            conf.set(name, value)


def _build_count_packets(
    sender_id: int, hash_counts: HashCounts, n_ranges: int
) -> Columns:
    range_ids = (hash_counts.hashes // np.uint64((1 << 64) // n_ranges + 1)).astype(
        np.int64
    )
    offsets = find_run_offsets(range_ids)
    return (
        np.full(len(offsets) - 1, sender_id),
        range_ids[offsets[:-1]],
        *(pack(values, offsets) for values in hash_counts),
    )


def _aggregate_packets(packets: DataFrame) -> DataFrame:
    def sum_counts(rows: pa.Table) -> Iterator[Columns]:
        hashes, counts = _unpack_packets(rows)
        _, group_ids = np.unique(hashes, return_inverse=True)
        yield _build_replies(
            rows, np.bincount(group_ids, counts).astype(np.int64)[group_ids]
        )

    return map_groups(packets, "range", sum_counts, _PACKETS)


def _aggregate_packets_via_relays(packets: DataFrame, fan_out: int) -> DataFrame:
    """Aggregate in two stages, salting each range into ``fan_out`` relays that forward partial sums as packets."""

    def pre_aggregate(rows: pa.Table) -> Iterator[Columns]:
        yield _build_count_packets(
            rows["relay"][0].as_py(), HashCounts.of(*_unpack_packets(rows)), fan_out**2
        )

    def distribute_totals(rows: pa.Table) -> Iterator[Columns]:
        requests = rows.drop_null()
        totals = _merge_replies(rows.filter(rows["block"].is_null()))
        yield _build_replies(requests, totals(_unpack_packets(requests)[0]))

    salted = materialize_large(
        packets.withColumn(
            "relay", col("range") * fan_out + pmod(xxhash64("block"), fan_out)
        )
    )
    replies = _aggregate_packets(
        map_groups(salted, "relay", pre_aggregate, _PACKETS)
    ).withColumnRenamed("block", "relay")
    return map_groups(
        salted.unionByName(materialize_large(replies), allowMissingColumns=True),
        "relay",
        distribute_totals,
        _PACKETS,
    )


def _unpack_packets(packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return (
        unpack(packets["hashes"], np.uint64)[0],
        unpack(packets["counts"], np.int64)[0],
    )


def _build_replies(packets: pa.Table, totals: np.ndarray) -> Columns:
    """Build a reply for each sender containing its hashes whose total exceeds 1. Empty replies are omitted."""
    hashes, offsets = unpack(packets["hashes"], np.uint64)
    repeated = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(repeated, offsets)
    reply_keys = (
        packets[name].to_numpy()[np.diff(offsets) > 0] for name in ("block", "range")
    )
    return *reply_keys, *(
        pack(values[repeated], np.unique(offsets)) for values in (hashes, totals)
    )


def _merge_replies(replies: pa.Table) -> HashCounts:
    hashes, totals = _unpack_packets(replies)
    # Deduplicate: a block that was read in several parts gets a reply for each part.
    hashes, first_indices = np.unique(hashes, return_index=True)
    return HashCounts(hashes, totals[first_indices])
