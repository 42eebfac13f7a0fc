"""A Parquet table store with atomic multi-table commits.

Files are immutable. A batch writes new folders and then commits a manifest of the folders that make up each table,
so a job that fails before the commit leaves nothing visible to readers. Superseded folders are retained for readers
on older snapshots; :meth:`Snapshot.unused_folders` lists them.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TypedDict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import StructType

from shoplens.primitives.joins import find_new_rows
from shoplens.sources.files import CommitLog, Location

_PARTITION_COLUMN = "part"
_NULL_PARTITION = "none"

# A segment is compacted with all newer segments in its partition once they total this multiple of its size.
# Unmerged changes add a shuffle to every read, so they are compacted early; plain appends only add files to open.
_COMPACTION_CHANGE_RATIO = 0.25
_COMPACTION_APPEND_THRESHOLD = 16


class PartitionSegment(TypedDict):
    """The data added to one partition by a single write."""

    folder: str
    size: int


@dataclass(frozen=True)
class TableSpec:
    """A table definition.

    Attributes:
        schema: the table schema, as DDL.
        partition_by: a SQL expression used for partition pruning, such as one from :func:`date_partition_expr`.
        combine: for a table that supports upserts, reduces any mix of its rows and changes to one version per key.
    """

    name: str
    schema: str
    partition_by: str | None = None
    combine: Callable[[DataFrame], DataFrame] | None = None

    def partition(self) -> Column:
        return coalesce(
            expr(self.partition_by or "null").cast("string"), lit(_NULL_PARTITION)
        )

    def partitions_of(self, df: DataFrame) -> dict[str, int]:
        """Count the rows of ``df`` per partition. The cardinality of ``partition_by`` bounds the collected result."""
        return dict(df.groupBy(self.partition()).count().collect())

    def conformed(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df`` and cast them to the declared types."""
        return df.select(
            *(
                col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(self.schema)
            )
        )


def date_partition_expr(column: str, grain: str) -> str:
    """Return a SQL partition expression that truncates a date or timestamp to its ``day``, ``week`` or ``month``."""
    if grain not in ("day", "week", "month"):
        raise ValueError(f"grain must be day, week or month, got {grain!r}")
    return f"date({column})" if grain == "day" else f"trunc(date({column}), '{grain}')"


class Snapshot:
    """The last committed state of a folder's tables, plus any changes made through this object since."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._root = Location(spark, path)
        self._log = CommitLog(self._root / "_commits")
        self._version, tables = self._log.latest()
        self._tables = tables or {}

    def partitions(self, table: TableSpec) -> dict[str, list[PartitionSegment]]:
        """Return the segments of each of a table's partitions, oldest first."""
        entry = self._tables.setdefault(
            table.name, {"partition_by": table.partition_by, "partitions": {}}
        )
        if entry["partition_by"] != table.partition_by:
            raise ValueError(
                f"{table.name} is partitioned by {entry['partition_by']}, not by {table.partition_by}"
            )
        return entry["partitions"]

    def read(
        self, table: TableSpec, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a whole table or selected partitions, with all changes applied."""
        selected = [
            segments
            for name, segments in self.partitions(table).items()
            if partitions is None or name in partitions
        ]
        return self._combined(table, selected)

    def merge(self, table: TableSpec, changes: DataFrame) -> set[str]:
        """Upsert changes into a table that defines ``combine``, and return the affected partitions.

        A small batch is only written as new segments and merged on read, so its cost is independent of table size.
        """
        new_segments = self._write(table, table.combine(changes))
        self._fold(table, _COMPACTION_CHANGE_RATIO)
        return set(new_segments)

    def append(self, table: TableSpec, df: DataFrame) -> DataFrame:
        """Append rows to a table and return a scan of the appended rows."""
        self._fold(table, _COMPACTION_APPEND_THRESHOLD)
        return self._scan(table, self._write(table, df).values())

    def append_unseen(self, table: TableSpec, df: DataFrame) -> DataFrame:
        """Append the distinct rows not already in the table, using null-safe equality, and return a scan of them."""
        df = table.conformed(df)
        if not self.partitions(table):
            return self.append(table, df.distinct())
        partition_counts = table.partitions_of(df)
        return self.append(
            table,
            find_new_rows(
                df, self.read(table, partition_counts), sum(partition_counts.values())
            ),
        )

    def replace(
        self, table: TableSpec, partitions: Iterable[str], df: DataFrame
    ) -> None:
        """Overwrite the given partitions with ``df``."""
        for partition in partitions:
            self.partitions(table).pop(partition, None)
        self._write(table, df)

    def commit(self) -> None:
        """Commit all changes atomically. Requires a single writer; a stale snapshot is rejected."""
        self._log.add(self._tables, after=self._version)
        self._version += 1

    def unused_folders(self) -> list[str]:
        """List the data folders that this snapshot doesn't reference, for a retention policy to remove."""
        unused = []
        for name, entry in self._tables.items():
            referenced = {
                segment["folder"]
                for segments in entry["partitions"].values()
                for segment in segments
            }
            table_dir = self._root / name
            folders = (
                f"{write}/{partition}"
                for write in table_dir.names()
                for partition in (table_dir / write).names()
            )
            unused += [
                f"{table_dir.path}/{folder}"
                for folder in folders
                if folder not in referenced
            ]
        return unused

    def _write(self, table: TableSpec, df: DataFrame) -> dict[str, PartitionSegment]:
        folder = (self._root / table.name).new_folder("write")
        output_df = table.conformed(df).withColumn(_PARTITION_COLUMN, table.partition())
        if table.partition_by:
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            folder.path, mode="append"
        )
        new_segments = {
            name.removeprefix(f"{_PARTITION_COLUMN}="): PartitionSegment(
                folder=f"{folder.name}/{name}", size=(folder / name).size()
            )
            for name in folder.names()
        }
        for partition, segment in new_segments.items():
            self.partitions(table).setdefault(partition, []).append(segment)
        return new_segments

    def _fold(self, table: TableSpec, threshold: float) -> None:
        to_compact = []
        for segments in self.partitions(table).values():
            sizes = [segment["size"] for segment in segments]
            eligible_indices = [
                index
                for index, size in enumerate(sizes)
                if sum(sizes[index + 1 :]) >= threshold * size
            ]
            if eligible_indices and len(segments) > threshold:
                to_compact.append(segments[eligible_indices[0] :])
                del segments[eligible_indices[0] :]
        if to_compact:
            self._write(table, self._combined(table, to_compact))

    def _combined(
        self, table: TableSpec, partitions: list[list[PartitionSegment]]
    ) -> DataFrame:
        df = self._scan(
            table, (segment for segments in partitions for segment in segments)
        )
        has_changes = table.combine and any(
            len(segments) > 1 for segments in partitions
        )
        return table.conformed(table.combine(df)) if has_changes else df

    def _scan(
        self, table: TableSpec, segments: Iterable[PartitionSegment]
    ) -> DataFrame:
        paths = [
            f"{self._root.path}/{table.name}/{segment['folder']}"
            for segment in segments
        ]
        if not paths:
            null_row = lit(None).cast(StructType.fromDDL(table.schema)).alias("row")
            return self._spark.range(0).select(null_row).select("row.*").limit(0)
        return self._spark.read.schema(table.schema).parquet(*paths)


@contextmanager
def updating(spark: SparkSession, path: str) -> Iterator[Snapshot]:
    """Yield the current snapshot, and commit its changes unless the block raises an exception."""
    snapshot = Snapshot(spark, path)
    yield snapshot
    snapshot.commit()
