"""Base class for incrementally maintained tables."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession


class IncrementalTable(ABC):
    """A table stored at ``path`` and updated incrementally by a single writer.

    Updates are idempotent: the result depends only on the set of rows applied, regardless of order, batch boundaries
    or duplicates. An interrupted batch is therefore always safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Merge a batch of raw rows into the table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current state of the table."""
