"""Replay an archived table in arrival order to backfill incremental jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence

from shoplens.functions.numbers import integer_divide
from shoplens.primitives.ordering import running_totals
from shoplens.sources.files import Location
from shoplens.sources.parquet import read_table
from shoplens.sources.schemas import get_schema_ddl
from shoplens.sources.workspace import new_scratch_path


def read_table_stream(
    spark: SparkSession, path: str, table: str, max_age_days: int = 90
) -> DataFrame:
    """Stream a table's Parquet files, using its declared schema, as they arrive anywhere under ``path``.

    The stream tracks the names of files written within ``max_age_days`` of the newest file, and skips older ones.
    The limit applies to the age of a file, not to the event time of its rows.
    """
    options = {"recursiveFileLookup": "true", "maxFileAge": f"{max_age_days}d"}
    return (
        spark.readStream.schema(get_schema_ddl(table)).options(**options).parquet(path)
    )


class ReplayBatches:
    """An archived table's unmodified rows, staged as ``num_batches`` consecutive batches in the shared folder."""

    def __init__(
        self, spark: SparkSession, data_dir: str, table: str, num_batches: int
    ) -> None:
        if num_batches < 1:
            raise ValueError(f"need at least one delivery, got {num_batches}")
        self._spark = spark
        self._table = table
        scratch = Location(spark, new_scratch_path(spark))
        staging = scratch / "waiting"
        df = read_table(spark, data_dir, table)
        df.withColumn(
            "delivery", _assign_batch_number(df, num_batches)
        ).write.partitionBy("delivery").parquet(staging.path)
        self._waiting = [
            batch
            for index in range(num_batches)
            if (batch := staging / f"delivery={index}").exists()
        ]
        self._inbox = scratch.new_folder("inbox")

    @property
    def pending(self) -> int:
        """The number of batches that haven't been delivered to the stream."""
        return len(self._waiting)

    def batches(self) -> list[DataFrame]:
        """Return the pending batches."""
        return [
            self._spark.read.schema(get_schema_ddl(self._table)).parquet(batch.path)
            for batch in self._waiting
        ]

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads the delivered batches."""
        return read_table_stream(self._spark, self._inbox.path, self._table)

    def deliver_next(self) -> None:
        """Move the next pending batch, if any, into the stream's input folder."""
        if self._waiting:
            batch = self._waiting.pop(0)
            batch.move_to(self._inbox / batch.name)


def _assign_batch_number(df: DataFrame, num_batches: int) -> Column:
    """Assign rows to equal-sized consecutive batches in file name order. Collects the batch boundaries."""
    file_path = col("_metadata.file_path")
    row_index = col("_metadata.row_index")
    file_counts = running_totals(
        df.groupBy(file_path.alias("file")).count(), ["file"], {"rows": col("count")}
    )
    first_row = (
        integer_divide(col("rows_total") * col("run"), lit(num_batches))
        - col("rows_so_far")
        + col("count")
    )
    file_batches = file_counts.withColumn(
        "run", explode(sequence(lit(1), lit(num_batches)))
    )
    batch_number = lit(0)
    for path, start in (
        file_batches.filter(first_row.between(0, col("count") - 1))
        .select("file", first_row)
        .collect()
    ):
        batch_number += (
            (file_path > path) | ((file_path == path) & (row_index >= start))
        ).cast("int")
    return batch_number
