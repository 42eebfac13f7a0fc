"""Helpers for running NumPy code inside Spark tasks on batches of bounded byte size."""

from __future__ import annotations

import functools
import io
import itertools
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from shoplens.llm.arrays import find_run_offsets
from shoplens.sources.files import Location
from shoplens.sources.workspace import get_checkpoint_folder

Columns = Sequence[pa.Array | np.ndarray | list]

SLICE_BYTES = 1 << 20


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``mapInArrow``, but ``func`` yields plain sequences of columns in ``schema`` order."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(list(out), schema=arrow_schema) for out in func(batches)
        ),
        schema,
    )


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to slices of whole rows containing about 1 MB of ``text`` each."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                yield from func(batch[chunk])

    return map_batches(df, process_slices, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Iterable[Columns]], schema: str
) -> DataFrame:
    """Group rows by an integer ``key`` and apply ``func`` to each group. The caller must keep the groups small."""

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, group in groups(batches, key):
            yield from func(group)

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_groups, schema
    )


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF. Other columns never leave the JVM."""
    ship_library(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_slices(texts: pa.Array) -> pa.Array:
        return pa.chunked_array(
            [func(texts[chunk]).cast(arrow_type) for chunk in slice_by_bytes(texts)],
            arrow_type,
        ).combine_chunks()

    return arrow_udf(process_slices, return_type)(text)


def slice_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split texts into contiguous slices that exceed ``limit`` bytes by at most the size of their first text."""
    offsets = find_run_offsets(
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        // limit
    ).tolist()
    return map(slice, offsets, offsets[1:])


def groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.Table]]:
    """Yield ``(value, table)`` for each group of consecutive rows with the same integer ``key``."""
    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in itertools.pairwise(find_run_offsets(batch[key].to_numpy()))
    )
    for value, group_chunks in itertools.groupby(
        chunks, lambda chunk: chunk[key][0].as_py()
    ):
        yield value, pa.Table.from_batches(group_chunks).combine_chunks()


@functools.lru_cache(maxsize=16)
def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the session's executors, including those that start later."""
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    if not package_dir.is_dir():
        # The package was imported from an archive, which spark-submit already distributes.
        return
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Location(spark, get_checkpoint_folder(spark)).new_folder(
        "shoplens-code", temporary=True
    )
    target = folder / f"{folder.name}.zip"
    target.create(archive.getvalue())
    spark.sparkContext.addPyFile(target.uri)
