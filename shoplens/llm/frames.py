"""Add columns to a caller's DataFrame without column name collisions."""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, sha2, translate, unhex


def with_computed_columns(
    df: DataFrame,
    inputs: Mapping[str, Column],
    transform: Callable[[DataFrame], DataFrame],
    outputs: Sequence[str] = (),
) -> DataFrame:
    """Apply ``transform`` to the ``inputs`` of each row, and return the original columns plus the ``outputs``.

    The original columns are temporarily given positional aliases, so they can't collide with names that ``transform``
    uses. As in ``withColumn``, an output replaces an existing column of the same name.
    """
    original_names = {f"_{index}": name for index, name in enumerate(df.columns)}
    transformed = transform(
        df.select("*", *inputs.values()).toDF(*original_names, *inputs)
    )
    restored_cols = (
        name.lower() if name.lower() in outputs else col(alias).alias(name)
        for alias, name in original_names.items()
    )
    return transformed.select(
        *restored_cols,
        *(name for name in outputs if name not in map(str.lower, df.columns)),
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add every field of ``struct`` as a column. The struct is evaluated once per row."""
    fields = df.select(struct).schema[0].dataType.names
    return with_computed_columns(
        df,
        {"result": struct},
        lambda input_df: input_df.select("*", "result.*"),
        fields,
    )


def utf8_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("binary"), lit(b""))


def digest(column: str = "text") -> Column:
    """Return the SHA-256 of a text column. It is the join key for results, so IDs may be null or duplicated."""
    return unhex(sha2(utf8_bytes(column), 256))


def lower_ascii(text: Column) -> Column:
    """Lowercase only the ASCII letters A to Z."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
