"""Numeric helpers for reports. Sums stay exact and only the final result is cast to double."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, lit, try_divide


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null for a zero denominator. Decimal division would lose precision."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def as_double(col_name: str) -> Column:
    """Cast an exact numeric column to double for reporting, preserving its name."""
    return col(col_name).cast("double").alias(col_name)


def cast_column_to_double(df: DataFrame, col_name: str) -> DataFrame:
    """Return ``df`` with one column cast to double, preserving column order."""
    return df.withColumn(col_name, as_double(col_name))


def decimal_literal(value: float) -> Column:
    """Return a decimal literal to avoid floating-point error in thresholds, so 7 percent of 100 is exactly 7."""
    return lit(Decimal(str(value)))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division without an intermediate cast to double."""
    return call_function("div", dividend, divisor)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
