"""Null-check predicates."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column
from pyspark.sql.functions import col


def all_not_null(*columns: str) -> Column:
    """Check whether all columns are non-null. Unlike ``dropna``, this filter is pushed down to Parquet scans."""
    return functools.reduce(
        operator.and_, (col(column).isNotNull() for column in columns)
    )
