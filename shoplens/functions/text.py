"""Text normalization and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    trim,
)


def normalize_text(text: Column | str) -> Column:
    """Lowercase and trim text, and collapse repeated spaces. Return null if the result is empty."""
    return nullif(trim(regexp_replace(lower(text), " +", " ")), lit(""))


def distinct_words(text: Column | str) -> Column:
    """Return the distinct lowercase alphanumeric tokens in the text."""
    return array_distinct(
        regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
