"""Read, restore and validate the storefront CSV feeds for the four main tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    from_csv,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    when,
)

from shoplens.sources.schemas import COLUMNS, get_schema_ddl

# Embedded quotes are escaped by doubling; dates and timestamps are ISO 8601 without a time zone.
CSV_OPTIONS = {
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "enableDateTimeParsingFallback": "false",
}

# In restored files, line feed is the only line separator; a carriage return is part of the archived text.
RESTORED_OPTIONS = {"lineSep": "\n"}

_QUOTED_FIELD = r'(?<![^,])"(?:[^"]++|"")*+"'
_BLANK_LINE = r"\A[\x00-\x20]*\z"
_ROW_IN_TASK_BITS = (1 << 33) - 1


def read_feed(
    spark: SparkSession, path: str, table: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read CSV files with a header row using the schema of ``table``.

    Fields are matched by position. Empty, missing or malformed fields become null and the row is kept; extra fields
    are dropped. ``options`` are passed to Spark's CSV reader, for example ``{"mode": "FAILFAST"}``.
    """
    return (
        spark.read.options(**{**CSV_OPTIONS, "header": "true", **(options or {})})
        .schema(get_schema_ddl(table))
        .csv(path)
    )


def filter_data_lines(export_lines: DataFrame, feed: str) -> DataFrame:
    """Return the archived data lines of one feed, excluding blank lines and each file's header line."""
    return export_lines.filter(
        (col("feed") == feed)
        & (col("line_no") != 1)
        & ~col("raw_line").rlike(_BLANK_LINE)
    )


def restore_feed(export_lines: DataFrame, feed: str, path: str) -> str:
    """Write the archived lines of one feed as CSV files in the new folder ``path``, and return the path.

    Each task writes one file with its own header. The original files are not reassembled: that would require a
    shuffle and send a huge file through a single task, and no row's meaning depends on its source file.
    """
    is_first_row = monotonically_increasing_id().bitwiseAND(_ROW_IN_TASK_BITS) == 0
    header = when(is_first_row, ",".join(COLUMNS[feed]))
    lines = filter_data_lines(export_lines, feed).select(
        concat_ws("\n", header, "raw_line")
    )
    lines.write.option("maxRecordsPerFile", 0).text(path)
    return path


def validate_lines(export_lines: DataFrame, feed: str) -> DataFrame:
    """Validate the data lines of one feed against its table schema.

    Adds ``parsed`` (the typed row), ``reason`` (null for a valid line, else ``too_few_fields``, ``too_many_fields``
    or ``bad_value``) and ``bad_column`` (for a bad value, the first field that can't be parsed as its type).
    Only the few lines that Spark flags as corrupt records are parsed again to determine the reason.
    """
    columns = COLUMNS[feed]
    record = from_csv(
        "raw_line",
        f"{get_schema_ddl(feed)}, bad string",
        {**CSV_OPTIONS, "columnNameOfCorruptRecord": "bad"},
    )
    lines = filter_data_lines(export_lines, feed).withColumn("attempt", record)
    corrupt_line = when(lines.attempt.bad.isNotNull(), lines.raw_line)
    lines = lines.withColumns(
        {
            "parsed": lines.attempt.dropFields("bad"),
            "text": from_csv(
                corrupt_line,
                ", ".join(f"{column} string" for column in columns),
                CSV_OPTIONS,
            ),
            "fields": _field_count(corrupt_line),
        }
    )
    malformed_cols = [
        when(lines.text[name].isNotNull() & lines.parsed[name].isNull(), name)
        for name in columns
    ]
    bad_column = when(lines.fields == len(columns), coalesce(*malformed_cols))
    reason = (
        when(lines.fields < len(columns), "too_few_fields")
        .when(lines.fields > len(columns), "too_many_fields")
        .when(bad_column.isNotNull(), "bad_value")
    )
    return lines.select(
        *export_lines.columns,
        reason.alias("reason"),
        bad_column.alias("bad_column"),
        "parsed",
    )


def _field_count(line: Column) -> Column:
    return regexp_count(regexp_replace(line, _QUOTED_FIELD, ""), lit(",")) + 1
