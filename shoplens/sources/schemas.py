"""Schemas of the shop's tables. Key constraints are not enforced: any ID may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame

COLUMNS = {
    "customers": {
        "customer_id": "bigint",
        "name": "string",
        "age": "int",
        "city": "string",
        "signup_date": "date",
    },
    "products": {
        "product_id": "bigint",
        "product_name": "string",
        "category": "string",
        "price": "decimal(12,2)",
    },
    "purchases": {
        "purchase_id": "bigint",
        "customer_id": "bigint",
        "product_id": "bigint",
        "purchase_date": "date",
        "quantity": "int",
    },
    "browsing": {
        "session_id": "bigint",
        "customer_id": "bigint",
        "product_id": "bigint",
        "view_timestamp": "timestamp_ntz",
    },
    "export_lines": {
        "line_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "line_no": "int",
        "raw_line": "string",
    },
    "customer_updates": {
        "update_id": "bigint",
        "customer_id": "bigint",
        "changed_at": "timestamp_ntz",
        "is_deleted": "boolean",
        "name": "string",
        "age": "int",
        "city": "string",
        "signup_date": "date",
    },
    "price_changes": {
        "change_id": "bigint",
        "product_id": "bigint",
        "changed_at": "timestamp_ntz",
        "price": "decimal(12,2)",
    },
}

MAIN_TABLES = ("customers", "products", "purchases", "browsing")

# The event-time column of each of the two event tables.
EVENT_TIME_COLUMNS = {"purchases": "purchase_date", "browsing": "view_timestamp"}


class SchemaError(ValueError):
    """A declared column is missing from a table or has the wrong type."""


def get_schema_ddl(table: str) -> str:
    """Return a table's schema as DDL."""
    return ", ".join(f"{column} {dtype}" for column, dtype in COLUMNS[table].items())


def check_schema(df: DataFrame, table: str) -> None:
    """Raise :class:`SchemaError` listing every declared column that is missing from ``df`` or has the wrong type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in COLUMNS[table].items()
        if actual_types.get(column) != expected_type
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
