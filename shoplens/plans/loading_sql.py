"""The results of :mod:`shoplens.plans.loading` in DuckDB SQL."""

from shoplens.plans.shop_sql import CLEAN_TABLES
from shoplens.sources.schemas import COLUMNS, MAIN_TABLES

# What a field must look like to be read as each type, and that type's name in DuckDB.
_TYPE_PATTERNS = {
    "bigint": (r"[-+]?\d+", "BIGINT"),
    "int": (r"[-+]?\d+", "INTEGER"),
    "decimal(12,2)": (r"[-+]?\d+(\.\d+)?", "DECIMAL(12, 2)"),
    "date": (r"\d{4}-\d\d-\d\d", "DATE"),
    "timestamp_ntz": (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?",
        "TIMESTAMP",
    ),
    "string": (r"(?s).*", "VARCHAR"),
}

SPLIT_LINES = """
split_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    ) AS fields
    FROM export_lines WHERE line_no <> 1 AND trim(raw_line) <> ''
)"""

TYPED_FIELDS = {
    table: {
        column: f"try_cast(if(regexp_full_match(fields[{place}], '{_TYPE_PATTERNS[kind][0]}'), fields[{place}], NULL)"
        f" AS {_TYPE_PATTERNS[kind][1]})"
        for place, (column, kind) in enumerate(COLUMNS[table].items(), start=1)
    }
    for table in MAIN_TABLES
}

# The four feeds under the names of the raw tables, which they hide from the rest of a statement.
PARSED_FEEDS = SPLIT_LINES + "".join(f""",
{table} AS (
    SELECT {", ".join(f"{field} AS {column}" for column, field in fields.items())}
    FROM split_lines WHERE feed = '{table}'
)""" for table, fields in TYPED_FIELDS.items())

SCAN_CUSTOMERS_CSV = f"WITH {PARSED_FEEDS} FROM customers"
SCAN_PRODUCTS_CSV = f"WITH {PARSED_FEEDS} FROM products"
SCAN_PURCHASES_CSV = f"WITH {PARSED_FEEDS} FROM purchases"
SCAN_BROWSING_CSV = f"WITH {PARSED_FEEDS} FROM browsing"

LOAD_CUSTOMERS_CSV = f"WITH {PARSED_FEEDS}, {CLEAN_TABLES} FROM clean_customers"
LOAD_PRODUCTS_CSV = f"WITH {PARSED_FEEDS}, {CLEAN_TABLES} FROM clean_products"
LOAD_PURCHASES_CSV = f"WITH {PARSED_FEEDS}, {CLEAN_TABLES} FROM clean_purchases"
LOAD_BROWSING_CSV = f"WITH {PARSED_FEEDS}, {CLEAN_TABLES} FROM clean_browsing"

CLEAN_CUSTOMERS = f"WITH {CLEAN_TABLES} FROM clean_customers"
CLEAN_PRODUCTS = f"WITH {CLEAN_TABLES} FROM clean_products"
CLEAN_PURCHASES = f"WITH {CLEAN_TABLES} FROM clean_purchases"
CLEAN_BROWSING = f"WITH {CLEAN_TABLES} FROM clean_browsing"

EXPORT_TABLE = CLEAN_PURCHASES

CLEAN_SHOP_TABLES = f"WITH {CLEAN_TABLES}" + " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS raw_rows, count(*) AS clean_rows,
    (SELECT count(*) FROM {table}) - count(*) AS removed_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) WHERE {gap}) AS filled_values,
    {" + ".join(f"count(*) - count({column})" for column in COLUMNS[table])} AS remaining_nulls
FROM clean_{table}"""
    for table, gap in zip(
        MAIN_TABLES, ("age IS NULL", "price IS NULL", "quantity IS NULL", "false")
    )
)
