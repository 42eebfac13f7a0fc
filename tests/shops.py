"""Small shop datasets for the tests. All names and malformed values are synthetic."""

from __future__ import annotations

import csv
import functools
import io
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shoplens.sources.schemas import COLUMNS, MAIN_TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}

_CUSTOMER_IDS = [*range(-2, 45), 2**63 - 1]
_PRODUCT_IDS = [*range(-2, 60), 2**63 - 1, -(2**63)]
_NAMES = [
    "Ann Lee",
    "ann  lee ",
    "Anne Lee",
    "Ann Lea",
    'Bo "B" Ek',
    "Ek, Bo",
    "Émile",
    "Emile",
    "😀x",
    "😁x",
    "x",
    " ",
]
_CITIES = ["Oslo", "oslo ", "Åre", "Åre", "", "Bath, Upper", "back\\slash"]
_CATEGORIES = ["toys/car", "Toys/car", "tools/saw", "tea/green", "tea/～", "tea/😀", ""]
_AGES = [-1, 0, 17, 18, 25, 25, 25, 26, 35, 36, 50, 51, 110, 111, 1987]
_EXTREME_DATES = [
    date(1, 1, 2),
    date(1582, 10, 10),
    date(1969, 12, 31),
    date(9999, 12, 20),
]
_PRICES = [
    Decimal(text)
    for text in ("0.00", "-5.00", "0.10", "0.10", "19.99", "19.99", "7.00", "652.99")
]


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples. ``schema`` is a table name or a DDL string such as ``"a int, b string"``."""
    columns = COLUMNS.get(schema) or dict(field.split() for field in schema.split(", "))
    values = list(zip(*rows)) or [[]] * len(columns)
    return pa.table(
        {
            name: pa.array(data, _ARROW_TYPES[dtype])
            for (name, dtype), data in zip(columns.items(), values)
        }
    )


def write_shop(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write one Parquet file per table to ``folder``. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in COLUMNS:
        pq.write_table(
            arrow_table(table, tables.get(table, ())), folder / f"{table}.parquet"
        )
    return str(folder)


@functools.cache
def odd_shop(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate edge-case data: nulls, duplicates, conflicting and extreme IDs, ties, boundary times and hot keys."""
    rng = random.Random(seed)
    tables = {
        "customers": _inject_nulls_and_duplicates(rng, _customers(rng)),
        "products": _inject_nulls_and_duplicates(rng, _products(rng)),
        "purchases": _inject_nulls_and_duplicates(rng, _generate_purchases(rng)),
        "browsing": _inject_nulls_and_duplicates(rng, _generate_browsing(rng)),
        "customer_updates": _inject_duplicates(rng, _generate_customer_updates(rng)),
        "price_changes": _inject_duplicates(rng, _generate_price_changes(rng)),
    }
    return {**tables, "export_lines": _generate_export_lines(rng, tables)}


def _random_skewed_id(rng: random.Random, ids: list[int]) -> int:
    return ids[5] if rng.random() < 1 / 3 else rng.choice(ids)


def _random_date(rng: random.Random, lookback_days: int) -> date:
    if rng.random() < 0.02:
        return date(2001, 1, 1)
    return date(2024, 7, 2) - timedelta(
        rng.randrange(rng.choice([18, lookback_days, lookback_days]))
    )


def _random_timestamp(rng: random.Random, day: date) -> datetime:
    seconds = rng.choice(
        [0, 0.000001, -0.000001, 6 * 3600, 2.5 * 3600, rng.randrange(86400)]
    )
    return datetime(day.year, day.month, day.day) + timedelta(seconds=seconds)


def _random_account(rng: random.Random) -> tuple:
    return (
        rng.choice(_NAMES),
        rng.choice(_AGES),
        rng.choice(_CITIES + ["Oslo"] * 5),
        _random_date(rng, 600),
    )


def _customers(rng: random.Random) -> list[tuple]:
    ids = (
        _CUSTOMER_IDS[2:] + rng.choices(_CUSTOMER_IDS[2:], k=12) + list(range(100, 160))
    )
    near_duplicates = [(7, "Twin", age, "Oslo", date(2023, 1, 1)) for age in (None, -1)]
    return near_duplicates + [
        (customer_id, *_random_account(rng)) for customer_id in ids
    ]


def _products(rng: random.Random) -> list[tuple]:
    ids = _PRODUCT_IDS[2:] + rng.choices(_PRODUCT_IDS[2:], k=20)
    near_duplicates = [(8, "Twin", "toys/car", price) for price in (None, _PRICES[0])]
    return near_duplicates + [
        (product_id, rng.choice(_NAMES), rng.choice(_CATEGORIES), rng.choice(_PRICES))
        for product_id in ids
    ]


def _generate_purchases(rng: random.Random) -> list[tuple]:
    purchases = []
    for basket_id in range(420):
        customer_id, day = _random_skewed_id(rng, _CUSTOMER_IDS), _random_date(rng, 380)
        common_product_ids = _PRODUCT_IDS[3:9] if basket_id < 25 else []
        for product_id in common_product_ids + [
            _random_skewed_id(rng, _PRODUCT_IDS) for _ in range(rng.randint(1, 4))
        ]:
            purchases.append(
                (
                    basket_id,
                    customer_id,
                    product_id,
                    day,
                    rng.choice([1, 1, 1, 1, 1, 2, 2, 3, 0, -1]),
                )
            )
    large_basket = [
        (999, 12, product_id, date(2024, 2, 29), 1) for product_id in range(30, 1250)
    ]
    extreme_date_rows = [(998, 13, 3, day, 1) for day in _EXTREME_DATES]
    return purchases + large_basket + extreme_date_rows + purchases[:1] * 200


def _generate_browsing(rng: random.Random) -> list[tuple]:
    views = []
    for session_id in range(450):
        customer_id = _random_skewed_id(rng, _CUSTOMER_IDS)
        timestamp = _random_timestamp(rng, _random_date(rng, 96))
        common_product_ids = _PRODUCT_IDS[9:3:-1] if session_id < 40 else []
        for product_id in common_product_ids + [
            _random_skewed_id(rng, _PRODUCT_IDS) for _ in range(rng.randint(1, 7))
        ]:
            views.append(
                (
                    session_id,
                    (
                        customer_id
                        if rng.random() < 0.9
                        else _random_skewed_id(rng, _CUSTOMER_IDS)
                    ),
                    product_id,
                    timestamp,
                )
            )
            timestamp += timedelta(
                seconds=rng.choice([0, 1, 20, 90, 90, 600, 1800, 1800.000001, 9000])
            )
    crawler_views = [
        (999, None, product_id, datetime(2024, 5, 5) + timedelta(minutes=product_id))
        for product_id in range(20, 1250)
    ]
    burst_views = [
        (998, 4, 2000 + n, datetime(2024, 5, 6) + timedelta(seconds=2 * n))
        for n in range(40)
    ]
    extreme_date_rows = [
        (997, 13, 3, datetime(day.year, day.month, day.day, 23, 59, 59, 999_999))
        for day in _EXTREME_DATES
    ]
    return views + crawler_views + burst_views + extreme_date_rows + views[:1] * 200


def _generate_customer_updates(rng: random.Random) -> list[tuple]:
    updates = []
    for update_id in rng.sample(range(1000), 90):
        is_deleted = rng.random() < 0.25
        account = [
            None if is_deleted or rng.random() < 0.15 else value
            for value in _random_account(rng)
        ]
        changed_at = datetime(2024, 7, rng.randint(1, 4))
        updates.append(
            (
                update_id,
                _random_skewed_id(rng, _CUSTOMER_IDS),
                changed_at,
                is_deleted,
                *account,
            )
        )
    return updates


def _generate_price_changes(rng: random.Random) -> list[tuple]:
    return [
        (
            change_id,
            _random_skewed_id(rng, _PRODUCT_IDS),
            _random_timestamp(rng, _random_date(rng, 380)),
            rng.choice([*_PRICES, None]),
        )
        for change_id in rng.sample(range(5000), 500)
    ]


def _inject_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _inject_nulls_and_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows_with_nulls = [
        tuple(None if rng.random() < 0.03 else value for value in row) for row in rows
    ]
    return _inject_duplicates(rng, rows_with_nulls + [(None,) * len(rows[0])] * 2)


def _generate_export_lines(
    rng: random.Random, tables: dict[str, list[tuple]]
) -> list[tuple]:
    rows = []
    for feed in MAIN_TABLES:
        header = ",".join(COLUMNS[feed])
        files = {f"{feed} 1.csv": [header], f"../{feed}=2.csv": [header]}
        for line in [
            *(_format_csv_line(rng, row) for row in tables[feed]),
            header,
            "",
            "  ",
            ",",
            '""',
        ]:
            rng.choice(list(files.values())).append(line)
        rows += [
            (feed, file_name, line_number, line)
            for file_name, lines in files.items()
            for line_number, line in enumerate(lines, 1)
        ]
    return [
        (line_id, *export_row)
        for line_id, export_row in enumerate(
            [*rows, ("reviews", "reviews.csv", 2, "1,2")]
        )
    ]


def _format_csv_line(rng: random.Random, row: tuple) -> str:
    fields = [value.isoformat() if isinstance(value, date) else value for value in row]
    if isinstance(row[-1], datetime) and rng.random() < 0.1:
        fields[-1] = f"{row[-1]:%Y-%m-%dT%H:%M:%S}.25"
    if rng.random() < 0.1:
        malformed_values = [
            "two",
            "#REF!",
            "3.5",
            "9" * 20,
            "4000000000",
            "2024-02-30",
            "31/12/2023",
            "2024-05-07T25:61:00",
            "$5",
        ]
        fields[rng.randrange(len(fields))] = rng.choice(malformed_values)
    if rng.random() < 0.1:
        fields = rng.choice(
            [fields[:-1], fields[:2], [*fields, None], [*fields, "app", "re,try"]]
        )
    buffer = io.StringIO()
    csv.writer(
        buffer,
        lineterminator="",
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    ).writerow(fields)
    return buffer.getvalue()
