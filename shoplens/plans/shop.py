"""Shared job inputs: the tables in a data directory and the reporting calendar."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.dates import Period
from shoplens.operators.cleaning import CLEANERS
from shoplens.sources.parquet import is_clean, read_table

# Default reporting date for jobs.
REPORTING_DAY = date(2024, 6, 30)


@dataclass(frozen=True)
class Shop:
    """Reader for the tables in a data directory.

    Cleaning shuffles entire rows, so jobs read the raw table when duplicates and null filling can't affect the result.
    Tables written by a load job are already clean and are never cleaned again.
    """

    spark: SparkSession
    data_dir: str

    def raw(self, table: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table)

    def clean(self, table: str) -> DataFrame:
        df = self.raw(table)
        return df if is_clean(self.spark, self.data_dir, table) else CLEANERS[table](df)


def month_ending(as_of: date) -> Period:
    return Period.months_ending(as_of, 1)


def quarter_ending(as_of: date) -> Period:
    return Period.months_ending(as_of, 3)


def year_ending(as_of: date) -> Period:
    return Period.months_ending(as_of, 12)
