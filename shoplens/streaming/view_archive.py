"""Exactly-once ingestion of page views into a plain Parquet table."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if

from shoplens.functions.dates import day_of
from shoplens.functions.nulls import all_not_null
from shoplens.incremental.base import IncrementalTable
from shoplens.primitives.joins import find_new_rows
from shoplens.sources.files import Location
from shoplens.sources.schemas import get_schema_ddl

_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ViewArchive(IncrementalTable):
    """Store deduplicated views, partitioned by ``view_date`` and readable by any Parquet reader.

    Duplicates share the same date, so each batch is deduplicated against its own date partitions only. If an append
    fails after committing some of its files, the retry skips those rows and writes the rest.
    """

    def apply(self, batch: DataFrame) -> None:
        daily_counts = dict(
            batch.groupBy(day_of("view_timestamp").cast("string")).count().collect()
        )
        partitions = {
            f"view_date={day or _NULL_DATE_PARTITION}" for day in daily_counts
        } & set(Location(self.spark, self.path).names())
        if partitions:
            paths = (f"{self.path}/{partition}" for partition in sorted(partitions))
            stored_views = self.spark.read.schema(get_schema_ddl("browsing")).parquet(
                *paths
            )
            new_views = find_new_rows(
                batch.to(stored_views.schema), stored_views, sum(daily_counts.values())
            )
        else:
            new_views = batch.distinct()
        dated_views = new_views.withColumn("view_date", day_of("view_timestamp")).hint(
            "rebalance", "view_date"
        )
        # Appends share a staging folder by default. A random attempt ID avoids committing files left by a killed run.
        writer = dated_views.write.option(
            "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30)
        )
        writer.partitionBy("view_date").parquet(self.path, mode="append")

    def read(self) -> DataFrame:
        return self.spark.read.schema(
            f"{get_schema_ddl('browsing')}, view_date date"
        ).parquet(self.path)


def daily_traffic(archive: DataFrame) -> DataFrame:
    """Aggregate traffic metrics by ``view_date``, including rows with a null date."""
    return archive.groupBy("view_date").agg(
        count("*").alias("views"),
        count_if(~all_not_null("customer_id")).alias("anonymous_views"),
        count_distinct("session_id").alias("sessions"),
        F.min("view_timestamp").alias("first_view"),
        F.max("view_timestamp").alias("last_view"),
    )
