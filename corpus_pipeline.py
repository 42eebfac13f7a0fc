"""Preprocess raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous stage. All stages
except the last preserve their input columns, including extra ones. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shoplens.llm.decontamination import drop_contaminated
from shoplens.llm.near_duplicates import drop_near_duplicates
from shoplens.llm.packing import join_sequences, pack_documents
from shoplens.llm.quality import drop_low_quality
from shoplens.llm.repeats import remove_repeats
from shoplens.llm.reports import SEQUENCE_LENGTH, build_piece_index, read
from shoplens.session import start_session
from shoplens.sources.workspace import materialize, rolling


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical and near-identical texts, keeping the row with the lowest id per cluster (nulls last)."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all duplicated substrings of at least 200 bytes and recompute ``n_chars``.

    Documents made up entirely of such substrings are dropped. Null and empty texts are kept.
    """
    deduped = remove_repeats(docs)
    return (
        deduped.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word-level 10-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packed document pieces with their token ``ids`` and positions. Null text yields only the end token."""
    return build_piece_index(pack_documents(docs, SEQUENCE_LENGTH), "ids")


STAGES = [
    ("quality_rules", keep_prose),
    ("minhash_near_dedup", keep_one_per_class),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory.

    Each stage's output is materialized as Parquet in shared storage, so losing an executor never forces an earlier
    stage to be recomputed. Each intermediate result is cleaned up once the next one is complete.
    """
    docs = read(spark, sf_dir, "documents")
    *filters, (_, final_stage) = STAGES
    with rolling(spark) as checkpoint:
        for _, stage in filters:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the ``sequences`` and their ``pieces`` index to a new output directory."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for the results")
    arguments = parser.parse_args(argv)
    pieces = run(start_session("corpus pipeline"), arguments.data)
    pieces.drop("ids").write.parquet(f"{arguments.output}/pieces")
    join_sequences(pieces).write.parquet(f"{arguments.output}/sequences")


if __name__ == "__main__":
    main()
