"""Report jobs taking ``(spark, data_dir)`` that run each operator on a full table, with large outputs hashed.

The data directory contains the Parquet tables ``documents`` (doc_id, text, lang), ``pages`` (page_id, url, html) and
``benchmark`` (item_id, text).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from shoplens.llm.decontamination import benchmark_overlap
from shoplens.llm.frames import utf8_bytes
from shoplens.llm.html_text import extract_text
from shoplens.llm.language import identify_language, train_identifier
from shoplens.llm.near_duplicates import near_duplicate_classes
from shoplens.llm.packing import pack_documents
from shoplens.llm.quality import BASE_RULES, judge_quality
from shoplens.llm.repeats import find_repeats
from shoplens.llm.sharding import shard_by_count
from shoplens.llm.tokens import count_tokens
from shoplens.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_url_rules
from shoplens.sources.parquet import table_path

SEQUENCE_LENGTH = 1024

# Allowlist and blocklist rules for the crawl, as (verdict, host, path).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory, inferring its schema."""
    return spark.read.parquet(table_path(data_dir, table))


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Iterable[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Report whether each page's URL is allowed or blocked, and by which rule. Unmatched URLs are allowed."""
    verdicts = apply_url_rules(
        read(spark, data_dir, "pages"), create_url_rules(spark, rules)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are in a 10-gram shared with a benchmark item, and which items match."""
    overlap = benchmark_overlap(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("items").cast("long").alias("n_items"),
        sha2(concat_ws(",", sort_array(col("items").cast("array<string>"))), 256).alias(
            "items_sha256"
        ),
        (size("hit_words") > 0).alias("contaminated"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Report each document piece's position in the packed 1024-token sequences, with a checksum of its token IDs."""
    return build_piece_index(
        pack_documents(
            read(spark, data_dir, "documents"), SEQUENCE_LENGTH, vocabulary=vocabulary
        )
    )


def build_piece_index(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the positions and checksums of packed pieces, followed by ``extra_cols``."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def shard_assignment(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Report each document's shard and slot across ``shards`` shards of roughly equal byte size.

    Shards are balanced by size rather than hashed, so ``grown_shard`` (where a document would move if a shard were
    added) is always null.
    """
    documents = read(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32(utf8_bytes())
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return shard_by_count(documents, shards).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def repeated_bytes(
    spark: SparkSession, data_dir: str, min_bytes: int = 200
) -> DataFrame:
    """Report how many bytes of each document are in repeats of at least ``min_bytes``, with a digest of the rest."""
    return find_repeats(read(spark, data_dir, "documents"), min_bytes).select(
        "doc_id",
        octet_length(utf8_bytes()).cast("long").alias("n_bytes"),
        (octet_length(utf8_bytes()) - octet_length("kept"))
        .cast("long")
        .alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster (five-word shingles, weighted similarity threshold of 0.8)."""
    return near_duplicate_classes(read(spark, data_dir, "documents")).select(
        "doc_id", "class_id"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main counts, whether it is too short or repetitive, and whether it passes all rules."""
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.signal for rule in BASE_RULES])
    ).alias("base_failed")
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return judge_quality(read(spark, data_dir, "documents")).select(
        "doc_id", *count_cols, base_failed, "kept"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_text(read(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a neural network trained with a quarter of the documents ``held_out``.

    Documents with a null ID are in neither the holdout set nor the training set.
    """
    documents = read(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predicted = identify_language(
        documents, train_identifier(documents.filter(~held_out))
    )
    return predicted.select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), "lang_pred", "score"
    )


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the 1024-token sequence length."""
    return count_tokens(read(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        octet_length(utf8_bytes()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > SEQUENCE_LENGTH).alias("over_limit"),
    )
