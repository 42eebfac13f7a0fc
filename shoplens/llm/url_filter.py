"""URL allowlists and blocklists, matched by hash prefix using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    inline,
    length,
    lit,
    regexp_extract,
    split,
    struct,
    substring,
    substring_index,
)

from shoplens.llm.frames import with_computed_columns, digest, lower_ascii
from shoplens.primitives.joins import lookup
from shoplens.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def create_url_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame for :func:`apply_url_rules` from a short list of ``(verdict, host, path)`` tuples."""
    rules_array = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1).select(
        inline(
            rules_array.cast("array<struct<verdict string, host string, path string>>")
        )
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its best matching ``rule``, if any, and the ``verdict``.

    A rule matches its host and all subdomains when the URL path starts with the rule's path. The longest rule takes
    precedence; ties go to the longer host, then to block over allow. A null URL, or one without ``://``, has an empty
    host and path. URLs are not decoded: a port stays part of the host, and an empty path doesn't match ``/``.

    Each URL is expanded into lookup keys: host suffixes and path prefixes of the lengths that occur in the rules.
    The keys are equi-joined to the rules on a SHA-256 prefix, and matches are verified against the full digest.

    Args:
        rules: any number of rows with ``verdict``, ``host`` and ``path``. A null path matches the whole host. Rules
            without a host, or with a verdict other than allow or block, are ignored.
        default: the verdict when no rule matches.
    """
    rules = _normalize_rules(rules)
    # Only distinct lengths are collected, so both lists are bounded by the length of the longest rule.
    label_counts, path_lengths = rules.agg(
        collect_set(F.size(split("host", r"\."))), collect_set(length("path"))
    ).first()
    prefix = substring("digest", 1, prefix_bytes).alias("prefix")
    precedence = (
        length("rule").alias("length"),
        length("host").alias("host_length"),
        "verdict",
    )
    rules_by_prefix = rules.groupBy(prefix).agg(
        collect_set(struct(*precedence, "rule", "digest")).alias("entries")
    )

    # Rules only inspect this host suffix and path prefix, so evaluate them once per distinct pair.
    url_key = {
        "suffix": substring_index("host", ".", -max(label_counts, default=0)),
        "start": substring("path", 1, max(path_lengths, default=0)),
    }

    def match_rules(urls: DataFrame) -> DataFrame:
        urls = urls.withColumns(url_key)
        lookup_keys = _build_lookup_keys(
            urls.select(*url_key).distinct(), label_counts, path_lengths
        ).select("*", prefix)
        verified_entry = explode(
            F.filter("entries", lambda entry: entry["digest"] == col("digest"))
        )
        matches = lookup(lookup_keys, rules_by_prefix, "prefix").select(
            *url_key, verified_entry.alias("entry")
        )
        best_matches = (
            matches.groupBy(*url_key)
            .agg(F.max("entry").alias("entry"))
            .select(*url_key, "entry.rule", "entry.verdict")
        )
        # Materialize so Spark knows the size and can broadcast a small result instead of shuffling the pages.
        return lookup(urls, materialize(best_matches), list(url_key), "left").fillna(
            {"verdict": default}
        )

    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    return with_computed_columns(
        pages,
        {"host": lower_ascii(host), "path": path},
        match_rules,
        ["host", "path", "rule", "verdict"],
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    return (
        rules.select(
            "verdict",
            lower_ascii(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
        )
        .filter(col("verdict").isin(ALLOW, BLOCK))
        # Drop malformed hosts and paths, which could falsely match a real URL once concatenated.
        .filter(~col("host").contains("/") & substring("path", 1, 1).isin("", "/"))
        .withColumn("rule", concat("host", "path"))
        .withColumn("digest", digest("rule"))
    )


def _build_lookup_keys(
    url_parts: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    def explode_sizes(rule_sizes: list[int], max_size: Column) -> Column:
        return explode(
            F.filter(lit(rule_sizes).cast("array<int>"), lambda size: size <= max_size)
        )

    return (
        url_parts.withColumn(
            "labels", explode_sizes(label_counts, F.size(split("suffix", r"\.")))
        )
        .withColumn("length", explode_sizes(path_lengths, length("start")))
        .withColumn(
            "expression",
            expr("substring_index(suffix, '.', -labels) || left(start, length)"),
        )
        .select("suffix", "start", digest("expression").alias("digest"))
    )
