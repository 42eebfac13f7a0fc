"""Tests for behaviour shared by all corpus operators and their reports."""

import duckdb
import pytest
from pyspark.sql.functions import lit

from shoplens.llm import reports, reports_sql
from shoplens.llm.decontamination import benchmark_overlap
from shoplens.llm.html_text import extract_text
from shoplens.llm.language import ByteNetwork, identify_language
from shoplens.llm.near_duplicates import near_duplicate_classes
from shoplens.llm.packing import pack_documents
from shoplens.llm.quality import judge_quality
from shoplens.llm.repeats import find_repeats
from shoplens.llm.sharding import shard_by_count
from shoplens.llm.tokens import count_tokens
from shoplens.llm.url_filter import apply_url_rules, create_url_rules
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.texts import CLASHING_NAMES, replace_words, prose

REPORT_SCHEMAS = {
    reports.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    reports.contamination: "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
    "contaminated boolean",
    reports.packed_pieces: "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint",
    reports.shard_assignment: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
    "grown_shard int",
    reports.repeated_bytes: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    reports.quality_verdicts: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean",
    reports.page_texts: "page_id bigint, url string, text string, n_chars bigint",
    reports.duplicate_classes: "doc_id bigint, class_id bigint",
    reports.predicted_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    reports.token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
}

OPERATORS = {
    "urls": lambda df: apply_url_rules(
        df, create_url_rules(df.sparkSession, reports.URL_RULES)
    ),
    "overlap": lambda df: benchmark_overlap(
        df, df.withColumn("item_id", lit("item")).filter("doc_id = 1")
    ),
    "packing": pack_documents,
    "shards": lambda df: shard_by_count(df, 2),
    "repeats": find_repeats,
    "quality": judge_quality,
    "html": extract_text,
    "classes": near_duplicate_classes,
    "language": lambda df: identify_language(df, ByteNetwork(["de", "en"])),
    "tokens": count_tokens,
}


@pytest.mark.parametrize("report", REPORT_SCHEMAS)
def test_report_schema_is_stable_for_edge_cases_and_empty_input(
    spark, odd_corpus, empty_corpus, report
):
    edge_case_df = report(spark, odd_corpus)
    empty_df = report(spark, empty_corpus)
    assert (
        ", ".join(map(" ".join, edge_case_df.dtypes)) == REPORT_SCHEMAS[report]
        and empty_df.dtypes == edge_case_df.dtypes
    )
    source_df = reports.read(
        spark, odd_corpus, "pages" if "page_id" in edge_case_df.columns else "documents"
    )
    per_record_df = (
        edge_case_df.filter("start = 0")
        if "start" in edge_case_df.columns
        else edge_case_df
    )
    rows = collect_rows(per_record_df.drop("url", "rule", "grown_shard", "class_id"))
    assert_same_rows(
        [row[:1] for row in rows],
        collect_rows(source_df.select(edge_case_df.columns[0])),
    )
    assert all(None not in row[1:] for row in rows) and collect_rows(empty_df) == []


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
@pytest.mark.parametrize(
    "report", [reports.url_verdicts, reports.contamination, reports.quality_verdicts]
)
def test_reports_match_reference_sql(request, spark, folder, report):
    data_dir = request.getfixturevalue(folder)
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        expected = connection.sql(getattr(reports_sql, report.__name__.upper()))
        assert_same_rows(collect_rows(report(spark, data_dir)), expected.fetchall())


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through_without_affecting_results(frame, name):
    texts = [prose(1), replace_words(prose(1), 0), prose(2)]
    rows = [
        (doc_id, text, "x://a.com/de/", f"<p>{text}")
        for doc_id, text in enumerate(texts)
    ]
    input_df = frame("doc_id bigint, text string, url string, html string", rows)
    expected_df = OPERATORS[name](input_df)
    actual_table = OPERATORS[name](
        input_df.select(*(lit(column).alias(column) for column in CLASHING_NAMES), "*")
    ).toArrow()
    assert (
        len(set(map(str.lower, actual_table.column_names))) == actual_table.num_columns
    )
    assert_same_rows(
        zip(*actual_table.select(expected_df.columns).to_pydict().values()),
        collect_rows(expected_df),
    )
    if name != "packing":
        extra_columns = [
            column
            for column in CLASHING_NAMES
            if column.lower() not in expected_df.columns
        ]
        assert (
            actual_table.select(extra_columns).to_pylist()
            == [dict(zip(extra_columns, extra_columns))] * 3
        )
