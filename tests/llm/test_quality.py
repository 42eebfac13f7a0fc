"""Tests for quality filtering: counts against a Python reference and verdicts against labelled data."""

import random
import re
from collections import Counter

import pytest

from shoplens.llm.quality import Rule, drop_low_quality, judge_quality
from tests.comparing import collect_multiset, final_plan, collect_rows
from tests.llm.texts import DOCUMENTS_SCHEMA, edge_case_documents, prose, words

WORD = re.compile("[^\x20\x09-\x0d]+")


def reference_counts(text):
    tokens = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(frame):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "a",
        "#",
        "😀|",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0c",
        "\xa0",
    ]
    rows = [
        *edge_case_documents(),
        *((doc_id, "".join(rng.choices(fragments, k=doc_id))) for doc_id in range(300)),
        (1, "a a a a"),
    ]
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    expected = Counter((doc_id, *reference_counts(text or "")) for doc_id, text in rows)
    assert (
        collect_multiset(
            judge_quality(frame(DOCUMENTS_SCHEMA, rows)).select(
                "doc_id", *count_columns
            )
        )
        == expected
    )


def test_each_rule_rejects_violations_and_bounds_are_inclusive(frame):
    # The low-quality texts are synthetic test data.
    cases = {
        prose(1, 50): [],
        prose(1, 49): ["n_words"],
        f"{prose(1, 25)} x {prose(2, 49)} {prose(1, 25)}": [],
        f"{prose(1, 25)} x {prose(2, 48)} {prose(1, 25)}": ["repeat_word_ratio"],
        " ".join(word * 4 if len(word) > 3 else word for word in words(1, 60)): [
            "mean_word_length"
        ],
        prose(1).replace("a", "#"): ["symbol_ratio"],
        " ".join(word.upper() if len(word) > 3 else word for word in words(1, 60)): [
            "capital_ratio"
        ],
        " ".join(word for word in words(1, 100) if len(word) > 3): ["stop_word_ratio"],
        prose(1) + "\nmore" * 20: ["dup_line_ratio"],
        None: ["n_words", "mean_word_length", "stop_word_ratio"],
    }
    documents_df = frame(DOCUMENTS_SCHEMA, enumerate(cases))
    assert (
        dict(collect_rows(judge_quality(documents_df).select("text", "failed_rules")))
        == cases
    )
    assert collect_rows(drop_low_quality(documents_df).select("doc_id")) == [(0,), (2,)]


def test_supports_custom_rules(frame):
    documents_df = frame(DOCUMENTS_SCHEMA, [(1, "och så"), (2, "Och"), (3, "nej")])
    assert collect_rows(
        drop_low_quality(documents_df, [Rule("stop_word_ratio", low=0.6)], ["och"])
    ) == [(2, "Och")]
    assert drop_low_quality(documents_df, []).count() == 3
    with pytest.raises(ValueError, match="no such signals"):
        judge_quality(documents_df, [Rule("beauty")])


def test_verdicts_match_labels_in_single_pass_without_python_udfs(spark, sample_dir):
    verdicts_df = judge_quality(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    labelled_df = verdicts_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    ).filter("n_words >= 50")
    assert set(collect_multiset(labelled_df.select("quality", "kept"))) == {
        (0, False),
        (1, True),
    }
    plan = final_plan(verdicts_df)
    assert (
        not re.search("Python|Arrow|Exchange|Generate", plan)
        and plan.count("split(") == 1
    )
