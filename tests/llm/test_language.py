"""Tests for language identification: gradients, held-out accuracy and training data selection."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from shoplens.llm.language import (
    ByteNetwork,
    split_into_windows,
    identify_language,
    train_identifier,
)
from shoplens.llm.reports import predicted_languages
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.texts import DOCUMENTS_SCHEMA, words

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Two synthetic languages that share an alphabet and differ only in letter order.
SYLLABLES = {"ab": "ka lo mi nu", "ba": "ki lu ma no"}


def make_text(language, seed, count=60):
    return " ".join(words(seed, count, SYLLABLES[language]))


@pytest.fixture(scope="module")
def network(frame):
    rows = [
        (seed, make_text(language, seed), language)
        for seed in range(20)
        for language in SYLLABLES
    ]
    ignored_rows = [(None, None, "xx"), (1, "123", "yy"), (2, "unlabelled", None)]
    return train_identifier(frame(LABELLED_SCHEMA, rows * 2 + ignored_rows), steps=200)


def test_gradients_match_finite_differences():
    network = ByteNetwork(["a", "b", "c"])
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    windows, labels, _ = split_into_windows(
        pa.array([make_text("ab", 1, 15), "é", make_text("ba", 2, 30)])
    )
    gradients = network.gradients(windows, labels)

    def compute_loss():
        return -np.log(
            network.probabilities(windows)[np.arange(len(labels)), labels]
        ).mean()

    for name, values in network.weights.items():
        delta = (
            np.random.default_rng(0).normal(size=values.shape)
            * 1e-8
            * (values != 0 if name == "filters" else 1)
        )
        loss_before = compute_loss()
        values += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-3
        )


def test_prediction_uses_full_text_and_is_undetermined_without_letters(frame, network):
    cases = {
        make_text("ab", 100): "ab",
        make_text("ba", 101, 4).upper(): "ba",
        f"{make_text('ab', 102, 20_000)} {make_text('ba', 103, 30_000)}": "ba",
        **dict.fromkeys([None, "", " 12 ?! 😀"], "und"),
    }
    actual = collect_rows(
        identify_language(
            frame(DOCUMENTS_SCHEMA, [(None, text) for text in cases] * 2), network
        )
    )
    assert (
        network.languages == ["ab", "ba"]
        and [row[1:3] for row in actual] == list(cases.items()) * 2
    )
    assert [row[3] for row in actual[:6]] == pytest.approx(
        [1, 1, 0.6, 0, 0, 0], abs=0.05
    )


def test_tie_resolves_to_first_language():
    network = ByteNetwork(["de", "en"])
    network.weights["output"][:] = 0
    assert network.identify(pa.array(["字"])).to_pylist() == [
        {"lang_pred": "de", "score": 0.5}
    ]


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], ("und", 0.0)), ([(1, "hej", "sv")], ("sv", 1.0))]
)
def test_training_handles_zero_or_one_language(frame, rows, verdict):
    result_df = identify_language(
        frame(DOCUMENTS_SCHEMA, [(1, "word")]),
        train_identifier(frame(LABELLED_SCHEMA, rows)),
    )
    assert collect_rows(result_df) == [(1, "word", *verdict)]


def test_capped_training_sample_includes_rare_language(frame):
    rows = [
        *((seed, make_text("ab", seed), "ab") for seed in range(300)),
        (0, make_text("ba", 0), "ba"),
    ]
    assert train_identifier(
        frame(LABELLED_SCHEMA, rows), max_rows=4, steps=1
    ).languages == ["ab", "ba"]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    documents_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    predictions_df = predicted_languages(spark, sample_dir)
    joined_df = documents_df.join(predictions_df, "doc_id")
    count, accuracy = (
        joined_df.filter("held_out")
        .selectExpr("count(*)", "avg(int(lang = lang_pred))")
        .first()
    )
    assert count > 200 and accuracy >= 0.98

    relabelled_df = joined_df.withColumn(
        "lang", when(col("held_out"), "xx").otherwise(col("lang"))
    )
    relabelled_df.select(documents_df.columns).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rerun_df = predicted_languages(spark, str(tmp_path))
    assert_same_rows(
        collect_rows(rerun_df.drop("score")), collect_rows(predictions_df.drop("score"))
    )
