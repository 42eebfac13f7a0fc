"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import threading
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from corpus_pipeline import STAGES, main, run
from shoplens.llm.reports import read
from shoplens.sources.workspace import materialize
from tests.comparing import collect_multiset, collect_rows
from tests.llm.texts import (
    CLASHING_NAMES,
    add_document_metadata,
    replace_words,
    edge_case_documents,
    prose,
    write_corpus,
)

PASSAGE, QUESTION = prose(100, 60), prose(101, 20)
INPUT_TEXTS = {
    1: prose(1, 800),
    2: "buy now " * 50,
    3: prose(3),
    4: prose(3),
    5: replace_words(prose(3), 99),
    6: f"{prose(6)}({PASSAGE})",
    7: f"[{PASSAGE}]{prose(7)}",
    8: f"{prose(8)} {QUESTION}",
    9: None,
}
EXPECTED_TEXTS = {1: prose(1, 800), 3: prose(3), 6: f"{prose(6)}()", 7: f"[]{prose(7)}"}


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("planted")
    return write_corpus(
        data_dir,
        documents=add_document_metadata(list(INPUT_TEXTS.items())),
        benchmark=[(1, QUESTION)],
    )


def test_each_stage_removes_expected_content_and_preserves_extra_columns(
    spark, planted_dir
):
    documents_df = read(spark, planted_dir, "documents").select(
        "*", *(lit(name).alias(name) for name in CLASHING_NAMES)
    )
    input_dtypes = documents_df.dtypes
    ids_per_stage = []
    for _, stage in STAGES[:-1]:
        documents_df = materialize(stage(spark, documents_df, planted_dir))
        ids_per_stage.append(
            sorted(doc_id for (doc_id,) in collect_rows(documents_df.select("doc_id")))
        )
        assert documents_df.dtypes == input_dtypes
    assert ids_per_stage == [
        [1, 3, 4, 5, 6, 7, 8],
        [1, 3, 6, 7, 8],
        [1, 3, 6, 7, 8],
        [1, 3, 6, 7],
    ]
    assert sorted(collect_rows(documents_df)) == [
        (*row, *CLASHING_NAMES)
        for row in add_document_metadata(list(EXPECTED_TEXTS.items()))
    ]


def test_pieces_decode_to_cleaned_text_and_checkpoints_are_removed(
    spark, planted_dir, tokenizer
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    ids_by_doc = dict.fromkeys(EXPECTED_TEXTS, b"")
    for doc_id, piece in collect_rows(
        run(spark, planted_dir).orderBy("start").select("doc_id", "ids")
    ):
        ids_by_doc[doc_id] += piece
    assert {
        doc_id: tokenizer.decode(np.frombuffer(ids, "<u4")[:-1])
        for doc_id, ids in ids_by_doc.items()
    } == EXPECTED_TEXTS
    assert not list(checkpoint_dir.glob("*/rows"))


def test_output_is_unchanged_after_repeated_shuffle_file_loss(spark, sample_dir):
    expected = collect_multiset(run(spark, sample_dir))
    stop_event = threading.Event()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def drop_shuffle_outputs():
        while not stop_event.wait(3):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    threading.Thread(target=drop_shuffle_outputs).start()
    try:
        assert (
            collect_multiset(run(spark, sample_dir)) == expected
            and not spark._jsc.getPersistentRDDs()
        )
    finally:
        stop_event.set()


def test_cli_writes_sequences_and_index(spark, planted_dir, tmp_path):
    main([planted_dir, str(tmp_path)])
    indexed_sizes_df = (
        spark.read.parquet(f"{tmp_path}/pieces")
        .groupBy("sequence_id")
        .agg(4 * F.sum("length"))
    )
    assert (
        collect_multiset(
            spark.read.parquet(f"{tmp_path}/sequences").select(
                "sequence_id", length("ids")
            )
        )
        == collect_multiset(indexed_sizes_df)
        != {}
    )


@pytest.mark.parametrize(
    ("place", "rows"), list(enumerate([7, 14, 15, 13, len(edge_case_documents())]))
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, odd_corpus, place, rows):
    (_, stage), documents_df = STAGES[place], read(spark, odd_corpus, "documents")
    result_df = stage(spark, documents_df, odd_corpus)
    assert (
        len(
            collect_rows(
                result_df.filter("start = 0")
                if "start" in result_df.columns
                else result_df
            )
        )
        == rows
    )
    assert collect_rows(stage(spark, documents_df.limit(0), odd_corpus)) == []
