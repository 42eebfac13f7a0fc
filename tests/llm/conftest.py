"""Shared tokenizer and dataset fixtures for the corpus tests."""

import os

import pytest
from tokenizers import Tokenizer

from shoplens.llm.tokens import DEFAULT_VOCABULARY
from tests.llm.texts import (
    add_document_metadata,
    edge_case_documents,
    prose,
    write_corpus,
)


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    page = (1, "HTTP://Blog.Example.ORG/es/1?q", "<p>Hola</p>")
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=add_document_metadata(edge_case_documents()),
        pages=[page, page, (1, "example.com/de/", ""), (None, None, None)],
        benchmark=[
            (10, prose(923, 12)),
            (9, prose(923, 10)),
            (9, "X"),
            (None, prose(925, 11)),
            (3, None),
            (4, "!"),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
