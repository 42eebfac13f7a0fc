"""Helpers for building small test corpora. All text, including the corrupted text, is synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.shops import arrow_table

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "?!",
    "😀 é\0 ß",
    "a\xa0b\u2003c\r\nd\x0b\x1ce",
    "<|endoftext|>",
    "İ ǅ ẞ K",
]

# Names that collide with the operators' internal or output columns, plus some that need quoting.
CLASHING_NAMES = """
    _0 _1 _keyed _range a.b anchor block Class_Id copies count cut digest edges group hit_words host id ids items kept
    label lang_pred length member n_tokens N_WORDS path place pool rank result rows rule salt score shard size slot
    spans start text_no verdict
""".split()


def words(
    seed: int, count: int, syllables: str = "ka lo mi nu pe ra si to vu wé"
) -> list[str]:
    """Generate synthetic words, with a stop word at every fourth position."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return [
        (
            rng.choice(["the", "of", "and"])
            if position % 4 == 0
            else "".join(rng.choices(syllable_list, k=3))
        )
        for position in range(count)
    ]


def prose(seed: int, count: int = 100) -> str:
    return " ".join(words(seed, count))


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders unique to that combination of positions."""
    return " ".join(
        f"edit{i}of{abs(hash(positions))}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a very long text, a duplicate row, a duplicate ID and null IDs."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 900),
        (920, prose(920, 40_000)),
        (-(2**63), prose(921)),
        (2**63 - 1, prose(922)),
    ]
    return [
        *rows,
        (923, prose(923)),
        (923, prose(923)),
        (923, prose(924)),
        (None, prose(925)),
        (None, None),
    ]


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables to a directory as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(table, ())), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


def add_document_metadata(documents: list[tuple]) -> list[tuple]:
    """Extend (doc_id, text) rows with the lang, source and n_chars columns of the documents table."""
    return [
        (doc_id, text, None if text is None else "en", "web", text and len(text) or 0)
        for doc_id, text in documents
    ]
