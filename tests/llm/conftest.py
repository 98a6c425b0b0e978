"""Small document tables with the rows that tend to break text jobs."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, size string, line int"

# Made up for the tests: nulls, empty and blank texts, repeated rows, a tie in the id, a long text.
ROWS = [
    (1, "The quick brown fox jumps over the lazy dog near the river bank.\nAll lines here are long enough to count.", "en", "a"),
    (2, "The quick brown fox jumps over the lazy dog near the river bank!\nSomething else is written on this line here.", "en", "b"),
    (3, None, None, None),
    (4, "", "en", "a"),
    (5, " \n\t ", None, "b"),
    (6, "Ünïcödé 漢字 🙂 <|endoftext|> it's 12½ ǅ", "de", None),
    (6, "Ünïcödé 漢字 🙂 <|endoftext|> it's 12½ ǅ", "de", None),
    (None, "a row without an id has a text of its own to show", "en", "a"),
    (7, "word " * 30_000, "en", "c"),
    (8, "word " * 30_000, "en", "c"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with extra columns whose names the operators also use."""
    return spark.createDataFrame([(*row, 0, 0.5, "extra", 1) for row in ROWS], SCHEMA).coalesce(2)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
