"""Rows for the tests of the text operators. All texts are made up for the tests."""

from __future__ import annotations

import pytest

#: Odd rows: null and empty texts, missing ids, repeated rows, white space alone, a very long text.
ODD = [
    (900, None, "x", "en"), (901, "", None, "en"), (None, "a text without an id", "x", None), (902, " \t\n ", "x", "en"),
    (903, "one", "y", "en"), (904, "same row twice, word for word, here", "y", "en"), (904, "same row twice, word for word, here", "y", "en"),
    (905, "long " * 50_000, "y", "de"), (906, "line\x0bwith\x1fodd spaces é 中文 👍🏽", "y", "de"),
]

#: Extra columns named like the operators' own.
SCHEMA = "doc_id long, text string, source string, lang string, row string, score double, block int"


@pytest.fixture(scope="session")
def corpus(spark):
    """Builds a table from (doc_id, text, source, lang) rows, with the clashing extra columns."""
    def build(rows):
        return spark.createDataFrame([(*r, "own", 1.0, 7) for r in rows], SCHEMA)
    return build


@pytest.fixture(scope="session")
def odd():
    return list(ODD)
