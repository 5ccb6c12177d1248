"""Small helpers for tests of the corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Make a table of documents from (doc_id, text[, lang, source]) rows."""

    def make(rows, extra=""):
        rows = [tuple(r) + ("en", "s0")[len(r) - 2 :] for r in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")

    return make
