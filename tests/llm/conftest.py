"""Odd rows that every text operator must take."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, source string, lang string, key string, count long, size long, value string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: nulls, blanks, one long word, a long text, repeats, and columns with common names."""
    long_text = " ".join(f"word{i % 997}" for i in range(60_000))
    texts = [None, "", " \n\t ", "one", "x" * 200_000, long_text, "a b c a b c a b c", "same text here", "same text here", "Ünïcode 文字 🙂 end"]
    rows = [(i, text, None if i % 4 == 0 else f"s{i % 3}", None, "k", 1, None, "v") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6], rows[7]], DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
