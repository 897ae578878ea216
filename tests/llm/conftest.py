"""Small tables with odd rows; all texts are made up for the tests."""

import pytest

LONG = "word and another one. " * 9000


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, very long and repeated texts, and columns whose names
    the operators might use themselves."""
    texts = [None, "", " \n ", LONG, LONG, "The same text, twice.", "The same text, twice.",
             "Don't panic: it's 42 é中文\t\x00 end", "x"]
    rows = [(i, t, None if i % 2 else "en", "s", len(t or ""), 1, "a") for i, t in enumerate(texts)]
    rows.append(rows[5])
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, score int, ids string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
