"""Small tables for the text operators. All texts are made up for the tests."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text, lang, source); ``kept`` is an extra column that clashes with results."""
    def make(rows):
        return spark.createDataFrame([(*r, None, "x") for r in rows], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    long_text = " ".join(f"w{i % 5000}" for i in range(60_000))
    return make_docs([
        (1, None, None, None), (2, "", "en", "a"), (3, " \n\t ", None, "a"), (4, "one", "en", None),
        (5, long_text, "en", "a"), (6, long_text, "en", "b"), (7, "same words here again", "de", "b"),
        (7, "same words here again", "de", "b"), (None, "no id", "en", "a"), (None, None, None, None),
        (8, "é日本 <|endoftext|> ###", "fr", "b")])
