import hashlib

import pytest


@pytest.fixture()
def documents(spark):
    """Makes a table of documents from (id, text) pairs, with columns that carry the names of results."""

    def make(rows):
        full = [(i, text, f"host{(i or 0) % 3}", -1, -1, "x") for i, text in rows]
        return spark.createDataFrame(full, "doc_id bigint, text string, source string, n_words bigint, start bigint, kept string")

    return make


@pytest.fixture()
def sha256():
    return lambda text: hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()
