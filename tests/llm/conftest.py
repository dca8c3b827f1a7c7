"""Small documents with every kind of odd row, shared by the operator tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size int, shard string, `_key` string"


@pytest.fixture(scope="session")
def prose():
    """Forty different words in a row, made up for the tests."""
    return lambda seed, n=40: " ".join(f"w{(seed * 7919 + i * 104729) % 99991}" for i in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark, prose):
    """Nulls, empty and repeated rows, a very long text, and extra columns with names used inside."""
    base = prose(1)
    texts = [
        (5, base), (5, base), (3, base), (None, base), (None, None), (7, None), (8, ""), (9, " \n\t\n "), (10, "one"),
        (11, prose(2, 30_000)), (12, prose(3) + "\n" + base), (12, "same id, other text"), (13, base + "   é x\x1cy"),
    ]
    rows = [(i, t, None if k % 3 else "en", "s" if k % 2 else None, None, k, f"x{k}", "own") for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")
