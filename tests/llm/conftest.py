"""Small tables with the odd rows that every corpus operator has to handle."""

import pytest

# Made up for the tests: nulls, empty and blank texts, repeated rows, one long text, and columns whose
# names are those that operators use inside.
ODD_TEXTS = [
    None, "", " \n\t", "!!! ...", "one", "one", "Ünïcödé 漢字 text", "x" * 50_000, "word " * 20_000,
    "the quick brown fox jumps over the lazy dog near the river bank today",
    "the quick brown fox jumps over the lazy dog near the river bank today",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i if i != 3 else None, t, None if i % 3 else "a", None if i % 4 == 0 else f"s{i % 2}", "r", 1, True)
            for i, t in enumerate(ODD_TEXTS)]
    rows.append(rows[-1])
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, row string, key long, hit boolean")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
