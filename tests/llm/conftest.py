"""Small corpora with the odd rows that real ones have."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, row string, id long, size int, mark string"


@pytest.fixture(scope="session")
def corpus(spark):
    """Builder of documents from (doc_id, text, source); further columns clash with names that the jobs use."""

    def build(*rows):
        return spark.createDataFrame([(i, t, "en", s, None, "x", 7, 1, "y") for i, t, s in rows], DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def prose():
    """Builder of invented prose: words of two to seven letters."""
    rng = random.Random(5)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 7))) for _ in range(3000)]
    return lambda n: " ".join(rng.choices(words, k=n))


@pytest.fixture(scope="session")
def odd_rows(prose):
    """Nulls, empty and blank texts, a long one, repeated rows and equal texts under other ids."""
    long_text, same = prose(30_000), prose(80)
    return [(1, None, "a"), (2, "", "a"), (3, " \n", None), (4, long_text, "b"), (5, same, "a"), (5, same, "a"),
            (6, same, None), (None, same, "b"), (None, None, None), (7, "one", "a")]
