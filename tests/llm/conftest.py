"""Made-up documents with everything that may go wrong in a corpus."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, kept string, score int, size long, n_words string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    rng = random.Random(5)
    shared, long = sentence(rng, 40), sentence(rng, 30_000)
    texts = [None, "", " \n\t", "one", "one", long, long + " end", "a" * 5_000, "ha " * 400, "日本 語 x y 🙂 " * 9]
    texts += [shared, f"{sentence(rng, 9)}\n{shared} {sentence(rng, 30)}", f"{shared[20:-20]}  {sentence(rng, 12)}"]
    texts += [sentence(rng, rng.randint(1, 300)) for _ in range(25)]
    texts += [texts[-1], texts[-1] + " more", texts[-2].replace(" ", "  ")]
    # Extra columns carry names that the operators use for their own results.
    return [(10 * i, t, None if i % 3 else "en", "x", 7, None, "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def odd_docs(spark, rows):
    """Repeated rows, repeated ids with other texts, and rows without an id."""
    extra = [rows[12], rows[12], (rows[12][0], "other text", *rows[12][2:]), (None, "no id", *rows[3][2:]), (None, None, *rows[3][2:])]
    return spark.createDataFrame(rows + extra, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
