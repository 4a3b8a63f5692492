"""Small documents for the corpus operators.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_key string, size string"


def sentence(rng: random.Random, n: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Nulls, empty and very long texts, ties, and repeated rows and ids."""
    rng = random.Random(3)
    shared, long_text = sentence(rng, 60), "\n".join(sentence(rng, 40) for _ in range(300))
    texts = [None, "", " \n\t ", "one", "a b c d e", "A b C d e", shared, shared, f"{sentence(rng, 20)}\n{shared}", long_text,
             long_text + " more", "!!! ### 123", "\n\n\n", "é" * 50, sentence(rng, 30), shared.upper()]
    rows = [(i, t, "en" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[6], rows[6], (None, "no id here", None, None, None), (3, "another text of a repeated id", "en", "s1", 1)]
    return [(*r, "clash", "clash") for r in rows]


@pytest.fixture(scope="session")
def odd(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
