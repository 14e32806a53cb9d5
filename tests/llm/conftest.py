"""Small invented documents that hold every odd case the operators must handle."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, count: int, letters: str = "abcdefghij") -> list[str]:
    """Invented words, the same for the same seed."""
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(count)]


def odd_rows() -> list[tuple]:
    passage = prose(1, 70)
    copied = " ".join(prose(2, 120))
    texts = [
        " ".join(prose(3, 90) + passage + prose(4, 40)),
        " ".join(prose(5, 20) + passage + prose(6, 70)),
        copied,
        copied,
        copied + " extra",
        copied.upper().replace(" ", "\n\t"),
        " ".join(prose(7, 30) * 6),
        " ".join(prose(8, 6000)),
        "x" * 5000,
        "",
        " \n\t ",
        None,
        None,
        "one",
        "two words",
        "日本語 ▁ 🎉 é\x00 " * 20,
        "#### %%% " * 40,
        "A line that repeats.\n" * 30,
    ]
    sources = ["a", "b", None, "", "a"]
    rows = [(i * 3, t, "en" if i % 2 else None, sources[i % 5], len(t or "")) for i, t in enumerate(texts, 1)]
    return [*rows, rows[2], rows[2], (None, copied, None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).checkpoint()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
