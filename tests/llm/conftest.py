from __future__ import annotations

import random

import pytest

ODD_TEXTS = [None, "", " \n", "?!", "one", "a b c d e f g", "x" * 50_000, "word " * 20_000]


def prose(seed: int, words: int = 120) -> str:
    """Made-up words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(3, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def documents(spark):
    """Make documents from texts, with columns whose names clash with those that the operations add."""
    def make(texts):
        rows = [(i, t, "en", 1.5, "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, benchmark_matches string")
    return make
