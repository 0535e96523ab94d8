import pytest


@pytest.fixture
def docs(spark):
    """Makes a documents table from texts; ids count from 0. All texts are made up for the tests."""

    def make(texts, source="s", lang="en"):
        rows = [(i, t, lang, source if isinstance(source, str) else source[i]) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")

    return make


@pytest.fixture
def prose():
    """Seeded made-up prose: so many words from a small vocabulary."""
    import numpy as np

    rng = np.random.default_rng(4)
    words = np.array([a + b for a in ("ka", "lo", "mi", "ne", "su", "ta", "ve") for b in ("ra", "n", "sto", "mel", "d")])
    return lambda n: " ".join(rng.choice(words, n))
