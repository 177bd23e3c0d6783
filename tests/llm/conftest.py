import os

import pytest

# Texts made up for the tests: nulls, empty and very long ones, repeated rows and identifiers.
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()
PASSAGE = " ".join(WORDS[:14])
ODD_ROWS = [
    (1, None), (2, ""), (3, "   \n"), (4, "One short text."), (4, "One short text."), (5, "one SHORT text."), (6, PASSAGE),
    (7, f"Before, {PASSAGE.upper()}! After"), (None, "no identifier"), (None, None), (8, "word " * 30_000), (9, "x" * 200_000),
    (10, "été À l'œuvre 日本語 😀 İstanbul"), (11, "One short text."), (4, "Another text under the same identifier"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd rows, with columns whose names an operator may use itself."""
    rows = [(i, t, "a", 1, False) for i, t in ODD_ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, words string, fingerprint int, kept boolean").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
