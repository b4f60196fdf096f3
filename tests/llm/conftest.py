"""Odd rows and the tokenizer for the tests of the corpus operators."""

from __future__ import annotations

import os
import random

import pytest

from documents import frame, prose

# Names that the operators use inside, as further columns of their input.
CLASHING = ("row", "id", "of", "size", "order", "entry", "gone", "stats", "fingerprint", "doc", "text_", "base")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty and very long texts, repeated rows, null ids, and columns with clashing names."""
    rng = random.Random(3)
    same = prose(rng)
    rows = [
        (1, None, None, None), (2, "", "en", "a"), (3, " \n\t ", "en", None), (4, same, "en", "a"), (4, same, "en", "a"),
        (5, same, None, "b"), (None, prose(rng), "de", "b"), (7, "x" * 200_000, "en", "b"), (8, "é" * 3 + "\x00  z", "de", ""),
        (9, prose(rng, "en", 2000), "en", "a"), (10, "12 34 !!", "en", "c"), (11, prose(rng, "ru"), "ru", "c"),
    ]
    docs = frame(spark, rows)
    return docs.selectExpr("*", *[f"{k} AS `{name}`" for k, name in enumerate(CLASHING)])


@pytest.fixture(scope="session")
def tokenizer() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
