"""Made-up documents for the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STEMS = {
    "en": "the and of with water house light over under river green small people morning".split(),
    "de": "der die und nicht wasser haus licht über unter fluß grün klein leute morgen".split(),
    "ru": "и не что вода дом свет над под река зелёный малый люди утро".split(),
}


def sentence(rng: random.Random, lang: str, words: int) -> str:
    return " ".join(rng.choice(STEMS[lang]) + rng.choice(["", "", "s", "en"]) for _ in range(words))


def prose(rng: random.Random, lang: str = "en", lines: int = 5, words: int = 15) -> str:
    return "\n".join(sentence(rng, lang, words) for _ in range(lines))


def frame(spark, rows):
    """Documents from (doc_id, text, lang, source)."""
    return spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], SCHEMA)
