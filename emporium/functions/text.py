"""Comparing text across spellings: letter case and accents don't matter.

Spark has no Unicode decomposition, so these two functions run in Python over Arrow batches.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T


class _Kept(dict):
    """What ``str.translate`` makes of each character, found out when it first occurs."""

    def __init__(self, letters_only: bool):
        self.letters_only = letters_only

    def __missing__(self, code: int) -> str | None:
        kind = unicodedata.category(chr(code))[0]
        kept = None if kind == "M" else chr(code) if kind == "L" or not self.letters_only else " "
        self[code] = kept
        return kept


_WITHOUT_MARKS = _Kept(letters_only=False)
_LETTERS = _Kept(letters_only=True)


def decomposed(text: str) -> str:
    return unicodedata.normalize("NFD", text.lower())


def fold(text: str) -> str:
    """Lower case, without accents (combining marks) and without white space around it."""
    return decomposed(text).translate(_WITHOUT_MARKS).strip()


def distinct_words(*texts: str | None) -> list[str]:
    """The runs of letters in any of the texts, in lower case and without accents, each once."""
    words: set[str] = set()
    for text in texts:
        words.update(decomposed(text or "").translate(_LETTERS).split())
    return sorted(words)


@F.arrow_udf(T.StringType())
def folded(texts: pa.Array) -> pa.Array:
    """Column of ``fold``; a null stays null. Each spelling in a batch is folded once."""
    coded = texts.dictionary_encode()
    return pa.array([fold(t) for t in coded.dictionary.to_pylist()], pa.string()).take(coded.indices)


@F.arrow_udf(T.ArrayType(T.StringType()))
def words_used(first: pa.Array, second: pa.Array) -> pa.Array:
    """Column of ``distinct_words`` of two text columns; no word spans both."""
    rows = zip(first.to_pylist(), second.to_pylist(), strict=True)
    return pa.array([distinct_words(a, b) for a, b in rows], pa.list_(pa.string()))
