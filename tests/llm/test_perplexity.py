"""Quality rules: text statistics, the language model's probabilities, and its verdicts."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest

from documents import STEMS, frame, prose
from emporium.llm import perplexity
from emporium.llm.perplexity import BITS, ORDER, Models, log_probability, ngrams, score_documents, text_stats, train


def plain_stats(text: str) -> tuple[int, ...]:
    words = text.encode().split()
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    n = Counter(windows)
    covered = {k + j for k, w in enumerate(windows) if n[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(len(w.decode()) for w in words), symbols, len(lines) - len(set(lines)), len(covered)


def test_statistics():
    rng = random.Random(1)
    for _ in range(500):
        text = "".join(rng.choices(["a", "b", "é", "#", " ", " ", "\n", "\t", " "], k=rng.randint(0, 60)))
        assert text_stats(text.encode()) == plain_stats(text), repr(text)


def test_probabilities_sum_to_one():
    rng = random.Random(2)
    codes = ngrams([prose(rng).encode() for _ in range(20)])[0]
    counts = [np.unique(codes, return_counts=True)]
    for order in range(ORDER - 1, 0, -1):
        counts.insert(0, np.unique(counts[0][0] & np.uint32((1 << BITS * order) - 1), return_counts=True))
    levels = train(counts)
    for context in codes[:50]:
        every = (context << np.uint32(BITS)) & np.uint32((1 << BITS * ORDER) - 1) | np.arange(1 << BITS, dtype=np.uint32)
        assert np.exp(log_probability(levels, every)).sum() == pytest.approx(1, abs=1e-3)


def test_looking_up_many_ngrams_takes_little_memory():
    codes = np.random.default_rng(5).integers(0, 1 << BITS * ORDER, 1 << 21, np.uint32)
    levels = train([np.unique(codes[:1000] & np.uint32((1 << BITS * k) - 1), return_counts=True) for k in range(1, ORDER + 1)])
    models = Models({"en": np.zeros(1 << BITS, np.uint16)}, [SimpleNamespace(value={"en": levels})])
    tracemalloc.start()
    try:
        found = models.log_probabilities({"en": codes})["en"]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 16 * len(codes)
    assert (found == log_probability(levels, codes)).all()


def test_junk_goes_and_prose_stays(spark):
    rng = random.Random(3)
    rows = [(k, prose(rng, lang, 12), lang, "a") for k in range(300) for lang in ["en" if k % 2 else "de"]]
    # Made-up junk: letters in random order, one syllable over and over, and too few words.
    rows += [(1000 + k, " ".join("".join(rng.choices("qxzjkvwpy", k=7)) for _ in range(150)), "en", "a") for k in range(5)]
    rows += [(2000, "the " * 300, "en", "a"), (2001, " ".join(STEMS["en"]), "en", "a")]
    kept = {r.doc_id: r.quality.kept for r in score_documents(frame(spark, rows)).collect()}
    assert all(kept[k] for k in range(300)) and not any(ok for k, ok in kept.items() if k >= 1000)


def test_rare_ngrams_count_however_large_the_model(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(k, prose(rng, lang or "ru", 12), lang, "a") for k, lang in enumerate(["en"] * 60 + ["de"] * 5 + [None] * 5)]
    docs = frame(spark, rows)

    def scores() -> dict[int, float]:
        return {r.doc_id: r.quality.log_perplexity for r in score_documents(docs).collect()}

    whole = scores()
    monkeypatch.setattr(perplexity, "MOST_NGRAMS", 500)
    assert scores() == whole


def test_columns_of_the_quality_report(spark, small_dir):
    from emporium.llm.perplexity import document_quality

    base = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    assert document_quality(spark, small_dir).columns == [*base, "log_perplexity"]
