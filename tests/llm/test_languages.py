"""Language spans: the best labelling against all labellings, and held-out texts."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from documents import frame, prose, sentence
from emporium.llm.languages import BLOCK, best_labels, language, learn


def value(scores: np.ndarray, labels, penalty: float) -> float:
    return scores[np.arange(len(labels)), labels].sum() - penalty * np.count_nonzero(np.diff(labels))


def test_short_labellings_are_the_best_of_all():
    rng = np.random.default_rng(1)
    lengths = [0, 1, 5, 6, 3]
    scores = -10 * rng.random((sum(lengths), 3))
    labels, at = best_labels(scores, lengths, 4.0), 0
    for n in lengths:
        own, part = labels[at : at + n], scores[at : at + n]
        at += n
        best = max(value(part, np.array(x, int), 4.0) for x in itertools.product(range(3), repeat=n))
        assert value(part, own, 4.0) == pytest.approx(best)


def test_long_texts_are_joined_over_block_borders():
    rng = np.random.default_rng(2)
    scores = -6 * rng.random((3 * BLOCK + 17, 4))
    best = scores[0].copy()
    for row in scores[1:]:
        best = np.maximum(best, best.max() - 5.0) + row
    assert value(scores, best_labels(scores, [len(scores)], 5.0), 5.0) == pytest.approx(best.max())


def test_learned_languages_and_mixed_texts(spark):
    rng = random.Random(3)
    langs = ["en", "de", "ru"]
    model = learn(frame(spark, [(k, prose(rng, langs[k % 3]), langs[k % 3], "a") for k in range(90)]))
    texts = [(k, prose(rng, langs[k % 3]), None, None) for k in range(30)]
    texts.append((30, sentence(rng, "en", 40) + "\n" + sentence(rng, "de", 20), None, None))
    found = {r.doc_id: r.found for r in frame(spark, texts).withColumn("found", language(F.col("text"), model, spark)).collect()}
    assert all(found[k].lang == langs[k % 3] and found[k].score > 0.9 for k in range(30))
    assert [s.lang for s in found[30].spans] == ["en", "de"]
    assert abs(found[30].spans[0].words - 40) <= 3 and sum(s.words for s in found[30].spans) == 60


def test_numbers_are_no_letters():
    from emporium.llm.languages import vocabulary

    words, _ = vocabulary([["²½①Ⅷ7_".encode(), "x²É".encode()]])
    assert words == ["", "xé"]
