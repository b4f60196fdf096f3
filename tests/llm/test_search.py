"""Top-k search against BM25 scores of all documents."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from documents import frame
from emporium.llm.search import B, K1, Shard, build_index, build_shard, search, term_counts, term_places


def test_matches_scores_of_all_documents(spark):
    rng = random.Random(9)
    words = [f"w{k}" for k in range(400)]
    weights = [1 / (k + 1) for k in range(400)]
    texts = [" ".join(rng.choices(words, weights, k=rng.randint(1, 40))) for _ in range(700)]
    texts[5] = texts[6] = texts[300]  # ties
    docs = frame(spark, [(k, t, "en", "a") for k, t in enumerate(texts)])
    found = search(build_index(docs.repartition(3)), docs.where("doc_id % 50 = 5"), 7)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.doc_id, r.score))
    counts = [Counter(t.split()) for t in texts]
    lengths = [c.total() for c in counts]
    average, n = sum(lengths) / len(texts), Counter(w for c in counts for w in c)
    for q in range(5, 700, 50):
        scores = []
        for k, c in enumerate(counts):
            score = sum(
                m * math.log(1 + (len(texts) - n[w] + 0.5) / (n[w] + 0.5)) * c[w] * (K1 + 1)
                / (c[w] + K1 * (1 - B + B * lengths[k] / average))
                for w, m in counts[q].items() if w in c
            )
            scores.append((-score, k))
        best = sorted(scores)[:7]
        assert [s for _, s in got[q]] == pytest.approx([-s for s, _ in best])
        exact = {k for s, k in scores if -s > -best[-1][0] + 1e-9}
        assert exact <= {k for k, _ in got[q]}


def test_few_documents_are_scored_exactly_and_none_of_the_best_is_missed():
    rng = random.Random(4)
    words = [b"w%d" % k for k in range(2000)]
    weights = [1 / (k + 1) for k in range(2000)]
    texts = [rng.choices(words, weights, k=rng.randint(5, 60)) for _ in range(3000)]
    held = build_shard(list(range(3000)), texts)
    shard, k = Shard(held, 30.0), 5
    queries = [term_places(held, term_counts(text)[0]) for text in texts[:40]]
    terms, starts = np.concatenate(queries), np.cumsum([0, *map(len, queries)])
    factors = np.array([rng.uniform(0.1, 9) for _ in terms])
    query, docs = shard.candidates(shard.estimates(terms, factors, starts), k, np.zeros(len(queries)))
    assert len(shard.table) and len(docs) < 4 * k * len(queries)
    for q, own in enumerate(queries):
        scores = shard.score(np.arange(3000), own, factors[starts[q] : starts[q + 1]])
        assert set(np.flatnonzero(scores >= np.sort(scores)[-k])) <= set(docs[query == q])
