"""Ranked search against the scores of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from documents import frame
from emporium.llm import ranking
from emporium.llm.ranking import benchmark_matches, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(lowered)


def expected(docs, queries, k):
    """(query, rank, document, score) from every document's score."""
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, words = len(counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    rows = []
    for q, text in queries:
        scores = []
        for i, c in counts:
            m = 100 - 90 + 90 * c.total() * n // words
            parts = [
                math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                for t in set(terms(text)) if t in c
            ]
            if sum(parts) and i is not None:
                scores.append((-sum(parts), i))
        rows += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=repr)


def test_equals_scores_of_all_documents(spark, monkeypatch):
    rng = random.Random(9)
    words = [f"W{k}" for k in range(300)]
    weights = [1 / (k + 1) for k in range(300)]
    docs = [(k, ", ".join(rng.choices(words, weights, k=rng.randint(0, 40)))) for k in range(900)]
    docs[5] = (5, docs[700][1])  # a tie
    docs += [(1000, "W1 W2 " * 3000), (1001, None), (1002, "--"), (1003, "Été été w7_w8")]
    queries = [(k, docs[k * 17][1] + " unheard") for k in range(40)] + [(90, None), (91, "??"), (92, "Été W7"), (93, "w0")]
    monkeypatch.setattr(ranking, "QUERY_BYTES", 3000)
    found = rank_documents(
        frame(spark, [(*d, "en", "a") for d in docs]).repartition(5), spark.createDataFrame(queries, "query_id long, text string"), 7
    )
    assert sorted(map(tuple, found.collect()), key=repr) == expected(docs, queries, 7)


def test_common_terms_take_in_no_more_documents():
    corpus = ranking.Statistics(1000, 10_000, None)
    places = [*range(5), *range(1000)]
    held = {
        "lengths": ranking.np.full(1000, 10), "terms": ranking.np.array([0, 1]), "holders": ranking.np.array([5, 1000]),
        "places": ranking.np.array(places), "counts": ranking.np.ones(1005, int),
    }
    hits, scores = ranking.Shard(held, ranking.np.array([5000, 1]), corpus).best(ranking.np.array([0, 1]), 3, 0)
    assert hits.tolist() == [0, 1, 2, 3, 4] and len(set(scores.tolist())) == 1
    hits, _ = ranking.Shard(held, ranking.np.array([5000, 1]), corpus).best(ranking.np.array([1]), 3, 10**12)
    assert len(hits) == 0


def test_odd_rows(spark, odd_docs):
    pairs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    found = rank_documents(odd_docs, odd_docs.where("doc_id IS NOT NULL"), 4, query_id="doc_id")
    queries = {i: t for i, t in pairs if i is not None}
    assert sorted(map(tuple, found.collect()), key=repr) == expected(pairs, queries.items(), 4)
    assert rank_documents(odd_docs.limit(0), odd_docs, query_id="doc_id").collect() == []
    assert rank_documents(odd_docs, odd_docs.limit(0), query_id="doc_id").collect() == []


def test_benchmark_matches(spark, small_dir):
    found = benchmark_matches(spark, small_dir)
    assert found.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()]
    assert sorted(map(tuple, found.collect()), key=repr) == expected(docs, items, 10)
