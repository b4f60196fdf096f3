"""Near-duplicates by word shingles against all pairs of documents."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from documents import frame, prose
from emporium.llm import minhash
from emporium.llm.minhash import near_duplicate_classes


def shingles(text, n):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ")
    words = [w for w in words if w]
    return {" ".join(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def expected(docs, n, percent=80):
    """Smallest reachable id of each (id, text), by comparing all pairs."""
    sets = [(i, shingles(t, n)) for i, t in docs]
    root = {i: i for i, _ in docs}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: (len(s), find(i)) for i, s in sets}


def edited(rng, text, changes):
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = rng.choice(["new", "other", "words", "here"]) + str(rng.randrange(99))
    return " ".join(words)


@pytest.mark.parametrize("n", [2, 5])
def test_equals_all_pairs(spark, n):
    rng = random.Random(n)
    texts = [prose(rng, lines=rng.randint(1, 9)) for _ in range(60)]
    texts += [edited(rng, rng.choice(texts[:60]), rng.randint(0, 14)) for _ in range(200)]
    group = prose(rng, lines=10)  # many different copies, some too far from each other
    texts += [edited(rng, group, rng.randint(1, 12)) for _ in range(150)]
    shared = prose(rng, lines=3)  # a passage in otherwise different documents
    texts += [f"{prose(rng, lines=3)}\n{shared}" for _ in range(60)]
    texts += ["", None, "one", "ONE", "one two", "one  two\t", "one two three", " \n"]
    rng.shuffle(texts)
    docs = [(100 + k, t) for k, t in enumerate(texts)]
    found = near_duplicate_classes(frame(spark, [(*d, "en", "a") for d in docs]).repartition(4), shingle_words=n).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(docs, n)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found) and len(found) == len(docs)


def test_distance_of_signatures(spark):
    rng = np.random.default_rng(1)
    a, b = (minhash.signature(rng.integers(1 << 62, size=50, dtype=np.uint64)) for _ in "ab")
    b[:6] = a[:6]
    b[0] ^= 1 << 15
    df = spark.createDataFrame([(a.tolist(), b.tolist())], "a array<long>, b array<long>")
    values = [[(int(c) >> s) & (1 << minhash.VALUE_BITS) - 1 for c in x for s in minhash.SHIFTS] for x in (a, b)]
    differ = sum(x != y for x, y in zip(*values, strict=True))
    assert df.select(minhash.differing(F.col("a"), F.col("b"))).first()[0] == differ and 20 <= differ <= 25


def test_odd_rows(spark, odd_docs):
    found = near_duplicate_classes(odd_docs, shingle_words=2).collect()
    assert len(found) == odd_docs.count()
    classes = {r.doc_id: r.component_id for r in found}
    assert classes[1] == 1 and classes[2] == 2 and classes[3] == 3 and classes[4] == classes[5] == 4 and classes[None] is None
    assert near_duplicate_classes(odd_docs.limit(0)).collect() == []


def test_ids_shared_by_different_texts(spark):
    rng = random.Random(8)
    a, b = prose(rng), prose(rng, "de")
    docs = frame(spark, [(1, a, "en", "a"), (1, b, "de", "a"), (2, edited(rng, b, 1), "de", "a"), (3, a, "en", "a")])
    assert {(r.doc_id, r.component_id) for r in near_duplicate_classes(docs, shingle_words=2).collect()} == {(1, 1), (2, 1), (3, 1)}
