"""SimHash fingerprints and the classes of those that differ in few bits."""

from __future__ import annotations

import random

import pytest
import xxhash

from emporium.llm.simhash import components_of, signed, simhash


def plain_simhash(text: str) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return signed(sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes)))


@pytest.mark.parametrize("text", ["", " \n", "One", "one TWO", "a b c", "É b C d e f", "x y z " * 50, "k l m\x0bn o\rp"])
def test_fingerprint(text):
    assert simhash(text.encode()) == plain_simhash(text)


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_classes_match_comparison_of_all_pairs(spark, distance):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(60)] + [0]
    while len(values) < 400:
        value = rng.choice(values)
        for _ in range(rng.randint(0, 3)):
            value ^= 1 << rng.randrange(64)
        values.append(value)
    rng.shuffle(values)
    root = list(range(len(values)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= distance:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    marked = spark.createDataFrame([(k, signed(v)) for k, v in enumerate(values)], "doc_id long, fingerprint long")
    found = {r.doc_id: r.component_id for r in components_of(marked, distance).collect()}
    assert found == {k: find(k) for k in range(len(values))}
