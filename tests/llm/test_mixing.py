"""Source mixing: targets, apportionment, and the words taken from each source."""

from __future__ import annotations

import contextlib
import io
import random
import re
from collections import defaultdict

import pytest

from documents import frame, sentence
from emporium.llm.mixing import capped_targets, mix_sources, mixed_documents, sainte_lague


def test_targets_share_what_capped_sources_leave():
    # 150 words by weights 3, 1, 2: the first source stops at 20 and leaves 130 to the others.
    assert capped_targets([10, 50, 40], [3, 1, 2], 150, 2) == pytest.approx([20, 50, 80])
    assert capped_targets([10, 0], [1, 1], 100, 2) == [20, 0]
    assert capped_targets([], [], 0, 2) == []


def test_apportionment_by_highest_quotients():
    rng = random.Random(4)
    for _ in range(50):
        claims, seats = [rng.randint(0, 1000) for _ in range(rng.randint(1, 9))] + [5], rng.randint(0, 60)
        held = [0] * len(claims)
        for _ in range(seats):
            held[max(range(len(held)), key=lambda i: (claims[i] / (2 * held[i] + 1), -i))] += 1
        assert sainte_lague(claims, seats) == held


def test_taken_words_come_near_the_targets(spark):
    rng = random.Random(5)
    rows = [
        (k, sentence(rng, "en", rng.randint(0, 60)), "en", rng.choice(["a", "a", "a", "b", "c", None])) for k in range(3000)
    ]
    docs = frame(spark, rows)
    mixed = mix_sources(docs).select("doc_id", "source", "mix.*").collect()
    taken, sizes, target = defaultdict(int), defaultdict(int), {}
    for r in mixed:
        assert r.size == len(rows[r.doc_id][1].split()) and 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        sizes[r.source] += r.size
        target[r.source] = r.target
    names = ["a", "b", "c", None]
    expected = capped_targets([sizes[n] for n in names], [3, 1, 2, 3], 1.5 * sum(sizes.values()), 2)
    assert [target[n] for n in names] == pytest.approx(expected)
    assert all(abs(taken[n] - target[n]) <= 0.02 * target[n] + 32 for n in names)
    again = mix_sources(docs.repartition(7)).select("doc_id", "source", "mix.*").collect()
    assert sorted(again, key=lambda r: r.doc_id) == sorted(mixed, key=lambda r: r.doc_id)
    copies = mixed_documents(docs).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in copies} == {
        r.doc_id: int(r.taken / r.size + 0.5) for r in mixed if r.size and int(r.taken / r.size + 0.5)
    }


def test_texts_are_not_shuffled(spark):
    docs = frame(spark, [(k, "one two three", "en", "a" if k % 3 else None) for k in range(50)])
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        mixed_documents(docs).explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    assert shuffled and not any(re.search(r"\b(row|text)#", columns) for columns in shuffled)


def test_equal_rows_share_what_their_source_takes(spark):
    docs = frame(spark, [(7, "one two three four", "en", "a")] * 400 + [(8, "five six", "en", "b")] * 400)
    taken = mix_sources(docs).groupBy("source").agg({"mix.taken": "sum", "mix.target": "max"}).collect()
    assert len(taken) == 2 and all(abs(words - target) <= 16 for _, words, target in taken)
