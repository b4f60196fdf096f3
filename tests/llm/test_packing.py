"""Packing: plans, gapless sequences and an exact round trip of all token ids."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from documents import frame, prose
from emporium.llm.packing import cut, pack, plan, sequences, token_pieces


def test_only_long_documents_are_cut():
    assert cut(5, 10) == [(0, 5)] and cut(10, 10) == [(0, 10)]
    assert cut(23, 10) == [(0, 3), (3, 10), (13, 10)] and cut(20, 10) == [(0, 10), (10, 10)]


def test_plans_cover_all_pieces():
    rng = random.Random(6)
    for _ in range(40):
        capacity = rng.randint(5, 60)
        counts = {length: rng.randint(1, 9) for length in rng.sample(range(1, capacity + 1), rng.randint(1, 5))}
        made, placed = plan(counts, capacity), defaultdict(int)
        for pattern, n in made:
            assert sum(pattern) <= capacity and n > 0
            for length in pattern:
                placed[length] += n
        assert placed == counts
        assert sum(n for _, n in made) >= -(-sum(k * n for k, n in counts.items()) // capacity)


def test_exact_complements_leave_no_gap():
    # 6 + 4, 5 + 3 + 2 and 7 + 1 + 1 + 1 fill sequences of 10 exactly.
    assert sum(n for _, n in plan({6: 2, 4: 2, 5: 3, 3: 3, 2: 3}, 10)) == 5


def test_exact_complements_come_first_among_equally_short_plans():
    assert ((5, 3, 2), 1) in [(tuple(sorted(p, reverse=True)), n) for p, n in plan({5: 1, 4: 1, 3: 1, 2: 1}, 10)]


def test_round_trip(spark, tokenizer):
    rng = random.Random(7)
    rows = [(k, prose(rng, rng.choice(["en", "de", "ru"]), rng.randint(0, 8)), "en", "a") for k in range(300)]
    pieces = token_pieces(frame(spark, rows).select("doc_id", "text"), tokenizer, 128, 2)
    packed = pack(pieces, 128)
    found, used = defaultdict(dict), defaultdict(list)
    for r in packed.collect():
        found[r.doc_id][r.piece] = np.frombuffer(r.ids, "<u4").tolist()
        used[r.sequence_id].append((r.offset, r.length))
    encode = Tokenizer.from_file(tokenizer).encode
    for doc, text, *_ in rows:
        ids = [x for k in sorted(found[doc]) for x in found[doc][k]]
        assert ids == encode(text, add_special_tokens=False).ids + [2]
    for spans in used.values():
        spans.sort()
        ends = np.cumsum([n for _, n in spans])
        assert [at for at, _ in spans] == [0, *ends[:-1]] and ends[-1] <= 128
    assert {r.sequence_id: len(r.ids) // 4 for r in sequences(packed).collect()} == {
        k: sum(n for _, n in spans) for k, spans in used.items()
    }
