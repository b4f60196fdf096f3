"""Personal data against plain patterns, and the terms that give it away."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from documents import frame, sentence
from emporium.llm.privacy import entities, find_private, passes_luhn, sanitised

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_entities(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if kind == "ip" and any(int(p) > 255 for p in m.group().split(".")):
                continue
            if kind == "card" and not (12 <= len(digits) <= 19 and passes_luhn(digits)):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            found.append((kind, *m.span()))
    return sorted(found, key=lambda x: (x[1], list(PATTERNS).index(x[0])))


def test_patterns():
    rng = random.Random(5)
    # Made-up pieces of addresses and numbers.
    parts = ["a", "b.c", "@", "x-y", ".", ".com", "1", "25", "255", "256", "+", "4111111111111111", "(0)", "-", " ", "é", "٣", "%", "_", "4 1 1"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert entities(text) == plain_entities(text), repr(text)


def test_luhn():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_a_name_that_tells_a_number_goes_too(spark):
    rng = random.Random(6)
    phone = "+1 202 555 0143"  # a made-up number
    rows = [(k, f"{sentence(rng, 'en', 12)} Wendeline {phone} {sentence(rng, 'en', 12)}", "en", "a") for k in range(6)]
    rows += [(10 + k, sentence(rng, "en", 30), "en", "a") for k in range(200)]
    # The name also goes where the number is missing.
    rows += [(300, "Call (Wendeline), or don't", "en", "a")]
    # A copied text proves nothing, however often it occurs.
    rows += [(500 + k, f"{sentence(random.Random(7), 'en', 12)} Copyname a.b@c.org end", "en", "a") for k in range(20)]
    found = find_private(frame(spark, rows), uncertainty=0.6).withColumn("clean", sanitised(F.col("text"), F.col("private"))).collect()
    for r in found:
        told = [r.text[s.start : s.end] for s in r.private if s.kind == "term"]
        assert told == (["Wendeline"] if r.doc_id < 6 or r.doc_id == 300 else [])
        assert phone not in r.clean and "Wendeline" not in r.clean and "a.b@c.org" not in r.clean
        if r.doc_id < 6:
            assert "[term] [phone]" in r.clean


def plain_terms(texts: list[str], uncertainty: float) -> set[str]:
    """Disclosing terms by comparing every term with every entity."""
    held = {t: {t[a:b].lower() for _, a, b in plain_entities(t)} for t in texts}
    words = {t: {w.strip(".,").lower() for w in t.split() if not plain_entities(w)} for t in texts}
    with_entity = {t for t in held if held[t]}
    told = set()
    for term in set().union(*words.values()):
        n = sum(term in words[t] for t in with_entity) + sum(term in words[t] for t in texts if not held[t])
        for entity in set().union(*held.values()):
            k = sum(term in words[t] and entity in held[t] for t in with_entity)
            holders = sum(entity in held[t] for t in with_entity)
            if k and -math.log2(k / (n + 1)) <= uncertainty <= math.log2(k / (n + 1) * len(texts) / holders):
                told.add(term)
    return told


@pytest.mark.parametrize("uncertainty", [0.6, 1.0])
def test_terms_equal_a_plain_calculation(spark, uncertainty):
    rng = random.Random(8)
    # Made-up names and addresses; each person's address mostly comes with the same few names.
    people = [(f"p{k}@mail.example.com", [f"name{chr(97 + k)}{c}" for c in "xyz"]) for k in range(12)]
    texts = []
    for _ in range(160):
        words = sentence(rng, "en", 6).split()
        for address, names in rng.sample(people, rng.choice([0, 1, 1, 2])):
            words += [w for w in [address, *names] if rng.random() < 0.85]
        rng.shuffle(words)
        texts += [" ".join(words)] * rng.choice([1, 1, 1, 3])
    found = find_private(frame(spark, [(k, t, "en", "a") for k, t in enumerate(texts)]), uncertainty=uncertainty).collect()
    told = plain_terms(texts, uncertainty)
    assert len(told) > 5
    for r in found:
        marked = [r.text[s.start : s.end].strip(".,").lower() for s in r.private if s.kind == "term"]
        assert marked == [w for w in (x.strip(".,").lower() for x in r.text.split()) if w in told]


def test_a_word_of_one_text_leads_to_its_entity(spark):
    rng = random.Random(9)
    rows = [(k, sentence(rng, "en", 30), "en", "a") for k in range(100)]
    # A made-up name and address. The other words also occur in texts without an address.
    rows += [(200, f"{rows[0][1]} Wendeline a.b@c.org", "en", "a"), (201, "Quentin alone", "en", "a")]
    found = {r.doc_id: [r.text[s.start : s.end] for s in r.private] for r in find_private(frame(spark, rows)).collect()}
    assert found.pop(200) == ["Wendeline", "a.b@c.org"]
    assert not any(found.values())


def test_empty_tables_and_null_texts(spark):
    assert find_private(frame(spark, [])).collect() == []
    rows = [(1, None, None, None), (2, "", None, None), (None, "a.b@c.org", None, None), (None, "a.b@c.org", None, None)]
    found = find_private(frame(spark, rows)).collect()
    assert sorted(len(r.private) for r in found) == [0, 0, 1, 1]
