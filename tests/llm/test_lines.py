"""Line deduplication against a comparison of every line with every earlier one."""

from __future__ import annotations

import random

from documents import frame, sentence

from emporium.llm import lines
from emporium.llm.lines import drop_repeated_lines


def expected(rows, threshold=0.8):
    seen, result = [], {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        kept = []
        for line in text.split("\n"):
            words = frozenset(line.split())
            if words:
                again = any(len(words & other) >= threshold * len(words | other) - 1e-9 for other in seen)
                seen.append(words)
                if again:
                    continue
            kept.append(line)
        result[doc] = "\n".join(kept)
    return result


def test_matches_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    # Made-up words, so that most lines differ and some share most of their words.
    words = ["".join(rng.choices("abcdefgh", k=3)) for _ in range(300)]
    pool, rows = [], []
    for doc in range(150):
        lines = []
        for _ in range(rng.randint(1, 6)):
            line = rng.choice(pool)[:] if pool and rng.random() < 0.5 else rng.choices(words, k=rng.randint(1, 25))
            for _ in range(rng.randint(0, 3)):
                line[rng.randrange(len(line))] = rng.choice(words)
            if rng.random() < 0.2:
                rng.shuffle(line)
            pool.append(line)
            lines.append(rng.choice([" ", "  ", "\t"]).join(line))
        rows.append((doc, "\n".join(lines)))
    docs = frame(spark, [(doc, text, "en", "a") for doc, text in rows]).repartition(5)
    found = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert found == expected(rows)


def test_a_large_group_of_similar_lines_keeps_the_first(spark):
    rng = random.Random(2)
    line = sentence(rng, "en", 10) + " " + " ".join(f"w{k}" for k in range(20))
    rows = [(doc, f"{line} n{doc}\nown line of document number {doc} m{doc} k{doc} j{doc}", "en", "a") for doc in range(500)]
    found = {r.doc_id: r.text for r in drop_repeated_lines(frame(spark, rows)).collect()}
    assert found[0].startswith(line) and not any(found[doc].startswith(line) for doc in range(1, 500))


def test_short_lines_and_text_without_spaces_repeat_too(spark):
    texts = ["天地玄黄宇宙洪荒\n\nRead more", "Read more\n\n天地玄黄宇宙洪荒\n日月盈昃", "no no no no no no\nmore Read\nRead", "no no no no no no\n日月盈昃"]
    docs = frame(spark, [(doc, text, "en", "a") for doc, text in enumerate(texts)])
    found = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert found == {0: texts[0], 1: "\n日月盈昃", 2: "no no no no no no\nRead", 3: ""}


def test_lines_that_drift_apart_are_settled_before_all_are_paired(spark, monkeypatch):
    """Each line resembles the one before, but soon no longer the first of them."""
    words, rows = [f"w{k}" for k in range(40)], []
    for doc in range(400):
        words[doc * 7 % 40] = f"n{doc}"
        rows.append((doc, " ".join(words), "en", "a"))
    paired, similar = [], lines.similar

    def counted(pairs, sets, threshold):
        paired.append(pairs.count())
        return similar(pairs, sets, threshold)

    monkeypatch.setattr(lines, "similar", counted)
    found = {r.doc_id: r.text for r in drop_repeated_lines(frame(spark, rows)).collect()}
    assert found == expected([row[:2] for row in rows])
    assert paired[-1] < len(rows)


def test_a_posting_holds_its_word_and_the_one_before_in_one_number(spark):
    sets = spark.createDataFrame([(1, [5, -7, 9], 12)], "entry long, prefix array<int>, n int")
    posts = lines.post(sets).drop("place")
    assert set(posts.columns) == {"entry", "word", "shape"}
    found = [(r.word >> 32, r.word & 0xFFFFFFFF, r.shape) for r in posts.collect()]
    assert found == [(5, 0, 12), (-7, 5, 1 << 32 | 12), (9, (1 << 32) - 7, 2 << 32 | 12)]
