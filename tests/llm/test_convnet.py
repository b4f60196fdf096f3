"""The byte network: chunks cover every byte, and held-out documents are told apart."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from documents import frame, prose
from emporium.llm.convnet import CHUNK, HOP, chunks, probability, train


def test_chunks_cover_the_whole_text():
    for n in (0, 1, CHUNK, CHUNK + 1, 5 * CHUNK + 3):
        text = bytes(1 + k % 250 for k in range(n))
        parts = chunks(text)
        assert all(len(p) == CHUNK for p in parts)
        assert b"".join(p[:HOP] for p in parts[:-1]) + parts[-1].rstrip(b"\0") == text


def test_held_out_accuracy(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for k in range(400):
        text = prose(rng, "en", rng.randint(2, 12))
        if k % 2:  # made-up advertising in one of the lines
            text = text.replace("\n", "\nBUY NOW!!! >>> $$$ ", 1)
        rows.append((k, text, "en", "a"))
        labels.append((k, 1 - k % 2))
    docs = frame(spark, rows)
    net = train(docs, spark.createDataFrame(labels[:250], "doc_id long, quality int"))
    scored = docs.where("doc_id >= 250").select("doc_id", probability(net, spark)(F.col("text")).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert sum((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in scored) >= 0.9 * len(scored)
