"""The corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline
from documents import frame, prose


def test_stages_work_on_what_the_one_before_kept(spark, tokenizer):
    rng = random.Random(8)
    rows = [(k, prose(rng, "en", 10), "en", rng.choice("abc")) for k in range(150)]
    copied = rows[3][1]
    rows += [(200, copied, "en", "a"), (201, None, "en", "a"), (202, "too short", "en", "b"), (203, "", None, None)]
    folder = tempfile.mkdtemp(prefix="emporium-corpus-")
    docs = frame(spark, rows)
    docs.write.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
        docs.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        ids = {r.doc_id for r in docs.collect()}
        # The mix takes less than all of some sources.
        assert not ids & {201, 202, 203} and len(ids) >= (100 if name == "source_mixing" else 150), name
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == ids and all(r.offset + r.length <= 1024 for r in packed)
    # The copy lost its lines to the original, so nothing of it is left to mix.
    assert 200 not in ids and 3 in ids
