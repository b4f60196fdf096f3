"""Every operator takes odd rows, an empty table and columns named like its own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from emporium.llm import convnet, languages, lines, mixing, packing, perplexity, privacy, search, simhash, token_counts

ROWS, IDS = 12, 10


def scored(docs, tokenizer):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    score = convnet.probability(convnet.train(docs, labels, sample_docs=20), docs.sparkSession)
    return docs.withColumn("score", score(F.col("text")))


KEEP_ALL_ROWS = {
    "perplexity": lambda docs, _: perplexity.score_documents(docs),
    "languages": lambda docs, _: docs.withColumn(
        "found", languages.language(F.col("text"), languages.learn(docs), docs.sparkSession)
    ),
    "lines": lambda docs, _: lines.drop_repeated_lines(docs),
    "mixing": lambda docs, _: mixing.mix_sources(docs),
    "token_counts": lambda docs, tokenizer: token_counts.count_tokens(docs, tokenizer),
    "privacy": lambda docs, _: privacy.find_private(docs),
    "convnet": scored,
}


@pytest.mark.parametrize("name", KEEP_ALL_ROWS)
def test_all_rows_and_columns_stay(odd_docs, tokenizer, name):
    done = KEEP_ALL_ROWS[name](odd_docs, tokenizer)
    assert done.columns[: len(odd_docs.columns)] == odd_docs.columns
    others = [c for c in odd_docs.columns if c != "text"]
    assert done.select(others).exceptAll(odd_docs.select(others)).count() == 0
    assert done.count() == ROWS


@pytest.mark.parametrize("name", KEEP_ALL_ROWS)
def test_empty_table(odd_docs, tokenizer, name):
    assert KEEP_ALL_ROWS[name](odd_docs.limit(0), tokenizer).collect() == []


def test_classes_of_odd_rows(odd_docs):
    found = simhash.near_duplicate_classes(odd_docs).collect()
    assert len(found) == ROWS
    classes = {r.doc_id: r.component_id for r in found}
    assert classes[1] == classes[2] == classes[3] == 1 and classes[4] == classes[5] == 4
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len(set(classes.values()))
    assert simhash.near_duplicate_classes(odd_docs.limit(0)).collect() == []
    assert simhash.drop_near_duplicates(odd_docs.limit(0)).collect() == []


def test_packing_odd_rows(odd_docs, tokenizer):
    packed = packing.packed_pieces(odd_docs, tokenizer, 64).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in odd_docs.collect()}
    assert packing.packed_pieces(odd_docs.limit(0), tokenizer, 64).collect() == []


def test_searching_odd_rows(odd_docs):
    index = search.build_index(odd_docs)
    found = search.search(index, odd_docs, 3).collect()
    assert {r.query_id for r in found} == {4, 5, 7, 8, 9, 10, 11}
    assert search.search(index, odd_docs.limit(0)).collect() == []
    assert search.search(search.build_index(odd_docs.limit(0)), odd_docs).collect() == []
