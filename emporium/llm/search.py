"""Exact BM25 top-k search in shards, for many queries at once.

Documents are indexed in shards that a task builds and searches on its own. Queries meet a shard in
groups. What the shard's common terms add to the scores of a group is one matrix product in
single precision; rarer terms follow from their postings. These sums have a known error, and the
highest of each set of documents tell how good a hit must be, so only documents that can
still be among the best are scored exactly. That bar rises from shard to shard. Scores use
statistics of the whole corpus, so the best hits of all shards merge into the exact answer.
Queries come in blocks of bounded size, and each block meets every shard once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.texts import checkpointed, documents

K1, B = 1.2, 0.75
#: Words in a shard (a longer document is one by itself) and documents in it.
SHARD_WORDS, SHARD_DOCS = 3_000_000, 16_000
#: A term is common in a shard if one in so many documents has it; at most so many terms are.
COMMON_IN, MOST_COMMON = 24, 1024
#: Queries that meet a shard together.
GROUP_QUERIES = 128
#: Search tasks per core: few, as each returns its own best hits of every query.
TASKS_PER_CORE = 8
#: Distinct terms, summed over queries, that are searched for together.
QUERY_TERMS = 4_000_000
COUNTED_TOGETHER = 1 << 15
NO_ID = np.iinfo(np.int64).min

SHARD_SCHEMA = "docs array<long>, lengths binary, terms binary, starts binary, posting_docs binary, posting_counts binary"


def term_counts(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of distinct lower-case words in ascending order, and the hash's place of every word."""
    index = dict(zip(dict.fromkeys(words), range(len(words)), strict=False))
    hashes = np.array([xxhash.xxh3_64_intdigest(w.lower()) for w in index], np.uint64)
    terms, place = np.unique(hashes, return_inverse=True)
    return terms, place[np.array([index[w] for w in words], np.int64)] if words else np.zeros(0, np.int64)


def build_shard(ids: list[int | None], texts: list[list[bytes]]) -> dict:
    """Postings of a shard's documents, by term and then by document."""
    lengths = np.array([len(t) for t in texts], np.int64)
    terms, place = term_counts([w for text in texts for w in text])
    keys, counts = np.unique(place * len(texts) + np.repeat(np.arange(len(texts)), lengths), return_counts=True)
    starts = np.searchsorted(keys, np.arange(len(terms) + 1) * len(texts))
    return {
        "docs": ids,
        "lengths": lengths.tobytes(),
        "terms": terms.tobytes(),
        "starts": starts.astype(np.int64).tobytes(),
        "posting_docs": (keys % max(1, len(texts))).astype(np.uint16).tobytes(),
        "posting_counts": counts.astype(np.uint32).tobytes(),
    }


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A row per shard of all documents, kept in the checkpoint folder.

    Words are set apart by ASCII white space and compared without regard to ASCII case. Null texts
    are documents without words. ``doc_id`` must be an integer column.
    """

    def shards(batches):
        ids, texts, held = [], [], 0
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = (value.as_py() or b"").split()
                if texts and (held + len(words) > SHARD_WORDS or len(texts) == SHARD_DOCS):
                    yield pa.RecordBatch.from_pylist([build_shard(ids, texts)], arrow_shard())
                    ids, texts, held = [], [], 0
                ids.append(name)
                texts.append(words)
                held += len(words)
        if texts:
            yield pa.RecordBatch.from_pylist([build_shard(ids, texts)], arrow_shard())

    rows = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("binary"))
    return checkpointed(rows.mapInArrow(shards, SHARD_SCHEMA))


def arrow_shard() -> pa.Schema:
    binary = ("lengths", "terms", "starts", "posting_docs", "posting_counts")
    return pa.schema([("docs", pa.list_(pa.int64())), *((name, pa.binary()) for name in binary)])


@dataclass
class Queries:
    """A block of queries: ``terms`` of all, and per query a range of ``places`` in them with ``weights``."""

    ids: list[int]
    starts: np.ndarray
    terms: np.ndarray
    places: np.ndarray
    weights: np.ndarray


def query_blocks(queries: DataFrame, doc_id: str, text: str) -> Iterator[Queries]:
    """Cut the queries into blocks of ``QUERY_TERMS`` terms; the driver holds one block at a time."""

    def vectors(batches):
        for batch in batches:
            found = []
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                terms, place = term_counts((value or b"").split())
                found.append({"id": name, "terms": terms.tobytes(), "n": np.bincount(place, minlength=len(terms)).tobytes()})
            schema = pa.schema([("id", pa.int64()), ("terms", pa.binary()), ("n", pa.binary())])
            yield pa.RecordBatch.from_pylist(found, schema)

    rows = queries.select(F.col(doc_id).cast("long"), F.col(text).cast("binary"))
    ids, terms, counts, held = [], [], [], 0
    for row in checkpointed(rows.mapInArrow(vectors, "id long, terms binary, n binary")).toLocalIterator():
        ids.append(row.id)
        terms.append(np.frombuffer(row.terms, np.uint64))
        counts.append(np.frombuffer(row.n, np.int64))
        held += len(terms[-1])
        if held > QUERY_TERMS:
            yield joined(ids, terms, counts)
            ids, terms, counts, held = [], [], [], 0
    if ids:
        yield joined(ids, terms, counts)


def joined(ids: list[int], terms: list[np.ndarray], counts: list[np.ndarray]) -> Queries:
    every, places = np.unique(np.concatenate(terms), return_inverse=True)
    starts = np.cumsum([0, *map(len, terms)])
    return Queries(ids, starts, every, places.astype(np.int64), np.concatenate(counts).astype(np.float64))


def term_places(shard: dict, terms: np.ndarray) -> np.ndarray:
    """Place of each term in a shard, or -1."""
    own = np.frombuffer(shard["terms"], np.uint64)
    places = np.full(len(terms), -1)
    if len(terms):
        at = np.minimum(np.searchsorted(terms, own), len(terms) - 1)
        there = np.flatnonzero(terms[at] == own)
        places[at[there]] = there
    return places


def document_frequency(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many documents of all shards each term occurs."""
    shared = index.sparkSession.sparkContext.broadcast(terms)

    def count(batches):
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for shard in batch.to_pylist():
                at = term_places(shard, shared.value)
                total += np.where(at >= 0, np.diff(np.frombuffer(shard["starts"], np.int64), append=0)[at], 0)
        parts = [(k, total[k : k + COUNTED_TOGETHER].tobytes()) for k in range(0, len(total), COUNTED_TOGETHER)]
        yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in parts]), pa.array([p[1] for p in parts], pa.binary())], names=["at", "n"])

    def add(table: pa.Table) -> pa.Table:
        summed = sum(np.frombuffer(n, np.int64) for n in table["n"].to_pylist())
        return pa.table({"at": table["at"][:1], "n": pa.array([summed.tobytes()], pa.binary())})

    parts = index.select("terms", "starts").mapInArrow(count, "at long, n binary")
    found = sorted(parts.groupBy("at").applyInArrow(add, "at long, n binary").collect())
    return np.frombuffer(b"".join(row.n for row in found), np.int64) if found else np.zeros(len(terms), np.int64)


def spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places in several ranges one after the other, and the number of the range of each."""
    sizes = ends - starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[owner], owner


class Shard:
    """A shard made ready for search: contributions of postings by term and by document."""

    def __init__(self, held: dict, average: float):
        self.ids = np.array([NO_ID if i is None else i for i in held["docs"]], np.int64)
        self.nameless = np.flatnonzero(self.ids == NO_ID)
        lengths = np.frombuffer(held["lengths"], np.int64)
        self.starts = np.frombuffer(held["starts"], np.int64)
        docs = np.frombuffer(held["posting_docs"], np.uint16)
        self.docs = docs.astype(np.int64)
        counts = np.frombuffer(held["posting_counts"], np.uint32)
        self.parts = counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[self.docs] / average))
        in_docs = np.diff(self.starts)
        terms = np.repeat(np.arange(len(in_docs), dtype=np.int32), in_docs)
        by_doc = np.argsort(docs, kind="stable")
        self.doc_terms, self.doc_parts = terms[by_doc], self.parts[by_doc]
        self.doc_starts = np.append(0, np.cumsum(np.bincount(self.docs, minlength=len(lengths))))
        common = np.flatnonzero(in_docs * COMMON_IN >= len(lengths))
        common = common[np.argsort(-in_docs[common], kind="stable")[:MOST_COMMON]]
        #: Row of each common term in ``table``, or -1.
        self.row = np.full(len(in_docs), -1)
        self.row[common] = np.arange(len(common))
        self.table = np.zeros((len(common), len(lengths)), np.float32)
        places, owner = spread(self.starts[common], self.starts[common + 1])
        self.table[owner, self.docs[places]] = self.parts[places]
        self.weight_of = np.zeros(len(in_docs))

    def estimates(self, terms: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Scores of all documents in single precision, for queries that each have a range of the terms."""
        row, query = self.row[terms], np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        common, rare = np.flatnonzero(row >= 0), np.flatnonzero(row < 0)
        factors = np.zeros((len(starts) - 1, len(self.table)), np.float32)
        factors[query[common], row[common]] = weights[common]
        scores = factors @ self.table
        terms, weights, borders = terms[rare], weights[rare], np.searchsorted(rare, starts)
        for own, start, end in zip(scores, borders, borders[1:], strict=False):
            first = self.starts[terms[start:end]]
            sizes = self.starts[terms[start:end] + 1] - first
            places = np.repeat(first - np.cumsum(sizes) + sizes, sizes)
            places += np.arange(len(places))
            # Places are valid; clipping only spares the copy that a check of them makes.
            parts = self.parts.take(places, mode="clip")
            parts *= np.repeat(weights[start:end], sizes)
            own += np.bincount(self.docs.take(places, mode="clip"), parts, len(own))
        scores[:, self.nameless] = 0
        return scores

    def score(self, docs: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of some documents for one query."""
        self.weight_of[terms] = weights
        places, owner = spread(self.doc_starts[docs], self.doc_starts[docs + 1])
        scores = np.bincount(owner, self.doc_parts[places] * self.weight_of[self.doc_terms[places]], len(docs))
        self.weight_of[terms] = 0
        return scores

    def candidates(self, scores: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Query and document of all estimates that may be among the best ``k`` and reach ``least``.

        The ``k``-th highest of the maxima of disjoint sets of documents is at most the ``k``-th best score.
        """
        error = (len(self.table) + 8) * float(np.finfo(np.float32).eps)
        sets = max(64, 4 * k)
        size = len(self.ids) // sets
        if size:
            most = scores[:, : size * sets].reshape(len(scores), size, sets).max(1)
            least = np.maximum(least, np.partition(most, -k, axis=1)[:, -k] * (1 - error))
        bar = np.maximum(least * (1 - error), np.finfo(np.float32).tiny).astype(np.float32)
        return np.divmod(np.flatnonzero(scores >= bar[:, None]), len(self.ids))


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores and their documents; ties go to the smaller id."""
    hits = np.lexsort((ids, -scores))[:k]
    return ids[hits], scores[hits]


def search(index: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest BM25 score for each query, exactly.

    Returns ``query_id``, ``rank`` from 1, ``doc_id`` and ``score``. Equal scores rank by document id.
    Documents that share no word with a query are no hits, so a query without words has none.
    Repeated queries are answered once for each distinct id; documents with a null id can't be hits.
    """
    spark = index.sparkSession
    found = None
    total, words = corpus_size(index)
    for block in query_blocks(queries.where(F.col(doc_id).isNotNull()).dropDuplicates([doc_id]), doc_id, text):
        n = document_frequency(index, block.terms)
        block.weights = block.weights * np.log(1 + (total - n + 0.5) / (n + 0.5))[block.places]
        hits = search_block(index, spark.sparkContext.broadcast(block), words / max(1, total), k)
        found = hits if found is None else found.union(hits)
    if found is None:
        found = spark.createDataFrame([], "query_id long, doc_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "doc_id", "score")


def corpus_size(index: DataFrame) -> tuple[int, int]:
    """Documents and words of all shards."""

    def count(batches):
        for batch in batches:
            lengths = [np.frombuffer(x, np.int64) for x in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_pydict({"docs": [len(x) for x in lengths], "words": [int(x.sum()) for x in lengths]})

    held = index.select("lengths").mapInArrow(count, "docs long, words long").agg(F.sum("docs"), F.sum("words")).first()
    return held[0] or 0, held[1] or 0


def search_block(index: DataFrame, shared, average: float, k: int) -> DataFrame:
    """The best hits of each task's shards for a block of queries."""

    def find(batches):
        block = shared.value
        ids = [np.zeros(0, np.int64)] * len(block.ids)
        scores = [np.zeros(0)] * len(block.ids)
        least = np.zeros(len(block.ids))
        for batch in batches:
            for held in batch.to_pylist():
                shard, places = Shard(held, average), term_places(held, block.terms)
                for first in range(0, len(block.ids), GROUP_QUERIES):
                    starts = block.starts[first : first + GROUP_QUERIES + 1]
                    terms, weights = places[block.places[starts[0] : starts[-1]]], block.weights[starts[0] : starts[-1]]
                    there = np.flatnonzero(terms >= 0)
                    terms, weights, n = terms[there], weights[there], len(starts) - 1
                    starts = np.searchsorted(there, starts - starts[0])
                    estimates = shard.estimates(terms, weights, starts)
                    query, docs = shard.candidates(estimates, k, least[first : first + n])
                    borders = np.searchsorted(query, np.arange(n + 1))
                    for i in np.flatnonzero(np.diff(borders)).tolist():
                        q, own = first + i, slice(starts[i], starts[i + 1])
                        hits = docs[borders[i] : borders[i + 1]]
                        found = shard.score(hits, terms[own], weights[own])
                        ids[q], scores[q] = best(np.append(ids[q], shard.ids[hits]), np.append(scores[q], found), k)
                        if len(scores[q]) == k:
                            least[q] = scores[q][-1]
        sizes = [len(x) for x in ids]
        if sum(sizes):
            held = [np.repeat(np.array(block.ids, np.int64), sizes), np.concatenate(ids), np.concatenate(scores)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], names=["query_id", "doc_id", "score"])

    tasks = TASKS_PER_CORE * index.sparkSession.sparkContext.defaultParallelism
    return index.coalesce(tasks).mapInArrow(find, "query_id long, doc_id long, score double")


def similar_documents(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every hundredth document, taken as a query, the documents that match its text best."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return search(build_index(docs), docs.where("doc_id % 100 = 0"), k)
