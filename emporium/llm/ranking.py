"""Ranked lexical search, term at a time with a limited set of accumulators.

Documents are indexed in shards: for every term of the queries, the shard's documents that hold it. A query
goes through its terms from the rarest on and adds each one's share to the scores of its documents. Once
the terms that are left can't lift a new document to the k-th best partial score, no more documents are
taken in, and common terms only complete the scores of those already there. So every score that is
returned is exact, and so is the order.

Scores use statistics of all documents, which makes the best of all shards the best of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.texts import documents, slices, stored

#: BM25 in whole numbers: a document's length counts for 90 % (b), and k1 is 0.8.
LENGTH_SHARE, SATURATION = 90, 8
#: Text of queries that are answered together, in bytes.
QUERY_BYTES = 16 << 20
#: Letters, digits and everything beyond ASCII are part of terms, with A-Z in lower case; the rest is space.
TERM_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()
HITS = "query_id long, doc_id long, score long"


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


@dataclass
class Queries:
    """A block of queries: the numbers of each one's terms, and the number of every term."""

    ids: list[int | None]
    terms: list[list[int]]
    numbers: dict[bytes, int]


def query_blocks(queries: DataFrame, query_id: str, text: str) -> Iterator[Queries]:
    """Cut the queries by a hash of their id into blocks of about ``QUERY_BYTES`` of text."""
    rows = queries.select(F.col(query_id).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // QUERY_BYTES + 1
    for block in range(blocks):
        terms: dict[int | None, set[bytes]] = {}
        for row in rows.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toLocalIterator():
            terms.setdefault(row.id, set()).update(terms_of(row.text))
        numbers = {term: k for k, term in enumerate(sorted(set().union(*terms.values())))}
        yield Queries(list(terms), [[numbers[t] for t in own] for own in terms.values()], numbers)


def build_index(docs: DataFrame, numbers: dict[bytes, int], doc_id: str, text: str) -> DataFrame:
    """A row per shard: its documents, their lengths, and the postings of the numbered terms.

    ``terms`` are in ascending order, ``holders`` tells how many documents hold each. ``places`` and
    ``counts`` have a value for each of these: the document's place in the shard and the term's occurrences.
    """
    shared = docs.sparkSession.sparkContext.broadcast(numbers)
    schema = pa.schema(
        [("docs", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("terms", pa.list_(pa.int64())),
         ("holders", pa.list_(pa.int64())), ("places", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))]
    )

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            for texts, ids in slices(batch.columns):
                lengths, found, places = [], [], []
                for place, text in enumerate(texts):
                    terms = terms_of(text)
                    own = [k for k in map(number, terms) if k is not None]
                    lengths.append(len(terms))
                    found.append(np.array(own, np.int64))
                    places.append(np.full(len(own), place, np.int64))
                keys, counts = np.unique(np.concatenate(found) * len(texts) + np.concatenate(places), return_counts=True)
                terms, holders = np.unique(keys // len(texts), return_counts=True)
                columns = [ids, lengths, terms, holders, keys % len(texts), counts]
                yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    rows = docs.select(F.col(text).cast("binary"), F.col(doc_id).cast("long"))
    ddl = "docs array<long>, lengths array<long>, terms array<long>, holders array<long>, places array<int>, counts array<int>"
    return stored(rows.mapInArrow(shards, ddl))


@dataclass
class Statistics:
    """Documents with a term, all their terms, and in how many documents each numbered term occurs."""

    documents: int
    words: int
    holders: np.ndarray

    def weights(self) -> np.ndarray:
        most = 2 * self.documents + 2
        return np.array([math.floor(1000 * math.log(most / (2 * n + 1))) for n in self.holders.tolist()], np.int64)


def statistics(index: DataFrame, terms: int) -> Statistics:
    """Counts over all shards; one number per term of the queries reaches the driver."""
    lengths = index.select(F.explode("lengths").alias("length")).where("length > 0")
    size = lengths.agg(F.count("length").alias("documents"), F.sum("length").alias("words")).first()
    pairs = index.select(F.inline(F.arrays_zip("terms", "holders")))
    holders = np.zeros(terms, np.int64)
    for row in pairs.groupBy("terms").agg(F.sum("holders").alias("holders")).toLocalIterator():
        holders[row.terms] = row.holders
    return Statistics(size.documents, size.words or 0, holders)


class Shard:
    """A shard's postings with the score that each one adds, and the most that any of a term's adds."""

    def __init__(self, held: dict[str, np.ndarray], weights: np.ndarray, corpus: Statistics):
        norm = [10 + LENGTH_SHARE * n * corpus.documents // corpus.words for n in held["lengths"].tolist()]
        self.size, self.places, self.terms = len(norm), held["places"], held["terms"]
        self.ends = np.cumsum(held["holders"])
        counts = held["counts"].astype(np.int64)
        saturated = 1_000_000_000 * counts // (1000 * counts + SATURATION * np.array(norm, np.int64)[self.places])
        self.shares = saturated * np.repeat(weights[self.terms], held["holders"])
        self.most = np.maximum.reduceat(self.shares, self.ends - held["holders"]) if len(self.ends) else self.shares

    def best(self, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the documents that can be among the best ``k``.

        ``terms`` come from the rarest on. ``least`` is a score that ``k`` documents of other shards reach.
        """
        at = np.searchsorted(self.terms, terms)
        at = at[(at < len(self.terms)) & (self.terms[np.minimum(at, len(self.terms) - 1)] == terms)] if len(self.terms) else at[:0]
        left = np.cumsum(self.most[at][::-1])[::-1]
        scores = np.zeros(self.size, np.int64)
        taken_in = np.zeros(self.size, bool)
        is_open = True
        for run, bound in zip(at.tolist(), left.tolist(), strict=True):
            span = slice(self.ends[run - 1] if run else 0, self.ends[run])
            places, shares = self.places[span], self.shares[span]
            if is_open:
                known = scores[taken_in]
                reached = max(least, int(np.partition(known, -k)[-k])) if len(known) >= k else least
                is_open = bound >= reached
            if is_open:
                taken_in[places] = True
            else:
                known_here = taken_in[places]
                places, shares = places[known_here], shares[known_here]
            scores[places] += shares
        hits = np.flatnonzero(scores > 0)
        if len(hits) > k:
            hits = hits[scores[hits] >= np.partition(scores[hits], -k)[-k]]
        return hits, scores[hits]


def first_ranks(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def find(index: DataFrame, block: Queries, k: int) -> DataFrame:
    """The best ``k`` hits of each task's shards for a block of queries."""
    corpus = statistics(index, len(block.numbers))
    weights = corpus.weights()
    rarest_first = [np.array(sorted(own, key=lambda t: (corpus.holders[t], t)), np.int64) for own in block.terms]
    shared = index.sparkSession.sparkContext.broadcast((block.ids, rarest_first, weights, corpus))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries, weights, corpus = shared.value
        none = np.zeros(0, np.int64)
        found = [(none, none)] * len(queries)
        for batch in batches:
            for row in range(batch.num_rows):
                held = {name: batch[name][row].values.to_numpy(zero_copy_only=False) for name in batch.schema.names[1:]}
                docs = batch["docs"][row].values
                has_id, ids = docs.is_valid().to_numpy(zero_copy_only=False), docs.fill_null(0).to_numpy()
                if not corpus.words:
                    continue
                shard = Shard(held, weights, corpus)
                for q, terms in enumerate(queries):
                    own_ids, own_scores = found[q]
                    least = int(own_scores[-1]) if len(own_scores) == k else 0
                    hits, scores = shard.best(terms, k, least)
                    named = has_id[hits]
                    found[q] = first_ranks(np.append(own_ids, ids[hits[named]]), np.append(own_scores, scores[named]), k)
        sizes = [len(ids) for ids, _ in found]
        if sum(sizes):
            named = [i for i, n in zip(query_ids, sizes, strict=True) for _ in range(n)]
            columns = [pa.array(named, pa.int64()), *(pa.array(np.concatenate(c)) for c in zip(*found, strict=True))]
            yield pa.RecordBatch.from_arrays(columns, names=["query_id", "doc_id", "score"])

    return index.mapInArrow(search, HITS)


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
    query_id: str = "query_id",
    query_text: str = "text",
) -> DataFrame:
    """The ``k`` documents that match each query best: ``query_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower case. Each term of a
    query counts once. Equal scores rank by document id. Documents without a common term are no hits, so
    a null or empty query has none, and neither has an empty table. Rows that share a query id are one query. Repeated
    documents are hits of their own; rows without an id count in the statistics but can't be hits.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = docs.sparkSession.createDataFrame([], HITS)
    for block in query_blocks(queries, query_id, query_text):
        index = build_index(docs, block.numbers, "doc_id", "text")
        found = found.union(stored(find(index, block, k)))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each benchmark item, the ten documents whose text matches it best."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return rank_documents(documents(spark, data_dir), items, query_id="item_id").withColumnRenamed("query_id", "item_id")
