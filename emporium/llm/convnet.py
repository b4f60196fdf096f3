"""Document quality by a small convolutional network over bytes.

Each filter looks at eight bytes at a time, every four bytes, over chunks that overlap and cover
the whole text. A chunk keeps each filter's highest response; these weigh into the chunk's
score, and the mean over the chunks gives the document's probability. Fitting takes a bounded
sample of labelled documents; scoring reads every byte of every document.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.llm.texts import documents, text_function

WIDTH, STRIDE, FILTERS = 8, 4, 16
#: Bytes in a chunk, and between the starts of two chunks.
CHUNK, HOP = 512, 448


@dataclass
class Network:
    """``filters`` by place in the window, byte and filter; ``scale`` and ``shift`` make log odds."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray
    scale: float = 1.0
    shift: float = 0.0


def chunks(text: bytes) -> list[bytes]:
    """Overlapping chunks that cover a text; the last is filled up with zero bytes."""
    starts = range(0, max(len(text) - CHUNK + HOP, 1), HOP)
    return [text[at : at + CHUNK].ljust(CHUNK, b"\0") for at in starts]


def pooled(data: np.ndarray, net: Network) -> tuple[np.ndarray, np.ndarray]:
    """Highest response of each filter in each chunk, and the window where it is."""
    windows = (CHUNK - WIDTH) // STRIDE + 1
    total = np.zeros((len(data), windows, FILTERS), np.float32)
    for k in range(WIDTH):
        total += net.filters[k][data[:, k : k + STRIDE * (windows - 1) + 1 : STRIDE]]
    at = total.argmax(1)
    top = np.take_along_axis(total, at[:, None], 1)[:, 0] + net.bias
    return np.maximum(top, 0), at


def chunk_scores(data: np.ndarray, net: Network) -> np.ndarray:
    parts = [pooled(data[at : at + 256], net)[0] @ net.weights + net.offset for at in range(0, len(data), 256)]
    return np.concatenate(parts) if parts else np.zeros(0, np.float32)


def as_array(parts: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(parts), np.uint8).reshape(-1, CHUNK)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(texts: list[list[bytes]], labels: np.ndarray, epochs: int = 12, rate: float = 0.01, seed: int = 5) -> Network:
    """Fit by Adam on chunks that carry their document's label, then calibrate on whole documents.

    ``texts`` holds the chunks of each document. Both labels weigh the same while filters are
    learned. With one label only, the network returns its share for every text.
    """
    rng = np.random.default_rng(seed)
    net = Network(
        rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.1, FILTERS).astype(np.float32),
        np.zeros(1, np.float32),
    )
    if len(set(labels.tolist())) < 2:
        net.scale, net.shift = 0.0, float(np.mean(labels) * 8 - 4) if len(labels) else 0.0
        return net
    data, owner = as_array([c for text in texts for c in text]), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    truth = labels[owner].astype(np.float32)
    per_doc = 1 / np.bincount(owner)[owner]
    weight = per_doc * np.where(truth == 1, 0.5 / (per_doc @ truth), 0.5 / (per_doc @ (1 - truth)))
    weight = (weight / weight.mean()).astype(np.float32)
    names = [f.name for f in fields(Network)][:4]
    first, second, step = ({n: np.zeros_like(getattr(net, n)) for n in names}, {n: np.zeros_like(getattr(net, n)) for n in names}, 0)
    for _ in range(epochs):
        order = rng.permutation(len(data))
        for batch in (order[at : at + 128] for at in range(0, len(order), 128)):
            top, at = pooled(data[batch], net)
            error = weight[batch] * (sigmoid(top @ net.weights + net.offset) - truth[batch]) / len(batch)
            back = error[:, None] * net.weights * (top > 0)
            filters = np.zeros_like(net.filters)
            for k in range(WIDTH):
                np.add.at(filters[k], (data[batch][np.arange(len(batch))[:, None], at * STRIDE + k], np.arange(FILTERS)), back)
            slopes = {"filters": filters, "bias": back.sum(0), "weights": top.T @ error, "offset": error.sum(keepdims=True)}
            step += 1
            for n, slope in slopes.items():
                first[n] += 0.1 * (slope - first[n])
                second[n] += 0.001 * (slope**2 - second[n])
                change = first[n] / (1 - 0.9**step) / (np.sqrt(second[n] / (1 - 0.999**step)) + 1e-8)
                setattr(net, n, (getattr(net, n) - rate * change).astype(np.float32))
    means = np.bincount(owner, chunk_scores(data, net)) / np.bincount(owner)
    net.scale, net.shift = calibrate(means, labels)
    return net


def calibrate(scores: np.ndarray, labels: np.ndarray, steps: int = 25) -> tuple[float, float]:
    """Logistic regression of labels on one score, by Newton's method with a weak prior."""
    x, w = np.stack([scores, np.ones_like(scores)], 1), np.array([1.0, 0.0])
    for _ in range(steps):
        p = sigmoid(x @ w)
        slope = x.T @ (p - labels) + 0.01 * (w - [1.0, 0.0])
        w = w - np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.01 * np.eye(2), slope)
    return float(w[0]), float(w[1])


def probability(net: Network, spark: SparkSession):
    """Column function of a text column: the probability of label 1, for null and empty texts too."""
    shared = spark.sparkContext.broadcast(net)

    def setup():
        net = shared.value

        def score(texts: list[bytes | None]) -> pa.Array:
            parts = [chunks(t or b"") for t in texts]
            sizes = np.array([len(p) for p in parts])
            scores = chunk_scores(as_array([c for p in parts for c in p]), net).astype(np.float64)
            means = np.add.reduceat(scores, np.cumsum(sizes) - sizes) / sizes
            return pa.array(sigmoid(net.scale * means + net.shift))

        return score

    return text_function(T.DoubleType(), setup)


def sampled_chunks(most: int):
    """Column function of a text column: up to ``most`` of its chunks, evenly spread over the text."""

    def pick(texts: list[bytes | None]) -> pa.Array:
        parts = [chunks(t or b"") for t in texts]
        return pa.array([p[:: -(-len(p) // most)] for p in parts], pa.list_(pa.binary()))

    return text_function(T.ArrayType(T.BinaryType()), lambda: pick)


def train(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    doc_id: str = "doc_id",
    text: str = "text",
    sample_docs: int = 4000,
    sample_chunks: int = 16,
    seed: int = 5,
) -> Network:
    """Fit a network on ``sample_docs`` labelled documents at most, drawn by a hash of their id.

    Rows with a null id or label teach nothing. The driver holds ``sample_chunks`` chunks of each.
    """
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).dropna()
    drawn = known.orderBy(F.xxhash64("id", F.lit(seed)), "id", "label").limit(sample_docs)
    rows = (
        docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(drawn), "id")
        .select("id", "label", sampled_chunks(sample_chunks)(F.col("text")).alias("chunks"))
        .toPandas().sort_values(["id", "label"], kind="stable")
    )
    return fit([list(c) for c in rows.chunks], rows.label.to_numpy(), seed=seed)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the third, by a checksum of the id, on which accuracy can be measured.
    """

    def held_out(doc_id: Column) -> Column:
        return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1

    docs = documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    score = probability(train(docs, labels), spark)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
