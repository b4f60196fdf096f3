"""Token counts of documents by a two-tier lookup inside the map tasks.

The first tier is a table of the token counts of frequent runs of text, broadcast to every
task; what it lacks is encoded and kept in the task's own cache. Nothing but the sample behind
the first tier is shuffled. The sample decides only how fast a count is found, never its value.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.llm.texts import documents, text_function
from emporium.llm.tokens import RunCache, str_runs, tokenizer_path

SIZES = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])


def frequent_runs(docs: DataFrame, text: str, sample_docs: int, table_size: int) -> list[str]:
    """The runs that occur most often in about ``sample_docs`` documents, ``table_size`` at most."""
    share = min(1.0, sample_docs / max(1, docs.count()))

    def count(batches):
        seen: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                seen.update(run for run in str_runs(value)[1:] if len(run) <= 32)
        top = seen.most_common(table_size)
        yield pa.RecordBatch.from_pydict(
            {"run": pa.array([r for r, _ in top], pa.string()), "n": pa.array([n for _, n in top], pa.int64())}
        )

    counted = (
        docs.select(F.col(text).cast("string").alias("text")).where("text IS NOT NULL").sample(share, seed=7)
        .mapInArrow(count, "run string, n long").groupBy("run").agg(F.sum("n").alias("n"))
    )
    return [row.run for row in counted.orderBy(F.desc("n"), "run").limit(table_size).collect()]


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    text: str = "text",
    into: str = "tokens",
    sample_docs: int = 4000,
    table_size: int = 50_000,
) -> DataFrame:
    """Add a struct column ``into`` of ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text.

    A null text counts as an empty one: no bytes, no tokens. All other columns and repeated rows
    stay as they are; a column already named ``into`` is replaced. ``tokenizer`` is the path
    of the vocabulary file, which every executor must have.
    """
    cache = RunCache(tokenizer, len)
    table = {run: cache[run] for run in frequent_runs(docs, text, sample_docs, table_size)}
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def setup():
        counts = RunCache(tokenizer, len, shared.value)

        def sizes(texts: list[bytes | None]) -> pa.Array:
            return pa.StructArray.from_arrays(
                [
                    pa.array([len(t or b"") for t in texts], pa.int64()),
                    pa.array([sum(counts.of(t.decode())) if t else 0 for t in texts], pa.int64()),
                ],
                names=SIZES.names,
            )

        return sizes

    return docs.withColumn(into, text_function(SIZES, setup)(F.col(text)))


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_path())
    return counted.select("doc_id", "tokens.*").withColumn("over_limit", F.col("n_tokens") > limit)
