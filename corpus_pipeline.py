"""From raw documents to packed training sequences.

The stages, in order: reject what doesn't read like prose, remove lines that repeat an earlier
one, keep one document of each group of near-duplicates, mix the sources to their target
weights, and pack what is left into sequences. Each stage's result is stored before the next one
reads it. All but the last return the columns of ``documents``; the last one tells where in which
sequence every document's tokens go.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.lines import drop_repeated_lines
from emporium.llm.mixing import mixed_documents
from emporium.llm.packing import packed_pieces
from emporium.llm.perplexity import score_documents
from emporium.llm.simhash import drop_near_duplicates
from emporium.llm.texts import checkpoint_dir, documents
from emporium.llm.tokens import tokenizer_path


def keep_prose(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return score_documents(docs, into="_quality").where("_quality.kept").drop("_quality")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier one; ``n_chars`` follows the text."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints differ in two bits or fewer."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place of every document's tokens in sequences of 1024."""
    return packed_pieces(docs, tokenizer_path())


STAGES = [
    ("quality_rules", keep_prose),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is kept in the checkpoint folder."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
