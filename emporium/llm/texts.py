"""Shared helpers: Arrow-batched functions of a text column and intermediate results.

Texts reach Python as UTF-8 bytes. ``bytes.split()`` cuts them at space and the control
characters 9 to 13, which is what this package calls words.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Characters that separate words, as a regular expression class body.
WORD = "[^\\x20\\x09-\\x0D]+"
#: Removes the shuffle files of a finished query at once rather than when memory runs low.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Text handed to one call of a batch function, in bytes; a longer text goes alone.
SLICE_BYTES = 8 << 20


def slices(columns: Sequence[pa.Array], size: int = SLICE_BYTES) -> Iterator[list[list]]:
    """Cut Arrow columns, binary texts first, into lists of bounded total text length."""
    texts = columns[0]
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)
    part = np.cumsum(lengths) // size
    borders = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for start, end in zip(borders, borders[1:], strict=False):
        if end > start:
            yield [column[start:end].to_pylist() for column in columns]


def text_function(
    returns: T.DataType, setup: Callable[[], Callable[..., pa.Array]], size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """A column function of a text column and any others.

    ``setup`` runs once per task and returns the function that turns lists of equal length, one
    per column and the texts first, into an Arrow array of that length. A call gets ``size`` bytes
    of text, or a longer text alone. The result is marked
    non-deterministic only so that Spark never evaluates it a second time for a filter on it.
    """

    def apply(work: Callable[..., pa.Array], columns: Sequence[pa.Array]) -> pa.Array:
        done = [work(*lists) for lists in slices(columns, size)]
        return pa.concat_arrays(done) if done else pa.array([], to_arrow_type(returns))

    def of_one(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = setup()
        for part in parts:
            yield apply(work, [part])

    def of_several(parts: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        work = setup()
        for part in parts:
            yield apply(work, part)

    of_one.__annotations__ = {"parts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    of_several.__annotations__ = {"parts": Iterator[tuple[pa.Array, ...]], "return": Iterator[pa.Array]}

    def column(text: Column, *others: Column) -> Column:
        udf = F.arrow_udf(of_several if others else of_one, returns).asNondeterministic()
        return udf(text.cast("binary"), *others)

    return column


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage with a copy in the folder of ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; its copy then goes beside the warehouse.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir(spark))
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Cut the lineage with a Parquet copy in the folder of ``spark.checkpoint.dir``.

    Unlike a checkpoint it is compressed, and later steps read only the columns that they use.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/stored-{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_dir(spark: SparkSession) -> str:
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder that every executor reaches")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")
