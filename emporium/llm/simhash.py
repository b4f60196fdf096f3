"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two of the eight bytes at most can differ between fingerprints two bits apart, so such a pair
agrees in six positional bytes at least. The index posts each fingerprint under its bytes at
every choice of six positions: two fingerprints meet in a posting list exactly if their tally
of shared positional bytes reaches that minimum. Fingerprints that meet no other are done.

The others are verified without listing pairs. Two values lie within two bits of each other if
and only if some value lies within one bit of both, so each survivor is sent to its 65 nearest
values, and all that arrive at one value are linked to the smallest of them. Posting lists hold
65,536 distinct fingerprints at most and meeting points 65, whatever the number of copies.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.llm.components import connected_components
from emporium.llm.texts import checkpointed, documents, text_function

#: Shingles whose bits are counted in one step.
COUNTED_TOGETHER = 1 << 16


def simhash(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """64-bit fingerprint of a text's word shingles, as a signed integer.

    ASCII capitals are lowered. A bit is set if more than half of the shingles' hashes have it;
    a text of fewer words than a shingle is one shingle, one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shifted = [words[k:] for k in range(shingle_words)] if len(words) >= shingle_words else [words[k : k + 1] for k in range(len(words))]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(shingle), seed) for shingle in zip(*shifted, strict=False)], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), COUNTED_TOGETHER):
        part = hashes[at : at + COUNTED_TOGETHER]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """Column of ``simhash`` of a text column; a null text has fingerprint 0."""

    def setup():
        return lambda texts: pa.array([simhash(t or b"", shingle_words, seed) for t in texts], pa.int64())

    return text_function(T.LongType(), setup)(text)


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def posting_masks(max_distance: int) -> list[int]:
    """Masks of every choice of the positional bytes that must agree."""
    return [
        signed(sum(0xFF << 8 * k for k in kept)) for kept in combinations(range(8), 8 - max_distance)
    ]


def meeting_points(value: Column, max_distance: int) -> Column:
    """Values at which two fingerprints meet exactly if they differ in ``max_distance`` bits or fewer.

    Within two bits these are the value and its 64 neighbours one bit away; within one bit, the
    value without each bit, together with that bit's number.
    """
    bits = [signed(1 << k) for k in range(64)]
    if max_distance == 2:
        points = [F.struct(F.lit(0).alias("bit"), value.bitwiseXOR(F.lit(b)).alias("value")) for b in [0, *bits]]
    else:
        points = [
            F.struct(F.lit(k).alias("bit"), value.bitwiseAND(F.lit(~b)).alias("value")) for k, b in enumerate(bits)
        ]
    return F.array(*points)


def fingerprint_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_distance`` (0 to 2) bits.

    ``distinct`` has one bigint column ``fingerprint`` without repeats. Only enough links are
    returned to connect what belongs together; each joins two fingerprints within the distance.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    if max_distance == 0:
        return distinct.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    masks = F.array(*[F.lit(m) for m in posting_masks(max_distance)])
    postings = distinct.select("fingerprint", F.explode(masks).alias("mask")).groupBy(
        "mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared")
    )
    lists = postings.agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    met = lists.select(F.explode("members").alias("fingerprint")).distinct()
    points = met.select("fingerprint", F.explode(meeting_points(F.col("fingerprint"), max_distance)).alias("point"))
    stars = points.groupBy("point").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    return stars.select(F.explode("members").alias("a"), F.array_min("members").alias("b")).where(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, max_distance)
    ).distinct()


def near_duplicate_classes(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Per row: ``doc_id``, its ``fingerprint`` and ``component_id``, the smallest id reachable.

    Links join fingerprints that differ in ``max_distance`` bits or fewer. Texts without words,
    null ones included, share fingerprint 0 and so one component. Repeated rows come back as
    often as they came; a component of null ids only has a null id. Other columns are not read.
    """
    fingerprint = fingerprints(F.col(text), shingle_words, seed).alias("fingerprint")
    return components_of(checkpointed(docs.select(F.col(doc_id).alias("doc_id"), fingerprint)), max_distance)


def components_of(marked: DataFrame, max_distance: int) -> DataFrame:
    """Add ``component_id`` to stored rows of ``doc_id`` and ``fingerprint``."""
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_distance))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, text: str = "text", shingle_words: int = 3, max_distance: int = 2, seed: int = 42
) -> DataFrame:
    """Keep one row of each near-duplicate class, with all its columns.

    Rows count as such, whatever their ids: of repeated rows one stays, and of texts without words.
    """
    marked = checkpointed(
        docs.select(F.struct("*").alias("row"), fingerprints(F.col(text), shingle_words, seed).alias("fingerprint"))
        .withColumn("doc_id", F.monotonically_increasing_id())
    )
    classes = components_of(marked.select("doc_id", "fingerprint"), max_distance)
    first = classes.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return marked.join(first, "doc_id", "left_semi").select("row.*")


def hex_digits(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document, with its fingerprint in hexadecimal digits."""
    found = near_duplicate_classes(documents(spark, data_dir))
    return found.withColumn("fingerprint", hex_digits(F.col("fingerprint")))
