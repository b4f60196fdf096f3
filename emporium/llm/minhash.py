"""Near-duplicate documents by MinHash signatures, joined by their Hamming distance.

A signature has 48 values of 14 bits: for each of 48 orders of all shingles, bits of the document's first
one. Two documents agree in a value as often as their sets overlap, so a pair with a similarity of 0.8
differs in about 10 values and practically never in more than 23.

The values stand in 12 chunks of four. If at most 23 differ, some chunk has one error at most
(pigeonhole), so each chunk is posted four times, with a different value left out. Every pair within the
distance meets in a posting list, and links are confirmed on the full sets of shingles.

Equal sets are one entry from the start. To join a large group of copies without listing its pairs, the
entries of a posting list are first compared with one of them, a different one in every list. In lists
that still hold several groups, entries outside the largest then meet one more member of it. What is left
outside is compared with entries of other groups that share one of its rarest shingles, as similar sets
must. So neither copies nor a common passage in otherwise different documents make it look at all pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.llm.components import connected_components
from emporium.llm.texts import documents, stored, text_function

CHUNKS, LANES, VALUE_BITS = 12, 4, 14
#: A chunk is a 64-bit number with a spare bit above each value.
SHIFTS = [k * (VALUE_BITS + 1) for k in range(LANES)]
#: More differing values than this would allow two errors in every chunk.
MOST_DIFFERENT = 2 * CHUNKS - 1
#: Odd factors that put 64-bit hashes in as many different orders.
ORDERS = np.random.default_rng(48).integers(1 << 62, size=CHUNKS * LANES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Shingles whose order is looked at together, to keep the table small.
SHINGLES_TOGETHER = 2048
#: Hashes of words that a task remembers.
WORDS_REMEMBERED = 1 << 20

MARK = T.StructType(
    [T.StructField("n_shingles", T.LongType()), T.StructField("entry", T.LongType()), T.StructField("signature", T.ArrayType(T.LongType()))]
)


class WordHashes(dict):
    """64-bit hashes of words, computed once for each."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit numbers over all bits, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: bytes | None, shingle_words: int, hashes: WordHashes) -> np.ndarray:
    """Hashes of a text's distinct shingles in ascending order; ASCII capitals are lowered.

    A text of fewer words than a shingle is one shingle, one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    length = min(shingle_words, len(words))
    shingles = np.full(len(words) - length + 1, length, np.uint64)
    for k in range(length):
        shingles = mixed(shingles + values[k : len(values) - length + 1 + k])
    return np.unique(shingles)


def entry_of(shingles: np.ndarray) -> int:
    """A signed 64-bit hash that stands for the whole set."""
    return int(np.array(xxhash.xxh3_64_intdigest(shingles.tobytes()), np.uint64).view(np.int64))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The low bits of the first shingle in each order, four to a number."""
    first = np.full(len(ORDERS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), SHINGLES_TOGETHER):
        first = np.minimum(first, (shingles[at : at + SHINGLES_TOGETHER] * ORDERS[:, None]).min(axis=1))
    values = first.astype(np.int64).reshape(CHUNKS, LANES) & ((1 << VALUE_BITS) - 1)
    return (values << np.array(SHIFTS)).sum(axis=1)


def marks(text: Column, shingle_words: int) -> Column:
    """``n_shingles``, a hash of the whole set as ``entry``, and its ``signature``."""

    def setup():
        find = partial(shingle_set, shingle_words=shingle_words, hashes=WordHashes())

        def mark(texts: list[bytes | None]) -> pa.Array:
            sets = [find(t) for t in texts]
            values = np.concatenate([signature(s) for s in sets])
            signatures = pa.FixedSizeListArray.from_arrays(pa.array(values), CHUNKS).cast(pa.list_(pa.int64()))
            return pa.StructArray.from_arrays([pa.array([len(s) for s in sets], pa.int64()), pa.array([entry_of(s) for s in sets], pa.int64()), signatures], MARK.names)

        return mark

    return text_function(MARK, setup)(text)


def shingles_column(text: Column, shingle_words: int) -> Column:
    """The set of shingles as an array, with the same hash of it as in ``marks``."""

    def setup():
        find = partial(shingle_set, shingle_words=shingle_words, hashes=WordHashes())

        def fetched(texts: list[bytes | None]) -> pa.Array:
            sets = [find(t) for t in texts]
            arrays = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
            return pa.StructArray.from_arrays([pa.array([entry_of(s) for s in sets], pa.int64()), arrays], ["entry", "shingles"])

        return fetched

    schema = T.StructType([T.StructField("entry", T.LongType()), T.StructField("shingles", T.ArrayType(T.LongType()))])
    return text_function(schema, setup)(text)


def posting_keys(signature: Column) -> Column:
    """A key for every chunk and value left out of it."""
    keys = []
    for chunk in range(CHUNKS):
        for k, shift in enumerate(SHIFTS):
            others = F.get(signature, F.lit(chunk)).bitwiseAND(F.lit(~(((1 << VALUE_BITS) - 1) << shift)))
            keys.append(F.xxhash64(F.lit(chunk * LANES + k), others))
    return F.array(*keys)


def differing(a: Column, b: Column) -> Column:
    """In how many values two signatures differ."""
    ones = sum(((1 << VALUE_BITS) - 1) << shift for shift in SHIFTS)
    spare = sum((1 << VALUE_BITS) << shift for shift in SHIFTS)
    changed = [F.get(a, F.lit(chunk)).bitwiseXOR(F.get(b, F.lit(chunk))) for chunk in range(CHUNKS)]
    # Adding ones to a value carries into its spare bit unless the value is zero.
    return sum(F.bit_count((x + F.lit(ones)).bitwiseAND(F.lit(spare))) for x in changed)


def may_link(a: str, b: str, percent: int) -> Column:
    """Whether two entries are close by their sizes and signatures."""
    n_a, n_b = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    by_size = F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * percent
    return by_size & (differing(F.col(f"{a}.signature"), F.col(f"{b}.signature")) <= MOST_DIFFERENT)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets have ``percent`` of their shingles in common."""
    of_a, of_b = (sets.select(F.col("entry").alias(side), F.col("shingles").alias(f"of_{side}")) for side in "ab")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    either = F.size("of_a") + F.size("of_b") - shared
    return stored(pairs.join(of_a, "a").join(of_b, "b").where(100 * shared >= percent * either).select("a", "b"))


def unordered(a: str, b: str) -> list[Column]:
    return [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]


def mixed_lists(met: DataFrame, found: DataFrame) -> DataFrame:
    """Posting lists that hold several groups, with each entry's ``root`` and that of the ``largest`` group."""
    roots = connected_components(found)
    grouped = met.join(roots, F.col("entry") == F.col("node"), "left").select(*met.columns, F.coalesce("root", "entry").alias("root"))
    sizes = grouped.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n"))
    lists = sizes.groupBy("key").agg(F.count(F.lit(1)).alias("groups"), F.max_by("root", F.struct("n", "root")).alias("largest"))
    return stored(grouped.join(lists.where("groups > 1").select("key", "largest"), "key"))


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``entry``, ``key`` and ``place``: the rarest shingles of each set, one of which any similar set must share.

    These are so many that the others are fewer than two similar sets have in common.
    """
    each = sets.select("entry", F.explode("shingles").alias("key"))
    counts = each.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    ranked = each.join(counts, "key").groupBy("entry").agg(F.sort_array(F.collect_set(F.struct("n", "key"))).alias("ranked"))
    n = F.size("ranked")
    rarest = F.slice("ranked", 1, n - F.ceil(n * percent / 100 - 1e-9).cast("int") + 1)
    return ranked.select("entry", F.posexplode(rarest).alias("place", "rare")).select("entry", "place", "rare.key")


def links(entries: DataFrame, fetch: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Links ``a``, ``b`` between entries that connect all that are similar.

    ``entries`` are distinct sets with ``entry``, ``n_shingles`` and ``signature``; ``fetch`` returns the
    ``shingles`` of those in a table.
    """
    keyed = entries.select("entry", F.explode(posting_keys(F.col("signature"))).alias("key"))
    one = F.min(F.struct(F.xxhash64("entry", "key"), "entry")).alias("one")
    lists = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), one).where("n > 1")
    met = stored(keyed.join(lists.select("key", F.col("one.entry").alias("other")), "key"))
    facts = stored(entries.join(met.select("entry").distinct(), "entry", "left_semi"))

    def near(pairs: DataFrame) -> DataFrame:
        pairs = pairs.join(facts.alias("x"), F.col("a") == F.col("x.entry")).join(facts.alias("y"), F.col("b") == F.col("y.entry"))
        return stored(pairs.where(may_link("x", "y", percent)).select("a", "b"))

    seen = near(met.where("entry != other").select(*unordered("entry", "other")).distinct())
    found = confirmed(seen, fetch(seen.select(F.explode(F.array("a", "b")).alias("entry"))), percent)

    met = mixed_lists(met.select("key", "entry"), found)
    sets = fetch(met)
    members = met.where("root = largest").groupBy("key").agg(F.max_by("entry", F.xxhash64("entry", "key")).alias("member"))
    pairs = met.where("root != largest").join(members, "key").select(*unordered("entry", "member"))
    found = found.union(confirmed(near(pairs.distinct().join(seen, ["a", "b"], "left_anti")), sets, percent))

    left = mixed_lists(rarest_shingles(sets, percent), found).join(facts, "entry")
    # Of two entries outside the largest group, the later one looks for the other.
    is_new = (F.col("x.root") != F.col("y.root")) & ((F.col("y.root") == F.col("y.largest")) | (F.col("x.entry") > F.col("y.entry")))
    # If this is the first shingle that they share, they have no more in common than what follows it.
    room = F.least(F.col("x.n_shingles") - F.col("x.place"), F.col("y.n_shingles") - F.col("y.place"))
    enough = room * (100 + percent) >= (F.col("x.n_shingles") + F.col("y.n_shingles")) * percent
    outside = left.where("root != largest").alias("x")
    pairs = outside.join(left.alias("y"), (F.col("x.key") == F.col("y.key")) & is_new & enough & may_link("x", "y", percent))
    return found.union(confirmed(stored(pairs.select(*unordered("x.entry", "y.entry")).distinct()), sets, percent))


def near_duplicate_classes(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable) and ``kept``.

    Two documents are linked if ``percent`` of the shingles that either has are in both. Those without
    words, null ones included, are linked with nothing. ``kept`` marks the rows that stay if one of
    each class does; rows that share their id stay or go together. A class of null ids only has a null
    id and stays. Other columns are not read.
    """
    if not 0 < percent < 100:
        raise ValueError("percent must lie between 0 and 100")
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    marked = stored(docs.select("doc_id", marks(F.col("text"), shingle_words).alias("mark")).select("doc_id", "mark.*"))
    with_words = marked.where("n_shingles > 0")
    entries = stored(
        with_words.groupBy("entry").agg(
            F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")
        )
    )

    def fetch(wanted: DataFrame) -> DataFrame:
        """The entries in a table with their shingles, from the text of one document each."""
        wanted = entries.join(wanted.select("entry").distinct(), "entry", "left_semi").select("entry", "first_id")
        texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("first_id")))
        sets = texts.select("entry", shingles_column(F.col("text"), shingle_words).alias("of_text"))
        # Several texts can share an id.
        return stored(sets.where("entry = of_text.entry").select("of_text.*"))

    roots = connected_components(links(entries.drop("first_id"), fetch, percent))
    rooted = entries.join(roots, F.col("entry") == F.col("node"), "left").select(
        "entry", "first_id", F.coalesce("root", "entry").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(smallest, "root").select("entry", "component_id")
    found = with_words.join(classes, "entry").select("doc_id", "n_shingles", "component_id")
    alone = marked.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document by its pairs of neighbouring words."""
    return near_duplicate_classes(documents(spark, data_dir), shingle_words=2)
