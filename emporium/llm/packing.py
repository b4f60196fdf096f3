"""Pack tokenised documents into training sequences of fixed length.

Only the number of pieces of each length is needed to plan the packing, at most one count per
length, so the plan is made in one place however large the corpus is. Pieces then find their
own sequence: the rank of a piece among those of equal length selects its place in the plan.
"""

from __future__ import annotations

import sys
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.llm.texts import checkpointed, documents, text_function
from emporium.llm.tokens import RunCache, tokenizer_path

PIECE = T.StructType(
    [
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()),
    ]
)
#: Pieces that one task ranks.
RANKED_TOGETHER = 2_000

Pattern = tuple[int, ...]


def cut(total: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all of ``capacity``, but for a shorter first one."""
    first = total % capacity or capacity
    if total <= capacity:
        return [(0, total)]
    return [(0, first), *((start, capacity) for start in range(first, total, capacity))]


def little_endian(ids: list[int]) -> bytes:
    """Token ids as unsigned 32-bit numbers."""
    held = array("I", ids)
    if sys.byteorder == "big":
        held.byteswap()
    return held.tobytes()


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int, text: str = "text"
) -> DataFrame:
    """Replace the text by its tokens: a row per piece with ``piece``, ``start``, ``length``, ``ids``.

    ``ids`` holds unsigned 32-bit little-endian token ids; ``end_id`` ends each document, also
    an empty or null one. Other columns are repeated for each piece; those named like the new
    ones are replaced.
    """

    def setup():
        cache = RunCache(tokenizer, little_endian)
        end = little_endian([end_id])

        def pieces(texts: list[bytes | None]) -> pa.Array:
            offsets, rows = [0], ([], [], [], [])
            for value in texts:
                ids = b"".join(cache.of(value.decode())) + end if value else end
                for k, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    for column, x in zip(rows, (k, start, length, ids[4 * start : 4 * (start + length)]), strict=True):
                        column.append(x)
                offsets.append(len(rows[0]))
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
            items = pa.StructArray.from_arrays(
                [pa.array(x, kind) for x, kind in zip(rows, kinds, strict=True)], names=PIECE.names
            )
            return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)

        return pieces

    cut_up = text_function(T.ArrayType(PIECE), setup)(F.col(text))
    kept = [c for c in docs.columns if c not in {text, *PIECE.names}]
    return docs.select(*kept, F.explode(cut_up).alias("_piece")).select(*kept, "_piece.*")


class ExactComplements:
    """Finds one, two or three available lengths that sum to a gap.

    Availability only falls while a plan is made, so what failed once is never tried again.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.failed: set[tuple[int, int]] = set()

    def single(self, gap: int) -> Pattern | None:
        return (gap,) if self.counts[gap] > 0 else None

    def pair(self, gap: int, most: int) -> Pattern | None:
        larger = np.arange((gap + 1) // 2, min(gap - 1, most) + 1)
        smaller = gap - larger
        found = np.flatnonzero((self.counts[larger] > 0) & (self.counts[smaller] > (larger == smaller)))
        return (int(larger[found[-1]]), int(smaller[found[-1]])) if len(found) else None

    def triple(self, gap: int) -> Pattern | None:
        for largest in np.flatnonzero(self.counts[: max(0, gap - 1)])[::-1].tolist():
            if 3 * largest < gap:
                return None
            self.counts[largest] -= 1
            rest = self.pair(gap - largest, largest)
            self.counts[largest] += 1
            if rest:
                return (largest, *rest)
        return None

    def fill(self, gap: int, parts: int) -> Pattern | None:
        """Lengths of ``parts`` available pieces that sum to ``gap``."""
        if (gap, parts) in self.failed:
            return None
        found = self.single(gap) if parts == 1 else self.pair(gap, gap) if parts == 2 else self.triple(gap)
        if not found:
            self.failed.add((gap, parts))
        return found


def copies_of(pattern: Pattern, counts: np.ndarray) -> int:
    """How often a combination of lengths can be taken from what is available."""
    return min(int(counts[x]) // pattern.count(x) for x in pattern)


def plan(counts: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Combinations of lengths and how many sequences each fills, covering every piece.

    Exact complements of one piece are used up before those of two and then three, as small
    pieces fit where others don't. What has no exact complement goes to the fullest sequence that
    still has room. Of the plans that stop looking for complements after three, two or one pieces,
    the first with the fewest sequences is returned.
    """
    made = [complement_plan(counts, capacity, most) for most in (3, 2, 1)]
    return min(made, key=lambda plans: sum(n for _, n in plans))


def complement_plan(counts: dict[int, int], capacity: int, most: int) -> list[tuple[Pattern, int]]:
    """Exact complements of up to ``most`` pieces, then best fit for the rest."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plans = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    index = ExactComplements(left)
    for parts in range(1, most + 1):
        for length in range(capacity - 1, 0, -1):
            while left[length]:
                left[length] -= 1
                rest = index.fill(capacity - length, parts)
                left[length] += 1
                if not rest:
                    break
                pattern = (length, *rest)
                n = copies_of(pattern, left)
                plans.append((pattern, n))
                np.subtract.at(left, list(pattern), n)
    return plans + best_fit([(int(k), int(left[k])) for k in np.flatnonzero(left)], capacity)


def best_fit(residue: list[tuple[int, int]], capacity: int) -> list[tuple[Pattern, int]]:
    """Best-fit decreasing over counted lengths: equal sequences are filled in one step."""
    open_by_gap: dict[int, list[tuple[Pattern, int]]] = {}
    for length, n in sorted(residue, reverse=True):
        while n:
            gap = min((g for g in open_by_gap if g >= length), default=None)
            if gap is None:
                # As many copies side by side as a sequence takes.
                each = min(n, capacity // length)
                pattern, made = (length,) * each, n // each
                n -= made * each
            else:
                before, there = open_by_gap[gap].pop()
                made = min(n, there)
                if there > made:
                    open_by_gap[gap].append((before, there - made))
                if not open_by_gap[gap]:
                    del open_by_gap[gap]
                pattern, n = (*before, length), n - made
            open_by_gap.setdefault(capacity - sum(pattern), []).append((pattern, made))
    return [x for group in open_by_gap.values() for x in group]


def places(plans: list[tuple[Pattern, int]]) -> list[tuple[int, int, int, int, int]]:
    """Ranges of ranks per length: (length, first rank, end rank, first sequence, offset)."""
    used: dict[int, int] = {}
    found, sequence = [], 0
    for pattern, n in plans:
        offset = 0
        for length in pattern:
            rank = used.get(length, 0)
            found.append((length, rank, rank + n, sequence, offset))
            used[length] = rank + n
            offset += length
        sequence += n
    return found


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Pieces are laid gapless from offset 0 into as few sequences as the plan finds. Every row is
    placed once, repeated rows too; an empty table stays empty. Other columns stay, but those
    named ``sequence_id`` or ``offset`` are replaced.
    """
    spark = pieces.sparkSession
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = checkpointed(
        pieces.select(F.struct(*kept).alias("row"), F.col(length).cast("long").alias("length"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    counts = {r.length: r["count"] for r in rows.groupBy("length").count().collect()}
    ranges = spark.createDataFrame(
        places(plan(counts, capacity)), "of long, first long, end long, sequence long, offset long"
    )
    shards = max(1, sum(counts.values()) // RANKED_TOGETHER)
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    before = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = rows.groupBy("length", "shard").count().select(
        "length", "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base")
    )
    within = Window.partitionBy("length", "shard").orderBy("id")
    ranked = rows.withColumn("rank", F.row_number().over(within) - 1).join(bases, ["length", "shard"])
    rank = F.col("rank") + F.col("base")
    placed = ranked.join(
        F.broadcast(ranges), (F.col("length") == F.col("of")) & (rank >= F.col("first")) & (rank < F.col("end"))
    )
    return placed.select(
        "row.*", (F.col("sequence") + rank - F.col("first")).alias("sequence_id"), F.col("offset")
    )


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from packed pieces that still hold their ``ids``."""
    inside = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(inside, F.lit(b""), lambda done, piece: F.concat(done, piece["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def packed_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Place of every piece of the documents in sequences of ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``sequence_id``, ``offset`` and ``ids_crc32``,
    the CRC-32 of the piece's ids, by which a written sequence can be verified.
    """
    pieces = token_pieces(docs.select("doc_id", "text"), tokenizer, capacity, end_id)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in sequences of 1024."""
    return packed_pieces(documents(spark, data_dir), tokenizer_path())
