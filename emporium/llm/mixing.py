"""Mix sources to target weights, in whole numbers of equal blocks of words.

Sources get blocks by Sainte-Lague apportionment: one after the other, each block goes to the
source with the highest quotient of its target and 1, 3, 5, ... by the blocks it has. The blocks
of a source are apportioned to its shards in the same way, by their words. Each shard lays its
documents end to end in an order that the seed decides and takes blocks from the start, going
round again where the quota exceeds what is there. Texts stay where they are meanwhile: what a
shard takes is told by its last document, and the shards' ends are sent to the texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.texts import WORD, documents, stored

#: Words in a block, and documents that a shard holds on average.
BLOCK_WORDS = 16
SHARD_DOCS = 2_000


def capped_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight, but no more than ``most`` times its size to any source.

    What a capped source can't take is shared again by weight among the others, until none is
    above its cap. If all are capped, the targets sum to less than ``total``.
    """
    targets, open_sources, left = [0.0] * len(sizes), list(range(len(sizes))), float(total)
    while open_sources:
        weight = sum(weights[i] for i in open_sources)
        above = [i for i in open_sources if left * weights[i] / weight > most * sizes[i]] if weight else open_sources
        for i in above:
            targets[i] = float(most * sizes[i]) if weight else 0.0
        if not above:
            for i in open_sources:
                targets[i] = left * weights[i] / weight
            break
        left -= sum(targets[i] for i in above)
        open_sources = [i for i in open_sources if i not in set(above)]
    return targets


def sainte_lague(claims: Sequence[float], seats: int) -> list[int]:
    """Seats per claim by highest quotients claim / (2 * seats held + 1); the first wins a tie.

    Rounding each claim's proportional share is off by a few seats at most. These are then given
    to the highest next quotients, or taken from the lowest last ones.
    """
    whole = sum(claims)
    if not whole:
        return [0] * len(claims)
    held = [int(claim * seats / whole + 0.5) for claim in claims]
    while (missing := seats - sum(held)) > 0:
        held[max(range(len(held)), key=lambda i: (claims[i] / (2 * held[i] + 1), -i))] += 1
    while missing < 0:
        held[min((i for i in range(len(held)) if held[i]), key=lambda i: (claims[i] / (2 * held[i] - 1), -i))] -= 1
        missing += 1
    return held


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    total_share: float = 1.5,
    most_passes: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = 11,
    keep: Sequence[str] | None = None,
    into: str = "mix",
) -> DataFrame:
    """Add a struct column ``into`` that tells how many words a training mix takes from each document.

    Sources by name, null last, weigh ``weights`` in turn, repeating, and share ``total_share``
    of all words; none gets more than ``most_passes`` times its size. The struct holds
    ``size`` (words, null text: 0), ``source_size``, the source's ``target`` and ``taken``, counting
    repeats. The columns in ``keep``, by default all, and repeated rows stay. A document is taken whole, cut at one block border
    in each shard, and never more than ``most_passes`` times. Only one number per source passes
    the driver, as the weights do. Reruns agree; equal rows may swap their ``taken``.
    """
    spark = docs.sparkSession
    kept = [c for c in (docs.columns if keep is None else keep) if c != into]
    sized = stored(
        docs.select(
            F.struct(*kept).alias("row"),
            F.monotonically_increasing_id().alias("number"),
            F.col(doc_id).alias("doc_id"),
            F.col(source).alias("source"),
            F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        )
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r["size"] for r in totals]
    weigh = [weights[i % len(weights)] for i in range(len(totals))]
    targets = capped_targets(sizes, weigh, total_share * sum(sizes), most_passes)
    quotas = sainte_lague(targets, round(sum(targets) / BLOCK_WORDS))
    plan = spark.createDataFrame(
        [
            (r.source, r["size"], target, quota, 1 + r.n // SHARD_DOCS)
            for r, target, quota in zip(totals, targets, quotas, strict=True)
        ],
        "of string, source_size long, target double, quota long, shards long",
    )
    order = F.xxhash64("doc_id", "size", F.lit(seed))
    placed = (
        sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of"))).drop("of")
        .withColumn("order", order).withColumn("shard", F.pmod(F.xxhash64("order"), F.col("shards")))
    )
    ends = shard_ends(placed).withColumnsRenamed({"source": "of", "shard": "part"})
    laid = placed.join(F.broadcast(ends), F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("part")))
    place, last = place_in_shard(), F.col("end.place")
    rest = F.when(place < last, F.col("size")).when(place == last, F.col("end.rest")).otherwise(0)
    taken = F.least(F.col("passes") * F.col("size") + rest, most_passes * F.col("size"))
    return laid.select("row.*", F.struct("size", "source_size", "target", taken.alias("taken")).alias(into))


def mixed_documents(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mix itself: each row as often as the mix takes its words, to the nearest whole number.

    Takes the options of ``mix_sources``. Documents without words go.
    """
    counted = mix_sources(docs, text=text, into="_mix", **options)
    copies = F.when(F.col("_mix.size") > 0, F.round(F.col("_mix.taken") / F.col("_mix.size")).cast("int")).otherwise(0)
    return counted.where(copies > 0).withColumn("_mix", F.explode(F.sequence(F.lit(1), copies))).drop("_mix")


def shard_quotas(placed: DataFrame) -> DataFrame:
    """Per source and shard: full ``passes`` over its words and ``extra`` words from its start.

    Shards of a source are drawn by hash and so of like size: after rounding, the source's quota
    is met by one block more or less from those with the highest next or lowest last quotients.
    """
    shards = placed.groupBy("source", "shard").agg(
        F.sum("size").alias("words"), F.first("source_size").alias("source_size"), F.first("quota").alias("quota")
    )
    share = F.coalesce(F.try_divide(F.col("quota") * F.col("words"), F.col("source_size")), F.lit(0))
    rounded = shards.withColumn("blocks", F.floor(share + 0.5))
    missing = F.col("quota") - F.sum("blocks").over(Window.partitionBy("source"))
    quotient = F.col("words") / (2 * F.col("blocks") + F.signum("missing"))
    ranked = rounded.withColumn("missing", missing).withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("source").orderBy(-F.signum("missing") * quotient, "shard")),
    )
    blocks = F.col("blocks") + F.when(F.col("rank") <= F.abs("missing"), F.signum("missing")).otherwise(0)
    taken = F.greatest(blocks, F.lit(0)).cast("long") * BLOCK_WORDS
    passes = F.when(F.col("words") > 0, F.floor(taken / F.col("words"))).otherwise(0)
    return ranked.select("source", "shard", passes.alias("passes"), (taken - passes * F.col("words")).alias("extra"))


def place_in_shard() -> Column:
    """What orders the documents of a shard; the row's number tells equal ones apart."""
    return F.struct("order", "doc_id", "size", "number")


def shard_ends(placed: DataFrame) -> DataFrame:
    """Per source and shard: ``passes``, and the ``end`` of the extra words, null without any.

    ``end`` holds the ``place`` of the last document that they reach and the ``rest`` of them
    that falls to it. There is one row for some ``SHARD_DOCS`` documents.
    """
    shard = ["source", "shard"]
    within = Window.partitionBy(*shard).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    laid = placed.select(*shard, "size", place_in_shard().alias("place"))
    laid = laid.withColumn("before", F.sum("size").over(within) - F.col("size"))
    quotas = shard_quotas(placed).withColumnsRenamed({"source": "of", "shard": "part"})
    laid = laid.join(quotas, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("part")))
    left = F.col("extra") - F.col("before")
    reached = F.when(left > 0, F.struct("place", F.least(left, F.col("size")).alias("rest")))
    return laid.groupBy(*shard).agg(F.first("passes").alias("passes"), F.max(reached).alias("end"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that the standard mix takes, beside its source's size and target."""
    return mix_sources(documents(spark, data_dir), keep=["doc_id"]).select("doc_id", "mix.*")
