"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.texts import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node that it can reach.

    ``links`` has two bigint columns ``a`` and ``b``; loops, repeated and reversed links are fine,
    links with a null end are left out. Returns ``node`` and ``root`` for each node that has a
    link to another one, except for the roots themselves.

    Each step links every node's larger neighbours to its smallest one, then does the same for
    the smaller neighbours. Stars remain, after about as many steps as the logarithm of the
    longest path.
    """
    a, b = F.col("a"), F.col("b")
    edges = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    edges, seen = checkpointed(edges), None
    while True:
        shape = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first()
        if shape == seen:
            return edges.select(a.alias("node"), b.alias("root"))
        seen = shape
        both = edges.union(edges.select(b.alias("a"), a.alias("b")))
        smallest = both.groupBy(a.alias("of")).agg(F.min("b").alias("b")).select("of", F.least("of", "b").alias("low"))
        larger = both.join(smallest, a == F.col("of")).where(b > a).select(b.alias("a"), F.col("low").alias("b"))
        larger = larger.distinct()
        smallest = larger.groupBy(a.alias("of")).agg(F.min("b").alias("low"))
        smaller = larger.join(smallest, a == F.col("of")).select(b.alias("a"), F.col("low").alias("b"))
        edges = checkpointed(
            smaller.union(smallest.select(F.col("of").alias("a"), F.col("low").alias("b"))).where(a != b).distinct()
        )
