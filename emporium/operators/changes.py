"""What changed between two versions of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Doubles are means of sums whose order may differ between runs.
TOLERANCE = 1e-9


def same_value(a: Column, b: Column, kind: T.DataType) -> Column:
    """Whether two values are equal; null equals only null, doubles may differ in their last digits."""
    if not isinstance(kind, (T.DoubleType, T.FloatType)):
        return a.eqNullSafe(b)
    close = F.abs(a - b) <= TOLERANCE * F.greatest(F.abs(a), F.abs(b))
    return a.eqNullSafe(b) | F.coalesce(close, F.lit(False))


def row_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row with the number of added, removed, changed and unchanged rows, matched by ``key``.

    Both tables have each key once. Columns that only one of them has make every row a changed one.
    """
    old = before.select(F.col(key).alias("old_key"), F.struct(*before.columns).alias("old"))
    new = after.select(F.col(key).alias("new_key"), F.struct(*after.columns).alias("new"))
    both = old.join(new, F.col("old_key").eqNullSafe(F.col("new_key")), "full")
    kinds = {f.name: f.dataType for f in after.schema}
    same = F.lit(set(before.columns) == set(after.columns))
    for name in (c for c in before.columns if c in kinds and c != key):
        same &= same_value(F.col("old")[name], F.col("new")[name], kinds[name])
    kept = F.col("old").isNotNull() & F.col("new").isNotNull()
    return both.agg(
        F.count_if(F.col("old").isNull()).alias("added_rows"),
        F.count_if(F.col("new").isNull()).alias("removed_rows"),
        F.count_if(kept & ~same).alias("changed_rows"),
        F.count_if(kept & same).alias("unchanged_rows"),
    )
