"""Incremental merges of the order fact equal a full rebuild whatever the split of the rows."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from compare import assert_matches_sql
from emporium.plans.incremental import FACT_INPUTS, IncrementalOrderFact
from emporium.sources.raw import read_raw_tables


def _split(raw, parts: int, salt: str):
    """Every raw row goes to exactly one of ``parts`` batches, by a hash of the whole row."""
    batches = []
    for i in range(parts):
        batch = {}
        for t in FACT_INPUTS:
            df = raw[t]
            key = F.pmod(F.xxhash64(F.lit(salt), *[F.col(c) for c in df.columns]), F.lit(parts))
            batch[t] = df.where(key == i)
        batches.append(batch)
    return batches


def test_batches_merge_to_full_rebuild(spark, duck_cache, odd_dir):
    raw = read_raw_tables(spark, odd_dir, FACT_INPUTS)
    fact = IncrementalOrderFact(spark, name=f"inc_{uuid.uuid4().hex[:8]}")
    for i, batch in enumerate(_split(raw, 3, "a")):
        stored = fact.apply(str(i), batch)
    assert_matches_sql(stored, duck_cache(odd_dir), "SELECT * FROM fct_orders", "three batches")


def test_same_batch_twice_and_restart(spark, duck_cache, odd_dir):
    raw = read_raw_tables(spark, odd_dir, FACT_INPUTS)
    name = f"inc_{uuid.uuid4().hex[:8]}"
    batches = _split(raw, 4, "b")
    first = IncrementalOrderFact(spark, name=name)
    first.apply("0", batches[0])
    before = first.table().count()
    first.apply("0", batches[0])
    assert first.table().count() == before
    first.apply("1", batches[1])
    resumed = IncrementalOrderFact(spark, name=name)
    assert resumed.applied_batches() == {"0", "1"}
    for i, batch in enumerate(batches):
        stored = resumed.apply(str(i), batch)
    assert_matches_sql(stored, duck_cache(odd_dir), "SELECT * FROM fct_orders", "after restart")


def test_small_batch_rewrites_only_its_bucket(spark, odd_dir):
    from emporium.sources.store import KEY_BUCKET, read_stored

    raw = read_raw_tables(spark, odd_dir, FACT_INPUTS)
    name = f"inc_{uuid.uuid4().hex[:8]}"
    fact = IncrementalOrderFact(spark, name=name, buckets=8)
    fact.apply("all", {t: raw[t] for t in FACT_INPUTS})

    def files_by_bucket():
        stored = read_stored(spark, name, "emporium")
        rows = stored.select(KEY_BUCKET, F.input_file_name().alias("f")).distinct().collect()
        out: dict[int, set[str]] = {}
        for r in rows:
            out.setdefault(r[KEY_BUCKET], set()).add(r.f)
        return out

    before = files_by_bucket()
    order_id = raw["shop_orders"].where("order_status = 'delivered'").first().order_id
    # A made-up late review for one existing order.
    review = spark.createDataFrame(
        [("made-up-review", order_id, 1, None, None, None, None)],
        raw["order_reviews"].schema,
    )
    fact.apply("late-review", {"order_reviews": review})
    after = files_by_bucket()
    changed = {b for b in before if before[b] != after.get(b)}
    assert len(changed) == 1
    row = fact.table().where(F.col("order_id") == order_id).first()
    assert row.has_review


def test_a_lost_log_is_an_error(spark, odd_dir):
    import pytest

    raw = read_raw_tables(spark, odd_dir, FACT_INPUTS)
    fact = IncrementalOrderFact(spark, name=f"inc_{uuid.uuid4().hex[:8]}")
    fact.apply("0", {"shop_orders": raw["shop_orders"].limit(5)})
    spark.sql(f"DROP TABLE emporium.{fact.log_name}")
    with pytest.raises(RuntimeError):
        fact.apply("1", {"shop_orders": raw["shop_orders"].limit(5)})
