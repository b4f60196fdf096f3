"""Streaming jobs: results equal the batch models, restarts neither lose nor repeat rows, and the
watermarked counts discard rows that arrive too late."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from compare import assert_matches_sql, assert_same_rows, spark_rows
from emporium.sources.raw import read_raw_tables
from emporium.streaming import orders as so

DISTINCT_ORDERS_SQL = "SELECT DISTINCT * FROM shop_orders"


def _split_orders(data_dir: str, parts: int) -> tuple[str, list[str]]:
    """Copy the order export, in stored order, into ``parts`` files of a staging folder."""
    table = pq.read_table(os.path.join(data_dir, "shop_orders.parquet"))
    staging = tempfile.mkdtemp(prefix="emporium-orders-")
    size = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(staging, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        files.append(path)
    return staging, files


def _landing(files: list[str]) -> str:
    folder = tempfile.mkdtemp(prefix="emporium-landing-")
    for f in files:
        os.link(f, os.path.join(folder, os.path.basename(f)))
    return folder


def test_order_dedup_job(spark, duck_cache, odd_dir):
    landed = so.streaming_order_dedup(spark, odd_dir)
    assert_matches_sql(landed, duck_cache(odd_dir), DISTINCT_ORDERS_SQL, "landed orders")


def test_daily_revenue_job(spark, duck_cache, odd_dir):
    daily = so.streaming_daily_revenue(spark, odd_dir)
    assert_matches_sql(daily, duck_cache(odd_dir), "SELECT * FROM fct_daily_revenue", "streamed daily")


def test_landing_restarts_without_duplicates_or_losses(spark, duck_cache, odd_dir):
    _, files = _split_orders(odd_dir, 4)
    source = _landing(files[:2])
    run = tempfile.mkdtemp(prefix="emporium-run-")
    sink, checkpoint = f"{run}/orders", f"{run}/checkpoint"
    so.land_orders(so.order_stream(spark, source, max_files_per_trigger=1), sink, checkpoint).awaitTermination()
    first = spark.read.parquet(sink).count()
    for f in files[2:]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    so.land_orders(so.order_stream(spark, source, max_files_per_trigger=1), sink, checkpoint).awaitTermination()
    landed = spark.read.parquet(sink)
    assert landed.count() >= first
    assert_matches_sql(landed, duck_cache(odd_dir), DISTINCT_ORDERS_SQL, "after restart")


def test_daily_revenue_restarts(spark, duck_cache, odd_dir):
    _, files = _split_orders(odd_dir, 3)
    source = _landing(files[:1])
    checkpoint = tempfile.mkdtemp(prefix="emporium-ck-")
    raw = read_raw_tables(spark, odd_dir, ("order_payments", "order_items", "order_reviews"))
    pay, freight, rev = so.snapshot_rollups(spark, raw, "emporium", "restart_rollup")
    for step in (1, 2):
        orders = so.order_stream(spark, source, max_files_per_trigger=1)
        so.run_daily_revenue(orders, pay, freight, rev, f"{checkpoint}/days", f"{checkpoint}/progress").awaitTermination()
        if step == 1:
            for f in files[1:]:
                os.link(f, os.path.join(source, os.path.basename(f)))
    stored = so.latest_results(spark, f"{checkpoint}/days", ["order_date"])
    assert_matches_sql(stored, duck_cache(odd_dir), "SELECT * FROM fct_daily_revenue", "restarted daily")


def test_jobs_read_folders_and_go_on_where_they_stopped(spark, duck_cache, odd_dir):
    _, files = _split_orders(odd_dir, 3)
    data_dir = tempfile.mkdtemp(prefix="emporium-export-")
    for table in ("order_payments", "order_items", "order_reviews"):
        os.symlink(os.path.join(odd_dir, f"{table}.parquet"), os.path.join(data_dir, f"{table}.parquet"))
    folder = os.path.join(data_dir, "shop_orders.parquet")
    os.mkdir(folder)
    for arrived in (files[:1], files[1:], []):
        for f in arrived:
            os.link(f, os.path.join(folder, os.path.basename(f)))
        landed, daily = so.streaming_order_dedup(spark, data_dir), so.streaming_daily_revenue(spark, data_dir)
        assert landed.count() == landed.select("order_id").distinct().count() > 0
    assert_matches_sql(landed, duck_cache(odd_dir), DISTINCT_ORDERS_SQL, "landed")
    assert_matches_sql(daily, duck_cache(odd_dir), "SELECT * FROM fct_daily_revenue", "daily")


def test_an_export_replaced_in_place_is_read_anew(spark, duck_cache, mid_dir, odd_dir):
    data_dir = tempfile.mkdtemp(prefix="emporium-replaced-")
    for table in ("order_payments", "order_items", "order_reviews"):
        os.symlink(os.path.join(mid_dir, f"{table}.parquet"), os.path.join(data_dir, f"{table}.parquet"))
    export = os.path.join(data_dir, "shop_orders.parquet")
    orders = pq.read_table(os.path.join(mid_dir, "shop_orders.parquet"))
    for rows in (250, orders.num_rows):
        pq.write_table(orders.slice(0, rows), export)
        landed, daily = so.streaming_order_dedup(spark, data_dir), so.streaming_daily_revenue(spark, data_dir)
        assert landed.count() == len(set(orders["order_id"][:rows].to_pylist()))
    assert_matches_sql(landed, duck_cache(mid_dir), DISTINCT_ORDERS_SQL, "landed")
    assert_matches_sql(daily, duck_cache(mid_dir), "SELECT * FROM fct_daily_revenue", "daily")
    assert so.streaming_order_dedup(spark, data_dir).count() == landed.count()


def test_hourly_counts_discard_late_rows(spark):
    folder = tempfile.mkdtemp(prefix="emporium-late-")
    schema = pa.schema(
        [
            ("order_id", pa.string()),
            ("customer_id", pa.string()),
            ("order_status", pa.string()),
            ("order_purchase_timestamp", pa.timestamp("us")),
            ("order_approved_at", pa.timestamp("us")),
            ("order_delivered_carrier_date", pa.timestamp("us")),
            ("order_delivered_customer_date", pa.timestamp("us")),
            ("order_estimated_delivery_date", pa.timestamp("us")),
        ]
    )

    def batch(name, rows, arrival):
        cols = list(zip(*rows))
        arrays = [pa.array(cols[0]), pa.array(cols[1]), pa.array(["created"] * len(rows)),
                  pa.array(cols[2], pa.timestamp("us"))]
        arrays += [pa.array([None] * len(rows), pa.timestamp("us"))] * 3
        arrays += [pa.array(cols[2], pa.timestamp("us"))]
        path = os.path.join(folder, name)
        pq.write_table(pa.Table.from_arrays(arrays, schema=schema), path)
        os.utime(path, (arrival, arrival))  # files are read in order of arrival

    # Made-up orders for the test: the second and third files move the watermark five days on,
    # so the fourth file's order (purchased on the first day) arrives too late and is discarded,
    # and its repeat of an order already counted is not counted twice. With chained stateful
    # steps, rows are judged late against the watermark of the previous micro-batch.
    t0 = dt.datetime(2018, 1, 1, 10, 15)
    day5 = t0 + dt.timedelta(days=5)
    batch("a.parquet", [("o1", "c1", t0), ("o2", "c2", t0 + dt.timedelta(minutes=20))], 1_000_000)
    batch("b.parquet", [("o3", "c3", day5)], 1_000_100)
    batch("c.parquet", [("o5", "c5", day5 + dt.timedelta(hours=1))], 1_000_200)
    batch("d.parquet", [("o4", "c4", t0 + dt.timedelta(minutes=5)), ("o3", "c3", day5)], 1_000_300)
    run = tempfile.mkdtemp(prefix="emporium-run-")
    assert_same_rows(
        spark_rows(so.hourly_orders(spark, folder, run, max_files_per_trigger=1)),
        [
            (dt.datetime(2018, 1, 1, 10), 2),
            (dt.datetime(2018, 1, 6, 10), 1),
            (dt.datetime(2018, 1, 6, 11), 1),
        ],
        "late rows",
    )
