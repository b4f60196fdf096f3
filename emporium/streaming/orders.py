"""Structured Streaming over the order export: landing each order once, running daily revenue,
and hourly order counts that discard rows arriving too late.

Orders arrive as Parquet files in a folder; the stream reads new files as they land (in
arrival order) and keeps its progress under the shared folder, in a place of its own for each
source. A later run over the same source goes on where the last one stopped, so a restart neither
loses nor double-counts rows. If a file that was read before has since been replaced or removed, the
run starts over, so that the results are those of the files as they are now.

Deduplicating the order stream keeps one state entry per order id in the state store (no
watermark: a copy may arrive any time later and must still be recognised). The state is spread
over the shuffle partitions by order id; on a cluster it belongs in the RocksDB state store,
which keeps it off the JVM heap (see ``prefer_rocksdb_state``).
"""

from __future__ import annotations

import hashlib
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.exprs import instant_as_wall_clock, wall_clock_as_instant
from emporium.operators import marts, rollups, staging
from emporium.schemas import RAW_SCHEMAS
from emporium.session import path_exists, state_path
from emporium.sources.raw import export_files, read_raw_tables
from emporium.sources.store import register_folder, store_table

STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_PROVIDER_SUFFIX = "HDFSBackedStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session already chose a provider."""
    current = spark.conf.get(STATE_PROVIDER_CONF, None)
    if current is None or current.endswith(DEFAULT_PROVIDER_SUFFIX):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def order_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw order export as a stream of the files landing in the folder or matching the pattern."""
    reader = spark.readStream.schema(RAW_SCHEMAS["shop_orders"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def order_export(data_dir: str) -> str:
    """Pattern for the order export, which may be one file or a folder of files."""
    return f"{data_dir.rstrip('/')}/shop_orders.{{parquet}}"


def progress_path(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where a job keeps its progress and results over the order export in ``data_dir``.

    A stream knows files by their path and never reads one twice. So the files that a job has met are
    noted with their time and size; if one differs now or is gone, the job gets a fresh folder. Files
    that arrive during a run are noted by the next one.
    """
    home = state_path(spark, "streams", job, hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16])
    present = export_files(spark, order_export(data_dir))
    edition = 0
    if path_exists(spark, f"{home}/files"):
        noted = spark.read.parquet(f"{home}/files")
        edition = noted.agg(F.max("edition")).first()[0]
        noted = noted.where(F.col("edition") == edition).drop("edition", "noted")
        if noted.exceptAll(present).isEmpty():
            present = present.join(noted, "path", "left_anti")
        else:
            edition += 1
    if not present.isEmpty():
        present.write.parquet(f"{home}/files/edition={edition}/noted={time.time_ns()}")
    return f"{home}/edition-{edition}"


def distinct_order_stream(orders: DataFrame) -> DataFrame:
    """The stream with each order id passed on once, however often or late it arrives."""
    return orders.dropDuplicates(["order_id"])


def land_orders(orders: DataFrame, sink_path: str, checkpoint: str):
    """Append each new order once to the Parquet folder ``sink_path``; returns the query.

    The file sink commits each micro-batch in its own log, so a batch replayed after a stop is
    not written twice.
    """
    return (
        distinct_order_stream(orders)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def daily_revenue_stream(
    orders: DataFrame, pay: DataFrame, freight: DataFrame, rev: DataFrame
) -> DataFrame:
    """Running delivered revenue per purchase date over the order stream.

    Each order counts once (stateful dedup on ``order_id``) and in its purchase date however
    late it arrives. Payments, lines and reviews are complete tables joined to each micro-batch.
    """
    stg = staging.stg_orders(distinct_order_stream(orders))
    fct = marts.fct_orders_from_rollups(stg, pay, freight, rev)
    return marts.fct_daily_revenue(fct)


def snapshot_rollups(
    spark: SparkSession, raw: dict[str, DataFrame], database: str, prefix: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Store the per-order rollups of the complete tables once, bucketed by order id.

    Every micro-batch joins to them; storing them means each batch reads the rollups instead of
    re-aggregating the full payment, line and review tables.
    """
    parts = {
        "payments": rollups.payments_by_order(staging.stg_order_payments(raw["order_payments"])),
        "freight": rollups.freight_by_order(staging.stg_order_items(raw["order_items"])),
        "reviews": rollups.reviews_by_order(staging.stg_order_reviews(raw["order_reviews"])),
    }
    with ThreadPoolExecutor(max_workers=len(parts)) as pool:
        futures = {
            k: pool.submit(store_table, df, f"{prefix}_{k}", database, "order_id")
            for k, df in parts.items()
        }
        stored = {k: f.result() for k, f in futures.items()}
    return stored["payments"], stored["freight"], stored["reviews"]


def write_results(results: DataFrame, mode: str, folder: str, checkpoint: str):
    """Store each micro-batch's results in a folder of its own; returns the query.

    A batch that is repeated after a stop is written again, later than before.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{folder}/batch={batch_id}/written={time.time_ns()}")

    return (
        results.writeStream.outputMode(mode)
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def latest_results(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """For each key the row that was stored last."""
    rows = spark.read.parquet(folder)
    others = [c for c in rows.columns if c not in (*keys, "batch", "written")]
    last = F.max_by(F.struct(*others), F.struct("batch", "written")).alias("last")
    return rows.groupBy(*keys).agg(last).select(*keys, "last.*")


def run_daily_revenue(
    orders: DataFrame, pay: DataFrame, freight: DataFrame, rev: DataFrame, folder: str, checkpoint: str
):
    """Keep the daily revenue of all orders seen so far in ``folder``; returns the query.

    A micro-batch stores only the dates that it changes.
    """
    return write_results(daily_revenue_stream(orders, pay, freight, rev), "update", folder, checkpoint)


def hourly_orders_stream(orders: DataFrame, allowed_lateness: str = "1 day") -> DataFrame:
    """Distinct orders per purchase hour; rows whose purchase time is older than the watermark
    (latest purchase time seen minus ``allowed_lateness``) are discarded.

    Deduplication and the hourly counts both keep state only within the watermark.
    """
    return (
        orders.select(
            "order_id", wall_clock_as_instant("order_purchase_timestamp").alias("event_at")
        )
        .withWatermark("event_at", allowed_lateness)
        .dropDuplicatesWithinWatermark(["order_id"])
        .groupBy(F.window("event_at", "1 hour").alias("hour"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .select(instant_as_wall_clock("hour.start").alias("hour_start"), "orders")
    )


def hourly_orders(
    spark: SparkSession,
    source: str,
    state: str,
    max_files_per_trigger: int | None = None,
    allowed_lateness: str = "1 day",
) -> DataFrame:
    """Consume what has arrived in ``source`` and return the orders per purchase hour.

    ``state`` is the folder that keeps progress and counts; a later call goes on from there.
    """
    counts = hourly_orders_stream(order_stream(spark, source, max_files_per_trigger), allowed_lateness)
    write_results(counts, "update", f"{state}/hours", f"{state}/checkpoint").awaitTermination()
    return latest_results(spark, f"{state}/hours", ["hour_start"])


# ---- reference SQL (over the whole export read at once) --------------------------------------

STREAMING_ORDER_DEDUP_SQL = "SELECT DISTINCT * FROM shop_orders"

# ---- jobs ------------------------------------------------------------------------------------

DATABASE = "emporium"


def streaming_order_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the order stream into the table ``landed_orders`` holding each order once."""
    prefer_rocksdb_state(spark)
    state = progress_path(spark, "order_landing", data_dir)
    land_orders(order_stream(spark, order_export(data_dir)), f"{state}/orders", f"{state}/checkpoint").awaitTermination()
    # The sink's commit log decides which files belong to the table, so files of a micro-batch
    # that was interrupted and replayed are never read twice.
    return register_folder(spark, f"{state}/orders", "landed_orders", DATABASE)


def streaming_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily delivered revenue kept current from the order stream; returns the stored result."""
    prefer_rocksdb_state(spark)
    state = progress_path(spark, "daily_revenue", data_dir)
    raw = read_raw_tables(spark, data_dir, ("order_payments", "order_items", "order_reviews"))
    rollups_by_order = snapshot_rollups(spark, raw, DATABASE, "stream_rollup")
    orders = order_stream(spark, order_export(data_dir))
    run_daily_revenue(orders, *rollups_by_order, f"{state}/days", f"{state}/checkpoint").awaitTermination()
    return store_table(latest_results(spark, f"{state}/days", ["order_date"]), "streaming_daily_revenue", DATABASE)
