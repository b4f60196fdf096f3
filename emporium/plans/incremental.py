"""Incremental maintenance of the stored order fact.

Raw rows arrive in batches (any split of the orders, payments, lines and reviews). For each
batch the orders it touches are recomputed from the full history of raw rows for those orders
and merged into the stored fact by ``order_id``: matched orders are replaced, new ones inserted.
Because touched orders are recomputed from history rather than patched, the stored fact equals a
full rebuild over all rows seen so far, whatever the split.

State, all under the shared folder:
    raw history   one folder per applied batch and table, each written once to a fresh path
                  and partitioned by the same key bucket, so a batch reads only the history
                  of the buckets it touches
    batch log     the applied batch ids with their history folders; written last, so a batch
                  interrupted before its log entry is simply applied again
    fact          the stored table, partitioned by a hash bucket of ``order_id``; a merge
                  rewrites only the buckets holding touched orders

Applying a batch already in the log changes nothing, and a new instance over the same state
resumes after the last logged batch.
"""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.operators import marts, staging
from emporium.schemas import RAW_SCHEMAS
from emporium.session import ensure_checkpoint_dir, state_path
from emporium.sources.raw import bind_by_name
from emporium.sources.store import (
    KEY_BUCKET,
    key_bucket,
    merge_into_bucketed_table,
    read_stored,
    spread_by,
    store_table,
    table_exists,
)

SAFE_BATCH_ID = re.compile(r"[A-Za-z0-9._-]+")

# The raw tables the order fact is built from.
FACT_INPUTS = ("shop_orders", "order_payments", "order_items", "order_reviews")

LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("path", T.StringType()),
    ]
)


class IncrementalOrderFact:
    """The order fact kept current by merging batches of raw rows."""

    def __init__(
        self,
        spark: SparkSession,
        name: str = "fct_orders_incremental",
        database: str = "emporium",
        buckets: int | None = None,
    ):
        """``buckets`` hash buckets of ``order_id`` partition the stored fact (default: the
        session's shuffle partitions); a batch rewrites only the buckets it touches."""
        self.spark = spark
        self.name = name
        self.database = database
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.log_name = f"{name}_batch_log"
        self.history_root = state_path(spark, "incremental", database, name, "history")

    # ---- state ------------------------------------------------------------------------------

    def _log(self) -> DataFrame:
        """The batch log, made before anything else is stored; rows are only ever added to it."""
        if not table_exists(self.spark, self.log_name, self.database):
            if table_exists(self.spark, self.name, self.database):
                raise RuntimeError(f"{self.name} has lost its batch log {self.log_name}; rebuild it under a new name")
            store_table(self.spark.createDataFrame([], LOG_SCHEMA), self.log_name, self.database)
        return read_stored(self.spark, self.log_name, self.database)

    def _log_rows(self) -> list:
        """The batch log: one small row per applied batch and table."""
        return self._log().collect()

    def applied_batches(self) -> set[str]:
        """Ids of the batches already merged."""
        return {r.batch_id for r in self._log_rows()}

    def _history(
        self, table: str, log_rows: list, extra_paths: list[str], buckets: list[int]
    ) -> DataFrame:
        """All rows of ``table`` from committed batches (plus ``extra_paths``) in the given key
        buckets. The history is one dataset partitioned by batch, attempt and key bucket, so
        both selections are partition filters and only the matching folders are read."""
        paths = [r.path for r in log_rows if r.table_name == table] + extra_paths
        if not paths:
            return self.spark.createDataFrame([], RAW_SCHEMAS[table])
        wanted = [p.rsplit("/batch=", 1)[1].replace("/attempt=", "|") for p in paths]
        schema = T.StructType(
            RAW_SCHEMAS[table].fields
            + [
                T.StructField("batch", T.StringType()),
                T.StructField("attempt", T.StringType()),
                T.StructField(KEY_BUCKET, T.IntegerType()),
            ]
        )
        base = f"{self.history_root}/{table}"
        rows = (
            self.spark.read.option("basePath", base)
            .schema(schema)
            .parquet(f"{base}/batch=*/attempt=*")
        )
        return rows.where(
            F.concat_ws("|", "batch", "attempt").isin(wanted) & F.col(KEY_BUCKET).isin(buckets)
        ).drop("batch", "attempt", KEY_BUCKET)

    def table(self) -> DataFrame:
        return read_stored(self.spark, self.name, self.database).drop(KEY_BUCKET)

    # ---- merging ----------------------------------------------------------------------------

    def apply(self, batch_id: str, batch: dict[str, DataFrame]) -> DataFrame:
        """Merge one batch of raw rows (any subset of the four inputs) into the stored fact."""
        if not SAFE_BATCH_ID.fullmatch(batch_id):
            raise ValueError(f"batch ids use letters, digits, '.', '_' and '-': {batch_id!r}")
        log_rows = self._log_rows()
        if batch_id in {r.batch_id for r in log_rows}:
            return self.table()
        attempt = uuid.uuid4().hex[:12]
        new_paths = {
            table: f"{self.history_root}/{table}/batch={batch_id}/attempt={attempt}"
            for table in FACT_INPUTS
            if table in batch
        }
        # The batch's tables are written side by side to fresh folders, partitioned by the
        # order's key bucket like the fact itself.
        with ThreadPoolExecutor(max_workers=max(1, len(new_paths))) as pool:
            writes = [
                pool.submit(self._write_history, batch[t], t, path)
                for t, path in new_paths.items()
            ]
            for write in writes:
                write.result()

        ensure_checkpoint_dir(self.spark)
        # Checkpointed to the shared folder: both are read several times below, and a lost
        # executor then recomputes from here rather than from the whole history.
        touched = self._touched_orders(new_paths).checkpoint()
        # At most ``buckets`` small integers reach the driver.
        buckets = sorted(
            r[0]
            for r in touched.select(key_bucket("order_id", self.buckets)).distinct().collect()
        )
        history = {
            t: self._history(t, log_rows, [new_paths[t]] if t in new_paths else [], buckets).join(
                touched, "order_id", "left_semi"
            )
            for t in FACT_INPUTS
        }
        recomputed = marts.fct_orders(
            staging.stg_orders(history["shop_orders"]),
            staging.stg_order_payments(history["order_payments"]),
            staging.stg_order_items(history["order_items"]),
            staging.stg_order_reviews(history["order_reviews"]),
        ).checkpoint()
        merge_into_bucketed_table(recomputed, self.name, "order_id", self.buckets, self.database)

        entries = self.spark.createDataFrame(
            [(batch_id, t, p) for t, p in new_paths.items()], LOG_SCHEMA
        )
        entries.coalesce(1).write.insertInto(f"`{self.database}`.`{self.log_name}`")
        return self.table()

    def _write_history(self, rows: DataFrame, table: str, path: str) -> None:
        (
            spread_by(
                bind_by_name(rows, RAW_SCHEMAS[table]).withColumn(
                    KEY_BUCKET, key_bucket("order_id", self.buckets)
                ),
                KEY_BUCKET,
            )
            .write.partitionBy(KEY_BUCKET)
            .parquet(path)
        )

    def _touched_orders(self, new_paths: dict[str, str]) -> DataFrame:
        ids = [
            self.spark.read.schema(RAW_SCHEMAS[t]).parquet(p).select("order_id")
            for t, p in new_paths.items()
        ]
        if not ids:
            return self.spark.createDataFrame([], "order_id string")
        out = ids[0]
        for part in ids[1:]:
            out = out.unionByName(part)
        return out.where(F.col("order_id").isNotNull()).distinct()
