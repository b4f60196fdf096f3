"""Reading the raw marketplace exports.

Each export is one Parquet dataset ``<data_dir>/<table>.parquet``, a file or a folder of files.
Columns are bound by name to the declared types (``schemas.RAW_SCHEMAS``). A missing column is an
error at once; a value that the declared type can't hold exactly fails the job that reads it.
Only the columns a plan uses are read: Catalyst prunes the projection down to the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.schemas import RAW_SCHEMAS, RAW_TABLES

# Wide enough for any amount or count written as text.
TEXT_NUMBER = T.DecimalType(38, 12)


def exact_cast(col: Column, source: T.DataType, target: T.DataType, name: str) -> Column:
    """``col`` as ``target``; a value that would change or get lost on the way is an error."""
    if isinstance(target, T.StringType):
        return col.cast(target)
    value = col.try_cast(target)
    fits = value.isNotNull()
    if isinstance(target, T.NumericType):
        written = col.try_cast(TEXT_NUMBER) if isinstance(source, T.StringType) else col
        fits = fits & (value.cast(TEXT_NUMBER if isinstance(source, T.StringType) else source) == written)
    elif not isinstance(source, T.StringType):
        fits = fits & (value.cast(source) == col)
    problem = F.concat(F.lit(f"{name} must be {target.simpleString()}, found "), col.cast("string"))
    return F.when(col.isNull() | F.coalesce(fits, F.lit(False)), value).otherwise(
        F.raise_error(problem).cast(target)
    )


def bind_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name, in schema order, as their declared types."""
    # A byte-order mark at the start of a CSV header sticks to the first column name.
    present = {c.lstrip("﻿").strip().lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"missing columns {missing}; found {df.columns}")
    cols = []
    for field in schema.fields:
        source = present[field.name.lower()]
        col, stored = F.col(f"`{source}`"), df.schema[source].dataType
        if stored != field.dataType:
            col = exact_cast(col, stored, field.dataType, field.name)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


# Columns of single-file exports as last found, with the file's modification time and size.
_FOUND_COLUMNS: dict[str, tuple[tuple[int, int], T.StructType]] = {}


def open_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet dataset with the columns it carries.

    Finding them out takes a Spark job, so for a single file they are remembered until it changes.
    """
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place)
    if not status.isFile():
        return spark.read.parquet(path)
    version = (status.getModificationTime(), status.getLen())
    if _FOUND_COLUMNS.get(path, (None,))[0] != version:
        _FOUND_COLUMNS[path] = (version, spark.read.parquet(path).schema)
    return spark.read.schema(_FOUND_COLUMNS[path][1]).parquet(path)


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One raw export as a DataFrame with its declared columns and types."""
    return bind_by_name(open_parquet(spark, table_path(data_dir, table)), RAW_SCHEMAS[table])


def export_files(spark: SparkSession, *sources: str) -> DataFrame:
    """``path``, ``modified_at`` and ``size`` of every file in the given files, folders or patterns.

    Only the listing is read, not the files.
    """
    return spark.read.format("binaryFile").load(list(sources)).select(
        "path", F.col("modificationTime").alias("modified_at"), F.col("length").alias("size")
    )


def export_version(spark: SparkSession, data_dir: str, tables: tuple[str, ...]) -> str:
    """A name for the present contents of some exports; delivering any of them anew changes it."""
    files = export_files(spark, *[table_path(data_dir, t) for t in tables])
    found = files.agg(F.bit_xor(F.xxhash64("path", "modified_at", "size")), F.count(F.lit(1))).first()
    return f"{found[0] & (1 << 64) - 1:016x}_{found[1]}"


class RawTables(Mapping):
    """The raw exports by name, each opened only when first asked for."""

    def __init__(self, spark: SparkSession, data_dir: str, tables: tuple[str, ...] = RAW_TABLES):
        self._spark = spark
        self._data_dir = data_dir
        self._tables = tables
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            raise KeyError(table)
        if table not in self._opened:
            self._opened[table] = read_raw(self._spark, self._data_dir, table)
        return self._opened[table]

    def __iter__(self):
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)


def read_raw_tables(
    spark: SparkSession, data_dir: str, tables: tuple[str, ...] = RAW_TABLES
) -> RawTables:
    """The raw exports by name. Reading is lazy: nothing is scanned until an action runs."""
    return RawTables(spark, data_dir, tables)
