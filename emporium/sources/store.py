"""Loading raw exports into tables and publishing models as views or stored tables.

Stored tables live under the shared folder (see ``emporium.session``). Every write replaces the
table's contents, so rerunning a load or a build after a stop leaves the same tables as a clean
run.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.schemas import RAW_SCHEMAS, RAW_TABLES
from emporium.session import state_path, warehouse_database
from emporium.sources.raw import bind_by_name, table_path

CSV_NULL_MARKER = "\u0000"

# CSV exports whose free-text columns may hold quoted line breaks: read as multi-line records.
MULTILINE_CSV_TABLES = frozenset({"order_reviews"})


def read_csv_export(
    spark: SparkSession, path: str, table: str, line_sep: str = "\n"
) -> DataFrame:
    """A headed CSV export bound to its declared schema by column name.

    Every column is read as text and then cast, so a header in another order still binds
    correctly and (under ANSI mode) a value that does not fit its type fails the job. Text is
    kept as written: no trimming, and an empty quoted value stays an empty string.
    Doubled quotes escape a quote; only tables with free text are read as multi-line records,
    since those cannot be split between tasks. ``line_sep`` is the record separator; naming it
    keeps line breaks inside quoted text byte for byte (CR LF stays CR LF).
    """
    df = spark.read.csv(
        path,
        header=True,
        inferSchema=False,
        escape='"',
        multiLine=table in MULTILINE_CSV_TABLES,
        mode="FAILFAST",
        encoding="UTF-8",
        lineSep=line_sep,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        # An unquoted empty field is null and a quoted "" is an empty string: the parser hands
        # back the null marker for the former, and a NUL character never occurs in the text.
        nullValue=CSV_NULL_MARKER,
    )
    return bind_by_name(df, RAW_SCHEMAS[table])


def read_external(
    spark: SparkSession, path: str, fmt: str = "parquet", schema=None
) -> DataFrame:
    """Query a stored export in place, storing nothing.

    Without ``schema`` the column names and types come from the file: Parquet carries its own
    types, CSV types are inferred from the data. With ``schema`` (a StructType or DDL string)
    the columns are read with those types instead.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if fmt == "csv":
        return reader.csv(path, header=True, inferSchema=schema is None, escape='"')
    return reader.format(fmt).load(path)


def read_export(
    spark: SparkSession, source_dir: str, table: str, fmt: str, line_sep: str = "\n"
) -> DataFrame:
    """The export ``<source_dir>/<table>.<fmt>`` bound to its declared schema by name."""
    if fmt == "csv":
        return read_csv_export(spark, f"{source_dir.rstrip('/')}/{table}.csv", table, line_sep)
    if fmt == "parquet":
        return bind_by_name(spark.read.parquet(table_path(source_dir, table)), RAW_SCHEMAS[table])
    df = spark.read.format(fmt).load(f"{source_dir.rstrip('/')}/{table}.{fmt}")
    return bind_by_name(df, RAW_SCHEMAS[table])


def stored_row_counts(
    spark: SparkSession, names: list[tuple[str, str]], label: str
) -> DataFrame:
    """One row per stored table: ``label`` = its name and ``row_count`` = rows stored."""
    parts = [
        spark.table(qualified).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(label), "row_count"
        )
        for name, qualified in names
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def load_seeds(
    spark: SparkSession,
    source_dir: str,
    database: str = "emporium",
    fmt: str = "parquet",
    tables: tuple[str, ...] = RAW_TABLES,
    line_sep: str = "\n",
) -> DataFrame:
    """Load the raw exports into tables of the same names, replacing old contents.

    Returns ``table_name, row_count`` read back from the stored tables.
    """
    warehouse_database(spark, database)
    # The tables are independent: their load jobs run side by side.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = [
            pool.submit(store_table, read_export(spark, source_dir, t, fmt, line_sep), t, database)
            for t in tables
        ]
        for future in futures:
            future.result()
    return stored_row_counts(spark, [(t, f"`{database}`.`{t}`") for t in tables], "table_name")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL as ``name`` without storing data; re-publishing replaces it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def with_comments(df: DataFrame, comments: dict[str, str]) -> DataFrame:
    """Attach a column description to every column named in ``comments``."""
    cols = []
    for field in df.schema.fields:
        col = F.col(f"`{field.name}`")
        if field.name in comments:
            metadata = {**field.metadata, "comment": comments[field.name]}
            col = col.alias(field.name, metadata=metadata)
        cols.append(col)
    return df.select(*cols)


# Stored input that one bucket of a table is made from, in bytes, and the most buckets Spark allows.
BUCKET_BYTES = 256 << 20
MOST_BUCKETS = 100_000


def scanned_bytes(df: DataFrame) -> int:
    """Stored size of the files behind ``df``, as Spark's file listing measured it."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def buckets_for(df: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> int:
    """Buckets that keep each one's share of the input near ``bucket_bytes``.

    A multiple of the shuffle partitions, so that a join can match the buckets to a shuffled side.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    times = max(1, -(-scanned_bytes(df) // (bucket_bytes * partitions)))
    return max(partitions, min(times * partitions, MOST_BUCKETS // partitions * partitions))


def store_table(
    df: DataFrame,
    name: str,
    database: str = "emporium",
    bucket_by: str | None = None,
    buckets: int | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Store ``df`` as ``database.name``, replacing the table's earlier contents.

    The rows are written to a fresh folder under the shared folder as a staging table; only
    after that write succeeds is the named table pointed at it, so a stop at any time leaves the
    previous table in place. Only where columns or buckets change is there a moment without the
    table. Earlier folders are left untouched; ``old_versions`` lists them.

    With ``bucket_by``, rows are hash-partitioned into ``buckets`` files by that key first
    (one file per bucket), so later joins and aggregations on the key read the stored table
    without shuffling it. By default ``buckets_for`` decides how many. Returns the stored table
    read back by name.
    """
    spark = df.sparkSession
    warehouse_database(spark, database)
    version = uuid.uuid4().hex[:12]
    path = state_path(spark, "warehouse", database, name, version)
    staging_name = f"`{database}`.`{name}__{version}`"
    qualified = f"`{database}`.`{name}`"
    writer_df = df
    if bucket_by:
        buckets = buckets or buckets_for(df)
        writer_df = df.repartition(buckets, bucket_by)
    elif partition_by:
        writer_df = spread_by(df, partition_by)
    writer = writer_df.write.mode("errorifexists").format("parquet").option("path", path)
    if bucket_by:
        writer = writer.bucketBy(buckets, bucket_by)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    _check_replaceable(spark, name, database)
    writer.saveAsTable(staging_name)
    if table_exists(spark, name, database) and _layout(spark, qualified) == _layout(spark, staging_name):
        # One catalog change moves readers from the old rows to the new ones.
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
        spark.sql(f"DROP TABLE {staging_name}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.sql(f"ALTER TABLE {staging_name} RENAME TO {qualified}")
    return read_stored(spark, name, database)


def _layout(spark: SparkSession, qualified: str) -> tuple:
    """Columns and buckets of a table; unique for a partitioned one, whose partitions have places of
    their own."""
    facts = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()}
    partitioned = qualified if "# Partition Information" in facts else None
    return spark.table(qualified).schema.json(), facts.get("Num Buckets"), facts.get("Bucket Columns"), partitioned


def _check_replaceable(spark: SparkSession, name: str, database: str) -> None:
    """Only tables this library stores (external, under the shared folder) are replaced: for
    those, dropping the name removes the catalog entry and leaves every file in place."""
    if not spark.catalog.tableExists(name, database):
        return
    table = spark.catalog.getTable(f"{database}.{name}")
    root = state_path(spark)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{name}`").where(
        "col_name = 'Location'"
    ).first()
    stored_here = location is not None and root.split(":", 1)[-1] in location.data_type
    if table.tableType != "EXTERNAL" or not stored_here:
        raise RuntimeError(
            f"{database}.{name} exists and was not stored by this library; refusing to replace it"
        )


def register_folder(
    spark: SparkSession, folder: str, name: str, database: str = "emporium", fmt: str = "parquet"
) -> DataFrame:
    """Point ``database.name`` at an existing folder written by this library (for example a
    streaming sink); the table's earlier folder, if any, is left in place.

    A table with the same columns moves to the folder in one catalog change."""
    warehouse_database(spark, database)
    _check_replaceable(spark, name, database)
    qualified = f"`{database}`.`{name}`"
    columns = spark.read.format(fmt).load(folder).schema.simpleString()
    if table_exists(spark, name, database) and spark.table(qualified).schema.simpleString() == columns:
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{folder}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.sql(f"CREATE TABLE {qualified} USING {fmt} LOCATION '{folder}'")
    return read_stored(spark, name, database)


def old_versions(spark: SparkSession, name: str, database: str = "emporium") -> list[str]:
    """Folders of earlier contents of a stored table, which may be removed once no job reads them."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(state_path(spark, "warehouse", database, name))
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    facts = spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{name}`").where("col_name = 'Location'").first()
    current = facts.data_type.rstrip("/").rsplit("/", 1)[-1]
    found = [status.getPath() for status in files.listStatus(root)]
    return sorted(path.toString() for path in found if path.getName() != current)


def present_version(spark: SparkSession, name: str, database: str = "emporium") -> DataFrame:
    """The rows that a stored table has now; replacing the table later doesn't change them."""
    facts = spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{name}`").where("col_name = 'Location'").first()
    return spark.read.schema(read_stored(spark, name, database).schema).parquet(facts.data_type)


def read_stored(spark: SparkSession, name: str, database: str = "emporium") -> DataFrame:
    """A stored table read by name, past any relation this session cached for an earlier
    version (micro-batches of a stream replace tables from a cloned session)."""
    qualified = f"`{database}`.`{name}`"
    spark.catalog.refreshTable(qualified)
    return spark.table(qualified)


def publish_table(
    df: DataFrame,
    name: str,
    comments: dict[str, str] | None = None,
    database: str = "emporium",
    bucket_by: str | None = None,
    buckets: int | None = None,
    description: str | None = None,
) -> DataFrame:
    """Store ``df`` as ``database.name``, replacing earlier contents.

    ``comments`` describes columns, ``description`` what one row of the table is.
    """
    if comments:
        df = with_comments(df, comments)
    stored = store_table(df, name, database, bucket_by, buckets)
    if description:
        quoted = description.replace("\\", "\\\\").replace("'", "\\'")
        df.sparkSession.sql(f"COMMENT ON TABLE `{database}`.`{name}` IS '{quoted}'")
    return stored


def table_exists(spark: SparkSession, name: str, database: str = "emporium") -> bool:
    return spark.catalog.tableExists(name, database)


KEY_BUCKET = "key_bucket"

# Tasks (and so files) each partition folder is written by.
WRITERS_PER_PARTITION = 4


def spread_by(df: DataFrame, column: str, ways: int = WRITERS_PER_PARTITION) -> DataFrame:
    """Shuffle rows so each value of ``column`` is written by up to ``ways`` tasks.

    The second key is a hash of the whole row, so even one key holding a large share of all
    rows is split across tasks, while each partition folder still gets only a few files.
    """
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    return df.repartition(F.col(column), F.pmod(row_hash, F.lit(ways)))


def key_bucket(key: str, buckets: int):
    """The hash bucket of a key column, stable across runs and partitionings."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def merge_into_bucketed_table(
    updates: DataFrame, name: str, key: str, buckets: int, database: str = "emporium"
) -> DataFrame:
    """Upsert ``updates`` into ``database.name`` by ``key``, rewriting only touched buckets.

    The table is partitioned by ``key_bucket`` (a hash of the key into ``buckets`` values). A
    merge reads only the partitions of the buckets the updates touch (partition pruning),
    replaces matched rows there, writes those buckets to a fresh folder and points the touched
    partitions at it. Untouched buckets are neither read nor rewritten, and no file is deleted.
    Every key lives in one bucket, so a reader sees each key either before or after the merge.
    Applying the same updates again yields the same rows.
    """
    spark = updates.sparkSession
    tagged = updates.withColumn(KEY_BUCKET, key_bucket(key, buckets))
    if not table_exists(spark, name, database):
        return store_table(tagged, name, database, partition_by=KEY_BUCKET)
    current = read_stored(spark, name, database)
    # At most ``buckets`` small integers reach the driver.
    touched = sorted(r[0] for r in tagged.select(KEY_BUCKET).distinct().collect())
    if not touched:
        return current
    in_touched = current.where(F.col(KEY_BUCKET).isin(touched))
    kept = in_touched.join(tagged.select(key).distinct(), key, "left_anti")
    merged = kept.unionByName(tagged.select(*current.columns))
    folder = state_path(spark, "warehouse", database, name, f"merge-{uuid.uuid4().hex[:12]}")
    writer = spread_by(merged, KEY_BUCKET).write.mode("errorifexists").partitionBy(KEY_BUCKET)
    writer.parquet(folder)
    qualified = f"`{database}`.`{name}`"
    existing = {
        int(r.partition.split("=", 1)[1])
        for r in spark.sql(f"SHOW PARTITIONS {qualified}").collect()
    }
    for b in touched:
        location = f"{folder}/{KEY_BUCKET}={b}"
        if b in existing:
            spark.sql(
                f"ALTER TABLE {qualified} PARTITION ({KEY_BUCKET}={b}) SET LOCATION '{location}'"
            )
        else:
            spark.sql(
                f"ALTER TABLE {qualified} ADD PARTITION ({KEY_BUCKET}={b}) LOCATION '{location}'"
            )
    return read_stored(spark, name, database)
