"""Seeding, publishing and full builds: stored results, reruns, descriptions and CSV input."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import assert_matches_sql, assert_same_rows, spark_rows
from emporium.operators import staging
from emporium.plans import core, quality, warehouse
from emporium.sources import store

MART_COUNTS_SQL = " UNION ALL ".join(f"SELECT '{m}' AS mart, count(*) AS row_count FROM {m}" for m in warehouse.MARTS)


def test_seed_load_counts_and_rerun(spark, duck_cache, small_dir):
    con = duck_cache(small_dir)
    first = warehouse.seed_load(spark, small_dir)
    assert_matches_sql(first, con, warehouse.SEED_LOAD_SQL, "seed_load")
    again = warehouse.seed_load(spark, small_dir)
    assert_matches_sql(again, con, warehouse.SEED_LOAD_SQL, "seed_load rerun")
    zips = spark.table("emporium.order_customers").select("customer_zip_code_prefix")
    assert zips.schema.fields[0].dataType.simpleString() == "string"
    assert zips.where("length(customer_zip_code_prefix) != 5").count() == 0


def test_csv_external_scan_keeps_stored_types(spark, duck_cache, small_dir):
    df = warehouse.csv_external_scan(spark, small_dir)
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "string",
        "int",
        "string",
        "int",
        "decimal(18,2)",
    ]
    assert_matches_sql(df, duck_cache(small_dir), warehouse.CSV_EXTERNAL_SCAN_SQL, "scan")


def test_publish_view_replaces(spark, duck_cache, small_dir):
    df = warehouse.publish_view(spark, small_dir)
    assert_matches_sql(df, duck_cache(small_dir), warehouse.PUBLISH_VIEW_SQL, "view")
    again = warehouse.publish_view(spark, small_dir)
    assert again.count() == df.count() == spark.table("stg_orders").count()


def test_publish_table_has_descriptions_and_replaces(spark, duck_cache, small_dir):
    stored = warehouse.publish_table(spark, small_dir)
    assert all(f.metadata.get("comment") for f in stored.schema.fields)
    first_count = stored.count()
    again = warehouse.publish_table(spark, small_dir)
    assert again.count() == first_count
    assert_matches_sql(again, duck_cache(small_dir), "SELECT * FROM fct_orders", "publish")
    assert len(store.old_versions(spark, "fct_orders")) >= 1


def test_warehouse_build_counts_and_rerun(spark, duck_cache, small_dir):
    con = duck_cache(small_dir)
    assert_matches_sql(
        warehouse.warehouse_build(spark, small_dir), con, MART_COUNTS_SQL, "build"
    )
    assert_matches_sql(
        warehouse.warehouse_build(spark, small_dir), con, MART_COUNTS_SQL, "again"
    )
    stored = spark.table("emporium.dim_sellers")
    assert_matches_sql(stored, con, "SELECT * FROM dim_sellers", "stored dim_sellers")
    bucketed = spark.table("emporium.fct_orders")
    assert_matches_sql(bucketed, con, "SELECT * FROM fct_orders", "stored fct_orders")


def test_refresh_and_test_reports_57_checks(spark, duck_cache, odd_dir):
    report = warehouse.warehouse_refresh_and_test(spark, odd_dir)
    assert report.count() == 57
    assert_matches_sql(
        report, duck_cache(odd_dir), quality.DQ_SUITE_REPORT_SQL, "refresh_and_test"
    )
    assert spark.table("emporium.dq_suite_report").count() == 57


def _write_text(path: str, text: str) -> None:
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_csv_seed_binds_by_name_and_keeps_awkward_text(spark):
    folder = tempfile.mkdtemp(prefix="emporium-csv-")
    # Made-up export rows for the test: a byte-order mark, columns in another order, no final
    # newline, a quoted CR LF line break, doubled quotes, an empty timestamp and a zip prefix
    # with a leading zero.
    _write_text(
        os.path.join(folder, "order_reviews.csv"),
        "﻿review_score,order_id,review_id,review_comment_title,review_comment_message,"
        "review_creation_date,review_answer_timestamp\r\n"
        '5,o1,r1,"Bom","linha um\r\nlinha ""dois""",2018-01-02 00:00:00,\r\n'
        '4,o2,r2,,"  espaços  ",2018-01-03 00:00:00,2018-01-04 10:30:00',
    )
    _write_text(
        os.path.join(folder, "order_customers.csv"),
        "customer_state,customer_city,customer_zip_code_prefix,customer_unique_id,customer_id\n"
        "SP,sao paulo,01037,u1,c1\n",
    )
    reviews = store.read_export(spark, folder, "order_reviews", "csv", line_sep="\r\n")
    assert_same_rows(
        spark_rows(reviews),
        [
            ("r1", "o1", 5, "Bom", 'linha um\r\nlinha "dois"', dt.datetime(2018, 1, 2), None),
            ("r2", "o2", 4, None, "  espaços  ", dt.datetime(2018, 1, 3), dt.datetime(2018, 1, 4, 10, 30)),
        ],
        "csv reviews",
    )
    customers = store.read_export(spark, folder, "order_customers", "csv")
    assert customers.first().customer_zip_code_prefix == "01037"
    assert customers.columns[0] == "customer_id"


def test_csv_seed_fails_on_bad_value(spark):
    folder = tempfile.mkdtemp(prefix="emporium-csv-")
    # Made-up payment row whose installments are not a number.
    _write_text(
        os.path.join(folder, "order_payments.csv"),
        "order_id,payment_sequential,payment_type,payment_installments,payment_value\n"
        "o1,1,boleto,many,10.00\n",
    )
    df = store.read_export(spark, folder, "order_payments", "csv")
    try:
        df.collect()
    except Exception as exc:  # the cast error surfaces from the executor
        assert "many" in str(exc) or "CAST" in str(exc).upper()
    else:
        raise AssertionError("a value that does not fit its type must fail the read")


def test_money_keeps_two_decimals(spark, small_dir):
    items = core.stg_order_items(spark, small_dir)
    assert items.schema["price"].dataType.simpleString() == "decimal(18,2)"
    assert isinstance(items.first().price, Decimal)


def test_refuses_to_replace_a_table_it_did_not_store(spark):
    import uuid

    import pytest

    name = f"foreign_{uuid.uuid4().hex[:8]}"
    spark.sql("CREATE DATABASE IF NOT EXISTS other_db")
    spark.range(3).write.saveAsTable(f"other_db.{name}")
    with pytest.raises(RuntimeError):
        store.store_table(spark.range(1), name, "other_db")
    assert spark.table(f"other_db.{name}").count() == 3


def test_csv_seed_round_trip_of_all_tables(spark, duck_cache, odd_dir):
    from emporium.schemas import RAW_TABLES
    from emporium.sources.raw import read_raw_tables

    folder = tempfile.mkdtemp(prefix="emporium-csv-")
    raw = read_raw_tables(spark, odd_dir)
    for table in RAW_TABLES:
        (
            raw[table]
            .write.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .csv(os.path.join(folder, f"{table}.csv"))
        )
    counts = store.load_seeds(spark, folder, "csv_round_trip", fmt="csv")
    assert_matches_sql(counts, duck_cache(odd_dir), warehouse.SEED_LOAD_SQL, "csv counts")
    for table in RAW_TABLES:
        loaded = spark.table(f"csv_round_trip.{table}")
        assert loaded.schema == raw[table].schema, table
        assert_same_rows(spark_rows(loaded), spark_rows(raw[table]), table)


def test_parquet_exports_bind_by_name_and_fail_on_wrong_types(spark, small_dir):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from emporium.sources.raw import read_raw

    folder = tempfile.mkdtemp(prefix="emporium-pq-")
    table = pq.read_table(os.path.join(small_dir, "sellers.parquet"))
    # Same rows with the columns in reverse order.
    pq.write_table(table.select(list(reversed(table.column_names))), os.path.join(folder, "sellers.parquet"))
    reordered = read_raw(spark, folder, "sellers")
    original = read_raw(spark, small_dir, "sellers")
    assert reordered.columns == original.columns
    assert sorted(map(tuple, reordered.collect())) == sorted(map(tuple, original.collect()))

    # Made-up payments whose installments are stored as text.
    bad = pa.table(
        {
            "order_id": ["o1"],
            "payment_sequential": pa.array([1], pa.int32()),
            "payment_type": ["boleto"],
            "payment_installments": ["many"],
            "payment_value": pa.array([1000], pa.decimal128(18, 2)),
        }
    )
    pq.write_table(bad, os.path.join(folder, "order_payments.parquet"))
    with pytest.raises(Exception):
        read_raw(spark, folder, "order_payments").collect()


def test_external_scan_of_csv_infers_or_takes_types(spark):
    folder = tempfile.mkdtemp(prefix="emporium-ext-")
    path = os.path.join(folder, "payments.csv")
    # Made-up payment rows for the test.
    _write_text(
        path,
        "order_id,payment_sequential,payment_type,payment_installments,payment_value\n"
        "o1,1,boleto,1,10.50\no1,2,voucher,1,2.00\n",
    )
    inferred = store.read_external(spark, path, "csv")
    assert inferred.schema["payment_sequential"].dataType.simpleString() == "int"
    assert inferred.count() == 2
    typed = store.read_external(
        spark,
        path,
        "csv",
        "order_id string, payment_sequential int, payment_type string, "
        "payment_installments int, payment_value decimal(18,2)",
    )
    assert typed.agg({"payment_value": "sum"}).first()[0] == Decimal("12.50")


def test_values_that_do_not_fit_and_missing_columns_fail(spark):
    from emporium.sources.raw import read_raw

    # Made-up payments with fractional installments, a price of three decimals, and a renamed column.
    columns = "order_id string, payment_sequential int, payment_type string, payment_installments {}, {} {}"
    cases = [
        (columns.format("double", "payment_value", "decimal(18,2)"), 2.7, Decimal("1.00")),
        (columns.format("int", "payment_value", "double"), 2, 10.005),
        (columns.format("string", "payment_value", "string"), "2.7", "1.00"),
        (columns.format("string", "payment_value", "string"), "2", "10.005"),
        (columns.format("int", "amount", "decimal(18,2)"), 2, Decimal("1.00")),
        (columns.format("string", "payment_value", "double"), "2", 10.1),
    ]
    for k, (schema, installments, value) in enumerate(cases):
        folder = tempfile.mkdtemp(prefix="emporium-raw-")
        spark.createDataFrame([("o1", 1, "boleto", installments, value)], schema).write.parquet(f"{folder}/order_payments.parquet")
        if k == len(cases) - 1:
            row = read_raw(spark, folder, "order_payments").first()
            assert (row.payment_installments, row.payment_value) == (2, Decimal("10.10"))
        else:
            with pytest.raises(Exception):
                read_raw(spark, folder, "order_payments").collect()


def test_a_stop_while_replacing_a_table_keeps_its_rows(spark, monkeypatch):
    store.store_table(spark.range(3), "swapped")
    run = type(spark).sql

    def stops(session, query, *args, **kwargs):
        if "SET LOCATION" in query:
            raise KeyboardInterrupt
        return run(session, query, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", stops)
    with pytest.raises(KeyboardInterrupt):
        store.store_table(spark.range(5), "swapped")
    monkeypatch.undo()
    assert store.read_stored(spark, "swapped").count() == 3
    assert store.store_table(spark.range(5), "swapped").count() == 5


def test_more_data_gets_more_buckets(spark, small_dir, mid_dir):
    few, many = (
        store.buckets_for(core.fct_orders(spark, d), bucket_bytes=10_000) for d in (small_dir, mid_dir)
    )
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert many > few >= partitions and many % partitions == few % partitions == 0
    assert store.buckets_for(core.fct_orders(spark, mid_dir)) == partitions


def test_a_changed_export_is_opened_with_its_new_columns(spark):
    from emporium.sources.raw import read_raw

    folder = tempfile.mkdtemp(prefix="emporium-raw-")
    path = f"{folder}/category_translation.parquet"
    pq.write_table(pa.table({"product_category_name": ["a"], "product_category_name_english": ["b"]}), path)
    assert read_raw(spark, folder, "category_translation").first() == ("a", "b")
    pq.write_table(pa.table({"product_category_name_english": ["d"], "x": [1], "product_category_name": ["c"]}), path)
    assert read_raw(spark, folder, "category_translation").first() == ("c", "d")
    pq.write_table(pa.table({"product_category_name": ["a"]}), path)
    with pytest.raises(ValueError, match="missing columns"):
        read_raw(spark, folder, "category_translation")


def test_data_dictionary(spark, duck_cache, odd_dir):
    rows = warehouse.data_dictionary(spark, odd_dir).collect()
    con = duck_cache(odd_dir)
    models = list(dict.fromkeys(r.model for r in rows))
    assert models == [*staging.STAGING_MODELS, *warehouse.MARTS]
    for model in models:
        own = [r for r in rows if r.model == model]
        columns = [c[0] for c in con.execute(f"DESCRIBE {model}").fetchall()]
        assert [(r.column_name, r.position) for r in own] == [(c, k) for k, c in enumerate(columns, 1)]
        counts = con.execute(f"SELECT count(*), {', '.join(f'count({c})' for c in columns)} FROM {model}").fetchone()
        assert {r.row_count for r in own} == {counts[0]} and [r.filled_rows for r in own] == list(counts[1:])
        assert all(r.column_description.strip() and r.model_description.strip() for r in own)
        assert {r.kind for r in own} == {"view" if model.startswith("stg_") else "table"}
    assert {r.column_name: r.data_type for r in rows if r.model == "fct_orders"}["total_amount"] == "decimal(28,2)"
    assert spark.catalog.getTable("emporium.dim_sellers").description
    assert all(f.metadata["comment"] for f in spark.table("stg_sellers").schema.fields)
