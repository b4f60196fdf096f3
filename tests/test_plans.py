"""Plan-level guarantees: no Python in query plans, no cartesian products, single scans of the
order fact's inputs, and results that do not depend on how the input is partitioned."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from emporium.operators import marts, staging
from emporium.plans import analytics, core, metrics, quality
from emporium.sources.raw import read_raw_tables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _jobs():
    for module in (core, metrics, quality, analytics):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and name != "metrics_from_stored_marts" and fn.__module__ == module.__name__:
                yield f"{module.__name__.rsplit('.', 1)[-1]}.{name}", fn
    for name in staging.STAGING_MODELS:
        yield f"core.{name}", getattr(core, name)


JOBS = sorted(dict(_jobs()).items())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_no_python_or_cartesian(spark, small_dir, name, job):
    plan = _plan(job(spark, small_dir))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_fact_scans_each_input_once(spark, small_dir):
    plan = _plan(core.fct_orders(spark, small_dir))
    for table in ("shop_orders", "order_payments", "order_items", "order_reviews"):
        assert plan.count(f"{table}.parquet") == 1, table


def test_fact_shuffles_each_input_once(spark, small_dir):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert _plan(core.fct_orders(spark, small_dir)).count("Exchange hashpartitioning") == 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def _marts(raw):
    staged = staging.stage_all(raw)
    fct = marts.fct_orders(
        staged["stg_orders"], staged["stg_order_payments"], staged["stg_order_items"], staged["stg_order_reviews"]
    )
    return {
        "fct_orders": fct,
        "fct_daily_revenue": marts.fct_daily_revenue(fct),
        "dim_customers": marts.dim_customers(staged["stg_customers"], fct),
        "dim_products": marts.dim_products(
            staged["stg_products"], raw["category_translation"], staged["stg_order_items"], fct
        ),
        "dim_sellers": marts.dim_sellers(staged["stg_sellers"], staged["stg_order_items"], fct),
    }


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    raw = read_raw_tables(spark, odd_dir)
    reshuffled = {
        t: raw[t].repartition(5, F.rand(seed=7)).sortWithinPartitions(F.rand(seed=3))
        for t in raw
    }
    one_part = {t: raw[t].coalesce(1) for t in raw}
    first, second, third = _marts(raw), _marts(reshuffled), _marts(one_part)
    for name in first:
        a = sorted(map(tuple, first[name].collect()), key=repr)
        b = sorted(map(tuple, second[name].collect()), key=repr)
        c = sorted(map(tuple, third[name].collect()), key=repr)
        assert a == b == c, name


def test_marts_over_stored_fact_do_not_shuffle_it(spark, small_dir):
    from emporium.operators import rollups
    from emporium.plans import warehouse

    warehouse.warehouse_build(spark, small_dir).collect()
    fct = spark.table("emporium.fct_orders")
    items = staging.stg_order_items(read_raw_tables(spark, small_dir)["order_items"])
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(rollups.product_metrics(items, fct))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    lines = plan.split("\n")
    fact_scan = next(i for i, line in enumerate(lines) if "emporium.fct_orders" in line)
    assert "Bucketed: true" in lines[fact_scan]

    def depth(line: str) -> int:
        return len(line) - len(line.lstrip(" :+-"))

    # Walk up the scan's ancestors (each one less indented than the last) to the join.
    ancestors, level = [], depth(lines[fact_scan])
    for line in reversed(lines[:fact_scan]):
        if depth(line) < level:
            ancestors.append(line)
            level = depth(line)
            if "SortMergeJoin" in line:
                break
    assert "SortMergeJoin" in ancestors[-1]
    assert not any("Exchange" in line for line in ancestors), ancestors
