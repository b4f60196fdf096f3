"""Row-set comparison between a Spark DataFrame and a DuckDB query or a list of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

REL_TOL = 1e-9


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return ("num", round(float(value), 6))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", float(f"{value:.9g}"))
    if isinstance(value, int):
        return ("num", round(float(value), 6))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return value
    return value


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()


def assert_same_rows(actual, expected, label: str = "") -> None:
    a, e = normalize(actual), normalize(expected)
    if a == e:
        return
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    raise AssertionError(
        f"{label}: {sum(a.values())} rows vs {sum(e.values())} expected; "
        f"missing {missing}; unexpected {extra}"
    )


def assert_matches_sql(df, con, sql: str, label: str = "") -> None:
    assert_same_rows(spark_rows(df), duck_rows(con, sql), label)
