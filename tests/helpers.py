"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import SparkSession


def _norm(value, digits=9):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (1, "nan")
        return (2, float(f"{value:.{digits}g}"))
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return (3, round(value.timestamp() * 1_000_000))
    if isinstance(value, (list, tuple)):
        return (4, tuple(_norm(v, digits) for v in value))
    if isinstance(value, bool):
        return (5, int(value))
    if isinstance(value, int):
        return (2, value)
    return (6, value)


def normalize(rows, digits=9):
    """Rows as a sorted list of tuples of comparable values (a multiset)."""
    return sorted(tuple(_norm(v, digits) for v in row) for row in rows)


def duck_rows(data_dir: str, sql: str):
    """Run ``sql`` in DuckDB over the Parquet tables of ``data_dir`` registered as views."""
    import os

    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    return con.execute(sql).fetchall()


def spark_rows(spark: SparkSession, df):
    return [tuple(r) for r in df.collect()]
