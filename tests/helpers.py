"""Comparison helpers shared by the tests."""

import decimal
import math

import duckdb

TABLES = ["sources", "captures", "quotes", "dividends", "news", "runs", "run_events"]


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, list):
        return tuple(value)
    return value


def rows_of(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def sql_rows(root, sql):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)
