"""Comparison helpers for the tests."""

from __future__ import annotations

import collections
import os

import duckdb


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def _norm(value):
    if isinstance(value, list):
        return tuple(value)
    return value


def rows_of(df) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in row) for row in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], collections.Counter]:
    rel = con.sql(sql)
    return list(rel.columns), collections.Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def assert_same_rows(df, con, sql: str) -> None:
    columns, expected = sql_rows(con, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in columns]
    got = rows_of(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:2]} unexpected {list(extra)[:2]}"
    )
