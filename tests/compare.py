"""Comparing a Spark result with a DuckDB reference result, row for row."""

from __future__ import annotations

import decimal
import math

import duckdb


def normalize(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "tolist"):
        return tuple(normalize(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    return v


def rows(records, columns):
    return sorted((tuple(normalize(r[c]) for c in columns) for r in records), key=repr)


def duckdb_rows(tables_dir: str, sql: str, views: tuple[str, ...]):
    con = duckdb.connect()
    for v in views:
        con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{tables_dir}/{v}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


def assert_same(df, tables_dir: str, sql: str, views: tuple[str, ...] = ("log_lines",)):
    cols, ref = duckdb_rows(tables_dir, sql, views)
    assert sorted(df.columns) == sorted(cols), (df.columns, cols)
    got = rows([r.asDict() for r in df.collect()], cols)
    want = rows(ref, cols)
    if got != want:
        gs, ws = set(got), set(want)
        only_got = [r for r in got if r not in ws][:5]
        only_want = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected\nonly in result: {only_got}\nonly expected: {only_want}"
        )
