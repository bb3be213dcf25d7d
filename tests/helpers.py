"""Comparison helpers: DuckDB statements over the same Parquet tables, multiset equality."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("outlet_listings", "feed_lines", "rating_bands")


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def canon(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(got, expected) -> None:
    g, e = canon(got), canon(expected)
    if g != e:
        gs, es = set(g), set(e)
        raise AssertionError(
            f"{len(g)} rows vs {len(e)} expected; only got: {sorted(gs - es, key=repr)[:3]}; "
            f"only expected: {sorted(es - gs, key=repr)[:3]}"
        )
