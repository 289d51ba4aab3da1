"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "catalog_sets",
    "price_feed",
    "deck_lines",
    "deck_files",
    "file_checksums",
    "card_store",
    "price_store",
    "list_uploads",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, places) + 0.0
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def sql_rows(con, sql: str) -> list[tuple]:
    out = con.execute(sql).fetchall()
    return [tuple(norm(x) for x in r) for r in out]


def sql_columns(con, sql: str) -> list[str]:
    return [d[0] for d in con.execute(sql).description]


def _sort_key(r: tuple) -> tuple:
    return tuple((x is None, repr(x)) for x in r)


def _coarse(r: tuple) -> tuple:
    return tuple((x is None, repr(round(x, 3)) if isinstance(x, float) else repr(x)) for x in r)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-5)
    return x == y


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    """Equal as multisets; floats may differ by summation order."""
    if sorted(a, key=_sort_key) == sorted(b, key=_sort_key):
        return True
    if len(a) != len(b):
        return False
    sa, sb = sorted(a, key=_coarse), sorted(b, key=_coarse)
    return all(
        len(x) == len(y) and all(_close(u, v) for u, v in zip(x, y)) for x, y in zip(sa, sb)
    )
