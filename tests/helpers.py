"""Row comparison shared by the tests."""

from __future__ import annotations

import math
import os
from collections.abc import Sequence

import duckdb

TABLES = ["movie_ratings", "movies", "rating_lines", "movie_lines", "new_user_ratings"]


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows(records) -> list[tuple]:
    out = [tuple(norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duckdb_rows(data_dir: str, sql: str, tables: Sequence[str] = TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        path = f"{data_dir}/{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}{'/*.parquet' * os.path.isdir(path)}')")
    rel = con.sql(sql)
    return rel.columns, rows(rel.fetchall())
