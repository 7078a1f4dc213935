"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import Decimal

import duckdb
import pandas as pd

RAW_TABLES = ("income_forms", "debt_records", "landed_files")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.01")) if v == v.quantize(Decimal("0.01")) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows_of(df) -> list[tuple]:
    """Rows of a Spark DataFrame as plain Python tuples."""
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(folder: str, sql: str, views: dict[str, str] | None = None) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL over the raw tables of ``folder`` and further Parquet folders registered as views."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    for name, path in (views or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-6) -> None:
    """Multiset equality, with floats compared within a tolerance."""
    assert len(left) == len(right), f"{len(left)} rows against {len(right)}"

    def split(row):
        exact = tuple(None if isinstance(v, float) else v for v in row)
        floats = tuple(v for v in row if isinstance(v, float))
        return exact, floats

    def group(rows):
        out = defaultdict(list)
        for r in rows:
            k, f = split(r)
            out[k].append(f)
        return out

    lg, rg = group(left), group(right)
    lk = Counter({k: len(v) for k, v in lg.items()})
    rk = Counter({k: len(v) for k, v in rg.items()})
    if lk != rk:
        only_l = list((lk - rk).items())[:5]
        only_r = list((rk - lk).items())[:5]
        raise AssertionError(f"rows differ: only left {only_l}; only right {only_r}")
    for k, lf in lg.items():
        for a, b in zip(sorted(lf), sorted(rg[k]), strict=True):
            for x, y in zip(a, b, strict=True):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), f"{k}: {x} != {y}"


def assert_matches_sql(df, folder: str, sql: str, views: dict[str, str] | None = None, **tol) -> None:
    cols, expected = duck_rows(folder, sql, views)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    assert_same_rows(rows_of(df), expected, **tol)
