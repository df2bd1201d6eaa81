"""Row-set comparison of a Spark result with reference rows, NULL-safe and order-free."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from starforge.sources.schemas import RAW_TABLES


def duck_connection(source_dir: str, extra: tuple[str, ...] = ("pages", "events", "customer_extracts")) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the raw tables of ``source_dir`` as views under their names."""
    con = duckdb.connect()
    for t in RAW_TABLES + tuple(extra):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _plain(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if v is not None and not isinstance(v, (int, float, str, bool, dt.date)) and hasattr(v, "as_integer_ratio"):
        return float(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "NaN" if math.isnan(v) else f"{v:.6g}"))
        else:
            out.append((2, repr(v)))
    return out


def _same(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, ref_rows, columns: list[str] | None = None, rel: float = 1e-9) -> None:
    """The Spark frame holds exactly ``ref_rows`` as a multiset; floats compare within ``rel``."""
    if columns is not None:
        assert spark_df.columns == columns, (spark_df.columns, columns)
    got = sorted(([_plain(v) for v in r] for r in spark_df.collect()), key=_sort_key)
    want = sorted(([_plain(v) for v in r] for r in ref_rows), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        if len(g) != len(w) or not all(_same(a, b, rel) for a, b in zip(g, w)):
            raise AssertionError(f"row {g} differs from expected {w}")
