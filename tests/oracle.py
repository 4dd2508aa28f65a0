"""Comparing Spark results with DuckDB reference queries."""

import math

import duckdb

from conftest import TABLE_NAMES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        v = tuple(v.values())
    return tuple(map(_norm, v)) if isinstance(v, (list, tuple)) else v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else str(x)) for x in row)


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def same_rows(got, exp) -> bool:
    if len(got) != len(exp):
        return False
    for g, e in zip(sorted(got, key=_key), sorted(exp, key=_key)):
        if len(g) != len(e) or not all(_close(a, b) for a, b in zip(g, e)):
            return False
    return True


def assert_matches(df, con, sql: str, ordered: bool = False):
    res = con.execute(sql)
    exp = [tuple(_norm(x) for x in r) for r in res.fetchall()]
    cols = [d[0] for d in res.description]
    got = rows_of(df)
    assert df.columns == cols
    if ordered:
        assert len(got) == len(exp)
        assert all(_close(a, b) for g, e in zip(got, exp) for a, b in zip(g, e)), (got[:5], exp[:5])
    else:
        assert same_rows(got, exp), (sorted(set(got) - set(exp), key=_key)[:5],
                                     sorted(set(exp) - set(got), key=_key)[:5])
