"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from datetime import UTC, datetime

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime):
        return (v if v.tzinfo else v.replace(tzinfo=UTC)).astimezone(UTC).replace(tzinfo=None)
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    pdf_rows = df.collect()
    return Counter(tuple(_norm(v) for v in r) for r in pdf_rows)


def duck_rows(folder: str, sql: str) -> tuple[list[str], Counter]:
    con = duck(folder)
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def assert_same_sums(df, folder: str, sql: str, keys: int) -> None:
    """As ``assert_same``, but figures after the first ``keys`` columns may differ in their last digits: sums of
    doubles depend on the order of their rows."""
    cols, want = duck_rows(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    want, got = ({row[:keys]: row[keys:] for row in rows} for rows in (want, spark_rows(df)))
    assert want.keys() == got.keys(), list(want.keys() ^ got.keys())[:4]
    for key, row in want.items():
        same = [math.isclose(a, b, rel_tol=1e-9) if isinstance(a, float) else a == b for a, b in zip(row, got[key], strict=True)]
        assert all(same), (key, row, got[key])


def assert_same(df, folder: str, sql: str) -> None:
    cols, want = duck_rows(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    got = spark_rows(df)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}")
