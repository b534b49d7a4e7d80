"""Rows of Spark and DuckDB results in a comparable form."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duck(tables_dir: str):
    import duckdb

    from deliveryaudit.sources.tables import TABLE_NAMES

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def same_bag(a, b) -> bool:
    key = repr
    return sorted(a, key=key) == sorted(b, key=key)
