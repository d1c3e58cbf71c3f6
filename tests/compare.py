"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ("listing_raw", "search_pages", "seller_snapshot", "listing_outcomes", "listing_sightings")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def canon(v):
    """A comparable form of one value: floats to 9 significant digits, instants in UTC."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return None
        return float(f"{float(v):.9g}")
    if isinstance(v, np.integer | int) and not isinstance(v, bool):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    if v is pd.NaT:
        return None
    return v


def rows(df: pd.DataFrame) -> Counter:
    return Counter(tuple(canon(v) for v in r) for r in df.itertuples(index=False, name=None))


def spark_rows(sdf) -> tuple[list[str], Counter]:
    pdf = pd.DataFrame([r.asDict(recursive=True).values() for r in sdf.collect()], columns=sdf.columns)
    return list(sdf.columns), rows(pdf)


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    pdf = con.sql(sql).to_arrow_table().to_pandas(date_as_object=True)
    return list(pdf.columns), rows(pdf)


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only spark ({sum((a - b).values())}): {only_a}\nonly duckdb ({sum((b - a).values())}): {only_b}"
