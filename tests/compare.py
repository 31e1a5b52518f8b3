"""Comparing a Spark result with DuckDB running the query's reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from ledgerstar.plans.sql import reference_sql
from ledgerstar.sources.schemas import EXTRACTS


def duck_connection(source_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in EXTRACTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def run_reference(source_dir: str, name: str):
    con = duck_connection(source_dir)
    rel = con.sql(reference_sql(name))
    return rel.columns, rel.fetchall()


def diff(spark_df, source_dir: str, name: str, limit: int = 5) -> str | None:
    """None when the Spark rows equal the reference rows (as multisets), else a description."""
    cols, ref_rows = run_reference(source_dir, name)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: spark {spark_df.columns} vs reference {cols}"
    got = normalise(tuple(r) for r in spark_df.collect())
    want = normalise(ref_rows)
    if got == want:
        return None
    extra = list((got - want).items())[:limit]
    missing = list((want - got).items())[:limit]
    return (f"{sum(got.values())} spark rows vs {sum(want.values())} reference rows; "
            f"only in spark: {extra}; only in reference: {missing}")
