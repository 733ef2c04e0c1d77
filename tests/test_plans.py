"""Report jobs against independent DuckDB statements of their expected results."""

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd
import pytest

from tablesync.plans import events, jobs

TABLES = ["event_info", "member_profile", "member_binlog", "coupon_redemptions", "sync_jobs", "column_snapshots",
          "sync_ledger", "catalog_partitions", "warehouse_files"]


def norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "tolist") and not isinstance(v, str):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().isoformat()
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat() + "T00:00:00"
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def table_rows(df: pd.DataFrame, cols):
    out = [tuple(norm(x) for x in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def folders(data_dir):
    out = [os.path.join(data_dir, "sf0.001")]
    if os.path.isdir(os.path.join(data_dir, "odd")):
        out.append(os.path.join(data_dir, "odd"))
    return out


def test_column_profile_counts_match_sql(spark, data_dir):
    for folder in folders(data_dir):
        got = {r["column_name"]: (r["rows"], r["nulls"], r["distinct_values"])
               for r in events.column_profile(spark, folder).collect()}
        con = duckdb.connect()
        con.execute(f"CREATE VIEW c AS SELECT * FROM read_parquet('{folder}/coupon_redemptions.parquet')")
        for name in got:
            want = con.execute(f"SELECT count(*), count(*) - count({name}), count(DISTINCT {name}) FROM c").fetchone()
            assert got[name] == tuple(want), (folder, name)
