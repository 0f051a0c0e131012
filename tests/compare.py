"""Compare a Spark DataFrame with the result of reference SQL run in DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

INPUT_TABLES = ["manifest_lines", "image_files", "sidecar_files", "templates",
                "verify_requests", "legacy_cells", "stations"]


def data_dir(name: str) -> str:
    """Folder of test tables ``name`` (sf0.001, sf0.01, sf0.1, odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v).tz_localize("UTC").value
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").value if v.tzinfo else v.tz_localize("UTC").value
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo"):
        return pd.Timestamp(v).tz_convert("UTC").value if v.tzinfo else pd.Timestamp(v).tz_localize("UTC").value
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(records: list[tuple]) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=lambda r: repr(r))


def spark_rows(df) -> list[tuple]:
    return rows([tuple(r) for r in df.collect()])


def sql_rows(root: str, sql: str, columns: list[str]) -> list[tuple]:
    res = duckdb_result(root, sql)
    return rows([tuple(r) for r in res[columns].itertuples(index=False, name=None)])


def assert_same(df, root: str, sql: str) -> None:
    """The DataFrame and the SQL give the same multiset of rows."""
    got = spark_rows(df)
    want = sql_rows(root, sql, df.columns)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark {g} vs sql {w}"
