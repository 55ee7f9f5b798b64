"""Compare a Spark job's rows with a DuckDB query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

SOURCE_TABLES = ("tournament", "tournament_phase", "matches", "match_map", "player_map_stats",
                 "person", "team", "game_map", "game_hero", "price_quote")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return int(v.value // 1000)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def normalize(pdf: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(x) if not (x is pd.NaT) else None for x in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    for c, t in df.dtypes:
        if t == "timestamp":
            pdf[c] = pd.to_datetime(pdf[c]).dt.tz_localize("UTC") if len(pdf) else pdf[c]
    return list(df.columns), normalize(pdf)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    pdf = con.execute(sql).df()
    return list(pdf.columns), normalize(pdf)


def assert_same(df, sql: str, source_dir: str, columns_only: bool = False) -> None:
    cols, got = spark_rows(df)
    dcols, want = duck_rows(duck(source_dir), sql)
    assert cols == dcols, f"columns differ: {cols} vs {dcols}"
    if columns_only:
        return
    assert len(got) == len(want), f"row count {len(got)} vs {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert a == b, f"row {i} differs:\n spark {a}\n duck  {b}"
