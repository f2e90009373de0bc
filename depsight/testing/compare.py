"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import math
import os

import pandas as pd


def duckdb_views(con, root: str) -> None:
    """Register every ``*.parquet`` below ``root`` as a view named after the file."""
    for name in sorted(os.listdir(root)):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM read_parquet('{root}/{name}')")


def run_duckdb(sql: str, root: str) -> pd.DataFrame:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    duckdb_views(con, root)
    return con.execute(sql).fetch_df()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        return _dt.datetime(value.year, value.month, value.day)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return _norm(value.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    return value


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) if not (isinstance(v, float) and math.isnan(v)) else None
                         for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-6) -> tuple[bool, str]:
    """Multiset equality of two results with a relative tolerance on floats."""
    cols = list(spark_pdf.columns)
    if [c.lower() for c in cols] != [c.lower() for c in duck_pdf.columns]:
        return False, f"columns differ: {cols} vs {list(duck_pdf.columns)}"
    duck_pdf = duck_pdf.copy()
    duck_pdf.columns = cols
    a = sorted(rows_of(spark_pdf, cols), key=_key)
    b = sorted(rows_of(duck_pdf, cols), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if isinstance(va, float) or isinstance(vb, float):
                if va is None or vb is None:
                    if va is not vb:
                        return False, f"{ra} vs {rb}"
                    continue
                if abs(float(va) - float(vb)) > rel * max(1.0, abs(float(va)), abs(float(vb))):
                    return False, f"{ra} vs {rb}"
            elif va != vb:
                if hasattr(va, "isoformat") and hasattr(vb, "isoformat") and str(va)[:19] == str(vb)[:19]:
                    continue
                return False, f"{ra} vs {rb}"
    return True, f"{len(a)} rows equal"
