"""Comparing a Spark result with a DuckDB result of reference SQL.

Rows are matched after sorting on every column that is not fractional, so the
order rows come out in does not matter. Fractional values may differ by one unit
in their last kept decimal place: an exact decimal rounded half up and a binary
double rounded half up disagree on values that sit exactly on a half.
"""

from __future__ import annotations

import datetime
import decimal
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    for p in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def _value(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or (isinstance(v, (np.floating,)) and np.isnan(v)):
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, (float, np.floating)):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, np.ndarray):
        return tuple(_value(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    return v


def _fractional(v) -> bool:
    return isinstance(v, (float, decimal.Decimal))


def _places(v) -> int:
    """Decimal places of ``v`` as written, without zeros at the end."""
    if isinstance(v, decimal.Decimal):
        return max(0, -int(v.normalize().as_tuple().exponent)) if v.is_finite() else 0
    if not isinstance(v, float) or not math.isfinite(v):
        return 0
    text = repr(v)
    return 12 if "e" in text else len(text.split(".")[1].rstrip("0"))


def _flat(v):
    return [x for y in v for x in _flat(y)] if isinstance(v, tuple) else [v]


def _close(a, b, unit: float) -> bool:
    """Equal, or fractions apart by at most ``unit``, the last decimal place that their column keeps."""
    if a is None or b is None:
        return a is None and b is None
    if _fractional(a) or _fractional(b):
        if not isinstance(a, (int, float, decimal.Decimal)) or not isinstance(b, (int, float, decimal.Decimal)):
            return False
        fa, fb = float(a), float(b)
        return abs(fa - fb) <= unit * 1.0001 + 1e-9 * max(1.0, abs(fa))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, unit) for x, y in zip(a, b))
    return a == b


def _sort_key(row, exact_cols):
    exact = tuple((row[i] is None, str(row[i])) for i in exact_cols)
    rest = tuple((v is None, float(v) if _fractional(v) else 0.0)
                 for i, v in enumerate(row) if i not in exact_cols)
    return exact + rest


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_value(v) for v in r) for r in pdf.astype(object).itertuples(index=False, name=None)]


def mismatch(actual: pd.DataFrame, expected: pd.DataFrame) -> str | None:
    """None when the two frames hold the same rows; else a short description of the first difference."""
    if list(actual.columns) != list(expected.columns):
        return f"columns {list(actual.columns)} != {list(expected.columns)}"
    if len(actual) != len(expected):
        return f"{len(actual)} rows != {len(expected)} rows"
    a, e = rows_of(actual), rows_of(expected)
    if not a:
        return None
    sample = a + e
    exact_cols = [i for i in range(len(actual.columns))
                  if not any(_fractional(r[i]) for r in sample)]
    if not exact_cols:
        exact_cols = list(range(len(actual.columns)))
    a.sort(key=lambda r: _sort_key(r, exact_cols))
    e.sort(key=lambda r: _sort_key(r, exact_cols))
    # Unrounded columns keep many places, so their unit is nothing; rounded ones may differ on an exact half.
    units = [10.0 ** -max(2, *(_places(x) for r in sample for x in _flat(r[i]))) for i in range(len(actual.columns))]
    for ra, re in zip(a, e):
        for name, x, y, unit in zip(actual.columns, ra, re, units):
            if not _close(x, y, unit):
                return f"column {name}: {x!r} != {y!r} in rows {ra} / {re}"
    return None
