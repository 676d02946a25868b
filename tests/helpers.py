"""Helpers for comparing result tables in tests."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal

import pandas as pd


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (float, Decimal)):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return str(v.tz_convert(None) if v.tzinfo else v)
    if isinstance(v, (datetime.datetime, datetime.date)):
        ts = pd.Timestamp(v)
        return str(ts.tz_convert(None) if ts.tzinfo else ts)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(_value(x) for x in v)
    if hasattr(v, "item"):
        return _value(v.item())
    return v


def _sort_key(row: tuple) -> tuple:
    # Floats sort coarsely so that last-digit differences cannot reorder rows.
    return tuple((x is None, f"{x:.4e}" if isinstance(x, float) else str(x)) for x in row)


def rows(df: pd.DataFrame) -> list[tuple]:
    """Rows as sorted tuples of normalised values: decimals as floats, times as naive UTC text."""
    out = [tuple(_value(v) for v in rec) for rec in df.itertuples(index=False, name=None)]
    return sorted(out, key=_sort_key)


def same_rows(got: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-7) -> bool:
    """Multiset equality of two results; floats compare with a relative tolerance."""
    a, b = rows(got), rows(expected)
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=rel):
                    return False
            elif x != y:
                return False
    return True
