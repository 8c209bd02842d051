"""Helpers to compare a Spark result with an expected table, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_pandas(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for r in pdf.itertuples(index=False):
        out.append(tuple(_norm(None if (x is pd.NaT or (not isinstance(x, str) and pd.isna(x) is True)) else x)
                         for x in r))
    return out


def sort_key(row: tuple):
    return tuple((x is None, str(x)) for x in row)


def diff(actual: list[tuple], expected: list[tuple], limit: int = 5) -> str:
    a = sorted(actual, key=sort_key)
    e = sorted(expected, key=sort_key)
    if a == e:
        return ""
    from collections import Counter

    ca, ce = Counter(a), Counter(e)
    extra = list((ca - ce).elements())[:limit]
    missing = list((ce - ca).elements())[:limit]
    return f"rows {len(a)} vs {len(e)}; unexpected {extra}; missing {missing}"
