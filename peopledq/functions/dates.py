"""Point-in-time predicates and age arithmetic.

``as_of`` is always an explicit argument (a ``datetime.date`` or ``yyyy-MM-dd``
text); nothing here reads the clock, so a rerun for the same business date gives
the same answer.
"""

from __future__ import annotations

import datetime as _dt
from datetime import timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from peopledq.functions.text import col_

DEFAULT_AS_OF = _dt.date(2025, 6, 30)


def to_date(as_of: _dt.date | str) -> _dt.date:
    if isinstance(as_of, _dt.datetime):
        return as_of.date()
    if isinstance(as_of, _dt.date):
        return as_of
    return _dt.date.fromisoformat(str(as_of))


def date_lit(as_of: _dt.date | str) -> Column:
    return F.lit(to_date(as_of))


def run_stamp(as_of: _dt.date | str) -> _dt.datetime:
    """Reproducible run stamp for a business date: midnight UTC of that date."""
    d = to_date(as_of)
    return _dt.datetime(d.year, d.month, d.day, tzinfo=timezone.utc)


def ts_lit(ts: _dt.datetime) -> Column:
    return F.lit(ts).cast("timestamp")


def current_closed(start: str | Column, end: str | Column, as_of) -> Column:
    """In effect on ``as_of``: start <= as_of <= end, where a null end is open."""
    d = date_lit(as_of)
    return (col_(start) <= d) & (col_(end).isNull() | (col_(end) >= d))


def current_bounded(start: str | Column, end: str | Column, as_of) -> Column:
    """start <= as_of <= end with both ends required (a null end never qualifies)."""
    d = date_lit(as_of)
    return (col_(start) <= d) & (col_(end) >= d)


def open_at(start: str | Column, end: str | Column, as_of) -> Column:
    """Started on or before ``as_of`` and not ended by it: end null or after ``as_of``."""
    d = date_lit(as_of)
    return (col_(start) <= d) & (col_(end).isNull() | (col_(end) > d))


def not_ended(end: str | Column, as_of) -> Column:
    """End null or after ``as_of``."""
    d = date_lit(as_of)
    return col_(end).isNull() | (col_(end) > d)


def age_fraction(dob: str | Column, as_of: _dt.date | str | Column) -> Column:
    """Age in fractional years: months between ``as_of`` and the date, divided by 12."""
    ref = as_of if isinstance(as_of, Column) else date_lit(as_of)
    return F.months_between(ref, col_(dob), False) / F.lit(12.0)


def whole_years(dob: str | Column, as_of: _dt.date | str | Column) -> Column:
    """Whole years completed at ``as_of``."""
    return F.floor(age_fraction(dob, as_of)).cast("int")
