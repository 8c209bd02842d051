"""Column expressions for cleaning and masking text.

All helpers return native Spark ``Column`` expressions, so they run inside
whole-stage code generation (or, for ``title_case``, as JVM higher-order
functions) and never ship rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from peopledq.functions import patterns as P


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Remove outer spaces and tabs."""
    return F.regexp_replace(col_(c), r"^[ \t]+|[ \t]+\z", "")


def collapse_ws(c: str | Column) -> Column:
    """Turn every run of spaces and tabs into one space."""
    return F.regexp_replace(col_(c), P.WHITE_SPACE_RUN, " ")


def blank_to_null(c: str | Column) -> Column:
    c = col_(c)
    return F.when(c != "", c)


def squish(c: str | Column) -> Column:
    """Collapse white-space runs, then trim; empty stays empty."""
    return F.trim(collapse_ws(c))


def is_blank(c: str | Column) -> Column:
    """True for null or for text that is empty after trimming spaces and tabs."""
    c = col_(c)
    return c.isNull() | (trim_ws(c) == "")


def title_case(c: str | Column) -> Column:
    """Title-case where a word starts after any character that is not a letter or digit.

    Unlike ``initcap`` (which only breaks at spaces), ``o'brien-smith`` becomes
    ``O'Brien-Smith``.  The text is split at every zero-width point that follows
    a non-alphanumeric character; each piece then has its first character upper
    cased and the rest lower cased.
    """
    pieces = F.split(col_(c), P.WORD_START, -1)
    cased = F.transform(
        pieces, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(w.substr(F.lit(2), F.length(w))))
    )
    return F.array_join(cased, "")


def mask_keep_first(c: str | Column) -> Column:
    """Keep the first character, replace every other one by '*'; null or blank gives null."""
    c = col_(c)
    masked = F.concat(F.substring(c, 1, 1), F.repeat(F.lit("*"), F.length(c) - 1))
    return F.when(~is_blank(c), masked)


def regexp_first(c: str | Column, pattern: str) -> Column:
    """First match of ``pattern`` or null when there is none."""
    return F.regexp_substr(col_(c), F.lit(pattern))


def remove_first_literal(c: str | Column, part: Column) -> Column:
    """Remove the first occurrence of the literal text ``part``; unchanged when ``part`` is null or absent."""
    c = col_(c)
    pos = F.position(part, c)
    cut = F.concat(c.substr(F.lit(1), pos - 1), c.substr(pos + F.length(part), F.length(c) + 1))
    return F.when(part.isNotNull() & (pos > 0), cut).otherwise(c)


def yn(cond: Column) -> Column:
    """Boolean to the 'Y'/'N' flag convention; null counts as false."""
    return F.when(F.coalesce(cond, F.lit(False)), F.lit("Y")).otherwise(F.lit("N"))
