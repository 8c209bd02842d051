"""Small DataFrame helpers shared by the operators: de-duplication, shares and stamps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Columns whose equality makes two rows exact copies, per growing table.  De-duplicating
# on these compares only the key, and gives the same rows as a whole-row distinct.
COPY_KEYS: dict[str, tuple[str, ...]] = {
    "people": ("person_id", "effective_start_date", "effective_end_date"),
    "emails": ("email_address_id",),
    "person_addresses": ("address_id",),
    "job_assignments": ("assignment_id", "effective_start_date", "effective_end_date"),
    "contacts": ("contact_id",),
    "type_usages": ("person_type_usage_id",),
    "employees": ("employee_id",),
}


def distinct_rows(df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """Exact repeats once.  With ``key`` (columns that identify copies) only the key is compared."""
    return df.dropDuplicates(list(key)) if key else df.distinct()


def pct(part: str | Column, whole: str | Column, digits: int = 2) -> Column:
    """100 * part / whole rounded to ``digits``; null when ``whole`` is 0 or null."""
    part = F.col(part) if isinstance(part, str) else part
    whole = F.col(whole) if isinstance(whole, str) else whole
    return F.round(F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double")), digits)


def share_over(count: str, partition: Sequence[str] = ()) -> Column:
    """Share (2 dp) of ``count`` within its partition, for use on already aggregated rows."""
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return pct(F.col(count), F.sum(count).over(w))


def flag_count(flag: str) -> Column:
    """Rows whose 'Y'/'N' flag is 'Y'."""
    return F.count_if(F.col(flag) == "Y")
