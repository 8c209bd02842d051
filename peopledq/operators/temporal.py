"""Point-in-time selection over effective-dated tables.

Each selector is a filter plus, where needed, a semi join: Catalyst pushes the
date predicates into the Parquet scan and plans the semi join as a broadcast or
shuffle join by size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peopledq.functions.dates import current_closed


def effective_at(df: DataFrame, as_of, start: str = "effective_start_date", end: str = "effective_end_date",
                 mode: str = "closed") -> DataFrame:
    """Rows in effect on ``as_of``.

    ``closed``: start <= as_of <= end, a null end open.  ``open_end``: started
    and end null or after ``as_of``.  ``not_ended``: end null or after ``as_of``.
    """
    from peopledq.functions.dates import not_ended, open_at

    if mode == "closed":
        return df.where(current_closed(start, end, as_of))
    if mode == "open_end":
        return df.where(open_at(start, end, as_of))
    if mode == "not_ended":
        return df.where(not_ended(end, as_of))
    raise ValueError(f"unknown mode {mode!r}")


PEOPLE_COLUMNS = (
    "person_id", "employee_number", "first_name", "last_name", "date_of_birth", "sex", "national_identifier",
)
ASSIGNMENT_COLUMNS = (
    "assignment_id", "assignment_number", "organization_id", "job_id", "position_id", "location_id", "supervisor_id",
)


def active_workers(people: DataFrame, assignments: DataFrame, as_of) -> DataFrame:
    """Current employee versions paired with their current active (status 1) assignment rows."""
    p = effective_at(people, as_of).where(F.col("current_employee_flag") == "Y").select(
        *PEOPLE_COLUMNS, F.col("effective_start_date").alias("person_start_date")
    )
    a = effective_at(assignments, as_of).where(F.col("assignment_status_type_id") == 1).select(
        "person_id", *ASSIGNMENT_COLUMNS, F.col("effective_start_date").alias("assignment_start_date")
    )
    return p.join(a, "person_id").select(
        *PEOPLE_COLUMNS, "person_start_date", *ASSIGNMENT_COLUMNS, "assignment_start_date"
    )


def rows_for_people(df: DataFrame, person_ids: DataFrame, as_of, start: str, end: str) -> DataFrame:
    """Rows of the given people that are current at ``as_of``; repeated ids never repeat rows."""
    ids = person_ids.select("person_id")
    return effective_at(df, as_of, start, end).join(ids, "person_id", "left_semi")


def addresses_for(addresses: DataFrame, person_ids: DataFrame, as_of) -> DataFrame:
    return rows_for_people(addresses, person_ids, as_of, "date_from", "date_to")


def contacts_for(contacts: DataFrame, person_ids: DataFrame, as_of) -> DataFrame:
    return rows_for_people(contacts, person_ids, as_of, "effective_start_date", "effective_end_date")


def latest_current_version(people: DataFrame, as_of, *, employees_only: bool = False) -> DataFrame:
    """Each person's version current at ``as_of`` with the latest start, then latest update.

    A ``max`` over a struct whose leading fields are the ordering keys picks the
    winning row per person as an ordinary aggregate: partial aggregation runs
    before the shuffle, and no per-person sort or window is needed.
    """
    cur = effective_at(people, as_of)
    if employees_only:
        cur = cur.where(F.col("current_employee_flag") == "Y")
    payload = [c for c in people.columns if c != "person_id"]
    order_keys = ["effective_start_date", "last_update_date", "effective_end_date"]
    best = cur.groupBy("person_id").agg(
        F.max(F.struct(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(order_keys)],
                       *[F.col(c) for c in payload])).alias("_best")
    )
    return best.select("person_id", *[F.col(f"_best.{c}").alias(c) for c in payload])
