"""Quality metrics over the review and over its dated history.

Every metric is an aggregate whose result has at most a handful of rows per
group value (dates, comments, person-type lists, departments), so shares and
running totals are windows over those aggregates, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peopledq.functions.dates import current_closed, date_lit
from peopledq.functions.frames import flag_count, pct, share_over
from peopledq.functions.text import is_blank
from peopledq.operators.graphs import covered_nodes
from peopledq.operators.review import DOMAINS, FLAGS, any_issue
from peopledq.sources.workspace import stored

INCONSISTENCY_WORDS = r"(?i)inconsisten|mismatch|conflict"


def score(with_issues: str | Column, total: str | Column) -> Column:
    """100 * (1 - with_issues / total) rounded to 2 dp; null when total is 0."""
    with_issues = F.col(with_issues) if isinstance(with_issues, str) else with_issues
    total = F.col(total) if isinstance(total, str) else total
    return F.round(F.lit(100.0) * (F.lit(1.0) - F.try_divide(with_issues.cast("double"), total.cast("double"))), 2)


def rating(s: Column) -> Column:
    return F.when(s >= 90, "Green").when(s >= 70, "Yellow").when(s.isNotNull(), "Red")


def quality_score(summary: DataFrame) -> DataFrame:
    """Two rows (valid, invalid) with the overall score and its traffic-light rating."""
    s = score("records_with_issues", "total_records")
    return summary.select(
        F.inline(F.array(
            F.struct(F.lit("valid").alias("measure"),
                     (F.col("total_records") - F.col("records_with_issues")).alias("record_count")),
            F.struct(F.lit("invalid").alias("measure"), F.col("records_with_issues").alias("record_count")),
        )),
        s.alias("quality_score"),
        rating(s).alias("rating"),
    )


def completeness_score(versions: DataFrame, emails: DataFrame, as_of) -> DataFrame:
    """Share of reviewed people whose names, NI number, birth date and a current email are all present.

    ``versions`` holds the reviewed people's chosen versions (one row per person).
    """
    d = date_lit(as_of)
    with_email = emails.where(
        F.col("person_id").isNotNull() & (F.col("date_from") <= d)
        & (F.col("date_to").isNull() | (F.col("date_to") >= d))
        & ~is_blank("email_address")
    ).select("person_id").distinct().withColumn("_has_email", F.lit(True))

    def present(c: str) -> Column:
        return ~is_blank(c)

    complete = (present("first_name") & present("last_name") & present("national_identifier")
                & F.col("date_of_birth").isNotNull() & F.coalesce(F.col("_has_email"), F.lit(False)))
    counts = versions.join(with_email, "person_id", "left").agg(
        F.count(F.lit(1)).alias("total_records"), F.count_if(complete).alias("complete_records"))
    return counts.withColumn("completeness_pct", pct("complete_records", "total_records"))


def accuracy_score(review: DataFrame) -> DataFrame:
    counts = review.agg(F.count(F.lit(1)).alias("total_records"),
                        F.count_if(~any_issue()).alias("accurate_records"))
    return counts.withColumn("accuracy_pct", pct("accurate_records", "total_records"))


def consistency_score(review: DataFrame, issues: DataFrame) -> DataFrame:
    """Share of reviewed people with no issue text about an inconsistency, mismatch or conflict."""
    flagged = issues.where(F.col("issue_description").rlike(INCONSISTENCY_WORDS)).select("person_id").distinct() \
        .withColumn("_inconsistent", F.lit(True))
    counts = review.select("person_id").join(flagged, "person_id", "left").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("_inconsistent").isNull()).alias("consistent_records"),
        F.count_if(F.col("_inconsistent")).alias("inconsistent_records"),
    )
    return counts.withColumn("consistency_pct", pct("consistent_records", "total_records"))


def issue_trend(history: DataFrame) -> DataFrame:
    counts = history.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("total_records"),
        flag_count("any_issue").alias("records_with_issues"),
        *[flag_count(f"has_{d}_issues").alias(f"{d}_issues") for d in DOMAINS],
    )
    return counts.withColumn("quality_score", score("records_with_issues", "total_records")).orderBy("snapshot_date")


def cumulative_issues(history: DataFrame) -> DataFrame:
    per_day = history.groupBy("snapshot_date").agg(flag_count("any_issue").alias("records_with_issues"))
    running = Window.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("cumulative_issues", F.sum("records_with_issues").over(running)).orderBy("snapshot_date")


def resolution_rate(history: DataFrame) -> DataFrame:
    """Per date: issue rows, and those whose person's next snapshot has no issue."""
    nxt = Window.partitionBy("person_id").orderBy("snapshot_date")
    marked = history.select("snapshot_date", "person_id", "any_issue").withColumn(
        "_next", F.lead("any_issue").over(nxt))
    counts = marked.where(F.col("any_issue") == "Y").groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("issue_records"),
        F.count_if(F.col("_next") == "N").alias("resolved_records"),
    )
    return counts.withColumn("resolution_rate", pct("resolved_records", "issue_records")).orderBy("snapshot_date")


def issues_by_person_type(review: DataFrame) -> DataFrame:
    counts = review.groupBy("person_types").agg(
        F.count(F.lit(1)).alias("total_records"),
        *[flag_count(f"has_{d}_issues").alias(f"{d}_issues") for d in DOMAINS],
    )
    total = F.lit(0)
    for d in DOMAINS:
        total = total + F.col(f"{d}_issues")
    return counts.select(
        "person_types", "total_records", *[f"{d}_issues" for d in DOMAINS], total.alias("total_issues"),
        pct("name_issues", "total_records").alias("name_issue_rate"),
        pct("email_issues", "total_records").alias("email_issue_rate"),
    )


def _issue_rows(review: DataFrame) -> DataFrame:
    return review.where(F.col("validation_comments").isNotNull())


def issue_share(review: DataFrame) -> DataFrame:
    """Issue rows and share by person-type list and by comment, as (dimension, value) rows."""
    rows = _issue_rows(review).select(
        F.inline(F.array(
            F.struct(F.lit("person_types").alias("dimension"), F.col("person_types").alias("value")),
            F.struct(F.lit("comment").alias("dimension"), F.col("validation_comments").alias("value")),
        )))
    counts = rows.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("issue_records"))
    return counts.withColumn("percentage", share_over("issue_records", ["dimension"]))


def issue_heatmap(review: DataFrame) -> DataFrame:
    return _issue_rows(review).groupBy("person_types", "validation_comments").agg(
        F.count(F.lit(1)).alias("issue_records"))


def issue_cooccurrence(review: DataFrame) -> DataFrame:
    keys = ["has_name_issues", "has_email_issues", "has_dob_issues", "has_nino_issues"]
    return review.groupBy(*keys).agg(F.count(F.lit(1)).alias("record_count")).orderBy(
        F.col("record_count").desc(), *keys)


def business_impact(review: DataFrame) -> DataFrame:
    return _issue_rows(review).groupBy("validation_comments").agg(
        F.count(F.lit(1)).alias("issue_records"),
        F.count_if(F.col("person_types").contains("EMPLOYEE")).alias("employee_records"),
        F.count_if(F.col("person_types").contains("CONTRACTOR")).alias("contractor_records"),
    )


def _employees_by_unit(review: DataFrame, assignments: DataFrame, as_of) -> DataFrame:
    """Reviewed people once per organisation of a current, primary, employee-type, latest-change assignment."""
    current = assignments.where(
        current_closed("effective_start_date", "effective_end_date", as_of)
        & (F.col("primary_flag") == "Y") & (F.col("assignment_type") == "E")
        & (F.col("effective_latest_change") == "Y") & F.col("organization_id").isNotNull()
    ).select("organization_id", "person_id")
    people = review.select("person_id", any_issue().alias("_issue"))
    return current.join(people, "person_id").groupBy("organization_id", "person_id").agg(F.bool_or("_issue").alias("_issue"))


def department_quality(review: DataFrame, assignments: DataFrame, organizations: DataFrame, as_of) -> DataFrame:
    """Score per department over the current primary assignments of reviewed people."""
    counts = _employees_by_unit(review, assignments, as_of).groupBy("organization_id").agg(
        F.count(F.lit(1)).alias("employees"), F.count_if("_issue").alias("employees_with_issues"))
    orgs = organizations.select("organization_id", F.col("name").alias("department_name"), "parent_organization_id")
    return counts.join(orgs, "organization_id", "left").select(
        "organization_id", "department_name", "parent_organization_id", "employees", "employees_with_issues",
        score("employees_with_issues", "employees").alias("quality_score"),
    )


def organisation_quality(review: DataFrame, assignments: DataFrame, organizations: DataFrame, as_of) -> DataFrame:
    """Score of every organisation over its own employees and those of all units below it, each counted once."""
    own = stored(_employees_by_unit(review, assignments, as_of), "unit-employees")
    covered = covered_nodes(organizations, "organization_id", "parent_organization_id")
    # An employee of several units below one organisation meets in one row here, before anything is counted.
    people = own.join(covered, own["organization_id"] == covered["below"]).groupBy("above", "person_id").agg(
        F.bool_or("_issue").alias("_issue"), F.bool_or(F.col("below") == F.col("above")).alias("_own"))
    counts = people.groupBy("above").agg(
        F.count_if("_own").alias("own_employees"), F.count(F.lit(1)).alias("employees"), F.count_if("_issue").alias("employees_with_issues"))
    return organizations.join(counts, organizations["organization_id"] == counts["above"]).select(
        "organization_id", F.col("name").alias("organization_name"), "parent_organization_id", "own_employees", "employees",
        "employees_with_issues", score("employees_with_issues", "employees").alias("quality_score"))


HISTORY_COLUMNS = (
    "snapshot_date", "person_id", "person_types", *FLAGS, "any_issue", "validation_comments",
)


def history_rows(review: DataFrame, snapshot_date) -> DataFrame:
    """The review as history rows for one snapshot date."""
    return review.select(
        F.lit(snapshot_date).cast("date").alias("snapshot_date"), "person_id", "person_types", *FLAGS,
        F.when(any_issue(), "Y").otherwise("N").alias("any_issue"), "validation_comments",
    )
