"""The masked data-quality review and the reports built on it.

``review_details`` is one row per current employee.  Every domain result is
first reduced to at most one row per ``person_id`` (an aggregate, so partial
aggregation runs before the shuffle and a person with many emails or addresses
adds one row), and all joins are on ``person_id``.  Because every input of the
final joins is already hash-partitioned on that key, Spark joins them without
further exchanges.  Name, birth-date and NI-number rules are row-level, so
they run as projections on the chosen version instead of being joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peopledq.functions.dates import current_closed, date_lit, open_at, run_stamp, ts_lit
from peopledq.functions.frames import pct, share_over
from peopledq.functions import patterns as P
from peopledq.functions.text import mask_keep_first, yn
from peopledq.operators.dob import with_dob_status
from peopledq.operators.emails import validate_emails
from peopledq.operators.names import with_name_steps
from peopledq.operators.nino import with_nino_status
from peopledq.operators.temporal import latest_current_version

DOMAINS = ("name", "email", "dob", "nino", "address")
DOMAIN_LABELS = {"name": "Name", "email": "Email", "dob": "DOB", "nino": "NINO", "address": "Address"}
FLAGS = tuple(f"has_{d}_issues" for d in DOMAINS)
# Review comment for the first failing domain, in domain order.
COMMENTS = {
    "name": "Name issues detected",
    "email": "Email issues detected",
    "dob": "DOB issues detected",
    "nino": "NINO issues detected",
    "address": "Address issues detected",
}

REVIEW_COLUMNS = (
    "person_id", "employee_number", "masked_first_name", "masked_middle_name", "masked_last_name",
    "masked_known_as", "person_type_count", "person_types", "has_name_issues", "has_missing_name",
    "has_email_issues", "has_dob_issues", "has_nino_issues", "has_address_issues", "validation_comments",
    "creation_date",
)


def person_type_lists(usages: DataFrame, person_types: DataFrame, as_of) -> DataFrame:
    """Per person: number and sorted, ', '-joined list of distinct current person types.

    The lookup of types is small and fixed, so Spark broadcasts it by size; the
    per-person set is bounded by the number of types.
    """
    current = usages.where(current_closed("effective_start_date", "effective_end_date", as_of)).select(
        "person_id", "person_type_id")
    named = person_types.where(F.col("user_person_type").isNotNull()).select("person_type_id", "user_person_type")
    grouped = current.join(named, "person_type_id").groupBy("person_id").agg(
        F.array_sort(F.collect_set("user_person_type")).alias("_types"))
    return grouped.select(
        "person_id",
        F.size("_types").cast("int").alias("person_type_count"),
        F.array_join("_types", ", ").alias("person_types"),
    )


def email_issue_people(emails: DataFrame, as_of) -> DataFrame:
    """Per person: whether a current email row is INVALID or DUPLICATE (statuses judged over all rows)."""
    checked = validate_emails(emails)
    current = checked.where(
        F.col("person_id").isNotNull()
        & (F.col("date_from") <= date_lit(as_of))
        & (F.col("date_to").isNull() | (F.col("date_to") >= date_lit(as_of)))
        & F.col("email_status").isin("INVALID", "DUPLICATE")
    )
    return current.groupBy("person_id").agg(
        F.bool_or(F.col("email_status") == "INVALID").alias("_email_invalid"),
        F.bool_or(F.col("email_status") == "DUPLICATE").alias("_email_duplicate"),
    )


def address_issue_people(addresses: DataFrame, as_of) -> DataFrame:
    """Per person: whether an open address has an invalid postcode or no house number."""
    open_rows = addresses.where(open_at("date_from", "date_to", as_of) & F.col("person_id").isNotNull())
    bad_postcode = ~F.coalesce(F.trim("postal_code").rlike(P.POSTCODE), F.lit(False))
    no_number = F.regexp_extract(F.trim("address_line1"), r"^[0-9]+", 0) == ""
    no_number = F.coalesce(no_number, F.lit(True))
    return open_rows.groupBy("person_id").agg(
        F.bool_or(bad_postcode).alias("_postcode_invalid"),
        F.bool_or(no_number).alias("_no_house_number"),
    )


def review_details(people: DataFrame, usages: DataFrame, person_types: DataFrame, emails: DataFrame,
                   addresses: DataFrame, as_of, run_ts=None) -> DataFrame:
    """The review with the messages behind each flag (``_*_message`` columns and the suggested NINO)."""
    run_ts = run_ts or run_stamp(as_of)
    versions = latest_current_version(people, as_of, employees_only=True)
    v = with_nino_status(with_dob_status(with_name_steps(versions), as_of))
    types = person_type_lists(usages, person_types, as_of)
    joined = (
        v.join(types, "person_id")
        .join(email_issue_people(emails, as_of), "person_id", "left")
        .join(address_issue_people(addresses, as_of), "person_id", "left")
    )
    name_issue = F.col("_inconsistent") | F.col("_missing")
    email_issue = F.coalesce(F.col("_email_invalid") | F.col("_email_duplicate"), F.lit(False))
    dob_issue = ~F.col("dob_validation_status").isin("VALID", "SENIOR")
    nino_issue = F.col("nino_validation_status").isNotNull() & (F.col("nino_validation_status") != "VALID")
    address_issue = F.coalesce(F.col("_postcode_invalid") | F.col("_no_house_number"), F.lit(False))
    flags = {"name": name_issue, "email": email_issue, "dob": dob_issue, "nino": nino_issue, "address": address_issue}
    comment = F.lit(None).cast("string")
    for d in reversed(DOMAINS):
        comment = F.when(F.coalesce(flags[d], F.lit(False)), F.lit(COMMENTS[d])).otherwise(comment)
    name_message = F.concat_ws(
        "; ",
        F.when(F.col("_missing"), F.lit("Missing required first or last name")),
        F.when(F.col("_inconsistent"), F.lit("Known-as name is inconsistent with the first and last name")),
    )
    email_message = F.concat_ws(
        "; ",
        F.when(F.col("_email_invalid"), F.lit("Current email address has an invalid format")),
        F.when(F.col("_email_duplicate"), F.lit("Current email address is shared with another person")),
    )
    address_message = F.concat_ws(
        "; ",
        F.when(F.col("_postcode_invalid"), F.lit("Open address has an invalid UK postcode")),
        F.when(F.col("_no_house_number"), F.lit("Open address has no house number")),
    )
    return joined.select(
        "person_id",
        "employee_number",
        mask_keep_first("first_name").alias("masked_first_name"),
        mask_keep_first("middle_names").alias("masked_middle_name"),
        mask_keep_first("last_name").alias("masked_last_name"),
        mask_keep_first("known_as").alias("masked_known_as"),
        "person_type_count",
        "person_types",
        yn(name_issue).alias("has_name_issues"),
        yn(F.col("_missing")).alias("has_missing_name"),
        yn(email_issue).alias("has_email_issues"),
        yn(dob_issue).alias("has_dob_issues"),
        yn(nino_issue).alias("has_nino_issues"),
        yn(address_issue).alias("has_address_issues"),
        comment.alias("validation_comments"),
        ts_lit(run_ts).alias("creation_date"),
        name_message.alias("_name_message"),
        email_message.alias("_email_message"),
        F.col("dob_validation_message").alias("_dob_message"),
        F.col("nino_validation_message").alias("_nino_message"),
        address_message.alias("_address_message"),
        F.col("suggested_nino").alias("_suggested_nino"),
    )


def dq_review(people: DataFrame, usages: DataFrame, person_types: DataFrame, emails: DataFrame,
              addresses: DataFrame, as_of, run_ts=None) -> DataFrame:
    """Flagship masked review: one row per current employee with a current person type."""
    return review_details(people, usages, person_types, emails, addresses, as_of, run_ts).select(*REVIEW_COLUMNS)


def any_issue() -> Column:
    cond = F.lit(False)
    for f in FLAGS:
        cond = cond | (F.col(f) == "Y")
    return cond


def failing_domains() -> Column:
    total = F.lit(0)
    for f in FLAGS:
        total = total + F.when(F.col(f) == "Y", 1).otherwise(0)
    return total.cast("int")


def dq_summary(review: DataFrame) -> DataFrame:
    """One row: totals, share with issues, per-domain counts, counts per person-type list and five samples.

    Three one-row aggregates joined by broadcast: the per-type text comes from a
    two-stage aggregate (group, then one row) and the samples from a top-5 taken
    per partition before anything reaches one task.
    """
    counts = review.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(any_issue()).alias("records_with_issues"),
        *[F.count_if(F.col(f"has_{d}_issues") == "Y").alias(f"{d}_issues") for d in DOMAINS],
    )
    issues = review.where(any_issue())
    by_type = issues.groupBy("person_types").agg(F.count(F.lit(1)).alias("_n")).agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("person_types").alias("t"), F.col("_n").alias("n")))).alias("_lines"))
    type_text = by_type.select(
        F.when(F.size("_lines") > 0, F.array_join(
            F.transform("_lines", lambda x: F.concat(F.coalesce(x["t"], F.lit("")), F.lit(": "), x["n"].cast("string"))),
            "\n")).alias("issues_by_person_type"))
    samples = issues.select("person_id", "validation_comments").orderBy("person_id").limit(5).agg(
        F.array_sort(F.collect_list(F.struct("person_id", "validation_comments"))).alias("_s"))
    sample_text = samples.select(
        F.when(F.size("_s") > 0, F.array_join(F.transform(
            "_s", lambda x: F.concat(x["person_id"].cast("string"), F.lit(" | Issues: "),
                                     F.coalesce(x["validation_comments"], F.lit("")))), "\n")).alias("sample_records"))
    return counts.crossJoin(F.broadcast(type_text)).crossJoin(F.broadcast(sample_text)).select(
        "total_records", "records_with_issues",
        pct("records_with_issues", "total_records").alias("percentage_with_issues"),
        *[f"{d}_issues" for d in DOMAINS], "issues_by_person_type", "sample_records",
    )


def consolidated_issues(details: DataFrame) -> DataFrame:
    """One row per (person, failing domain) with masked names and a '<Domain> issue: ' message."""
    entries = F.array(*[
        F.struct(
            F.lit(DOMAIN_LABELS[d]).alias("domain"),
            (F.col(f"has_{d}_issues") == "Y").alias("failing"),
            F.concat(F.lit(f"{DOMAIN_LABELS[d]} issue: "), F.coalesce(F.col(f"_{d}_message"), F.lit("issue detected")))
            .alias("issue_description"),
            (F.col("_suggested_nino") if d == "nino" else F.lit(None).cast("string")).alias("suggested_fix"),
        )
        for d in DOMAINS
    ])
    exploded = details.select(
        "person_id", "employee_number", "masked_first_name", "masked_last_name",
        F.inline(F.filter(entries, lambda e: e["failing"])),
    )
    return exploded.select(
        "person_id", "employee_number", "masked_first_name", "masked_last_name", "domain", "issue_description",
        "suggested_fix",
    )


def issues_per_employee(issues: DataFrame) -> DataFrame:
    return (
        issues.groupBy("person_id", "employee_number").agg(F.count(F.lit(1)).alias("issue_count"))
        .orderBy(F.col("issue_count").desc(), F.col("person_id").asc())
    )


def issues_by_type(issues: DataFrame) -> DataFrame:
    """Issues per description prefix (up to and including the first colon) and their share."""
    prefix = F.concat(F.substring_index("issue_description", ":", 1), F.lit(":"))
    counts = issues.groupBy(prefix.alias("issue_type")).agg(F.count(F.lit(1)).alias("issue_count"))
    return counts.withColumn("percentage", share_over("issue_count"))


def priority_records(review: DataFrame) -> DataFrame:
    ranked = review.select("person_id", "employee_number", "person_types", failing_domains().alias("failing_domains"),
                           "validation_comments")
    return ranked.where(F.col("failing_domains") > 0).orderBy(F.col("failing_domains").desc(), "person_id")


def status_breakdown(dob: DataFrame, nino: DataFrame, emails: DataFrame, addresses: DataFrame) -> DataFrame:
    """Count and share of each status per domain (birth date, NI number, email, postcode)."""
    parts = [
        dob.select(F.lit("dob").alias("domain"), F.col("dob_validation_status").alias("status")),
        nino.select(F.lit("nino").alias("domain"), F.col("nino_validation_status").alias("status")),
        emails.select(F.lit("email").alias("domain"), F.col("email_status").alias("status")),
        addresses.select(F.lit("postcode").alias("domain"), F.col("is_valid_uk_postcode").alias("status")),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = union.groupBy("domain", "status").agg(F.count(F.lit(1)).alias("record_count"))
    return counts.withColumn("percentage", share_over("record_count", ["domain"]))


def validation_exceptions(addresses: DataFrame, names: DataFrame, emails: DataFrame, jobs: DataFrame,
                          ninos: DataFrame, dobs: DataFrame) -> DataFrame:
    """Named lists of failing records, one row per (report, record); one detail per record."""
    def part(df: DataFrame, report: str, cond: Column, record: str, detail: Column | None = None) -> DataFrame:
        return df.where(cond).select(
            F.lit(report).alias("report"), F.col(record).cast("long").alias("record_id"),
            (detail if detail is not None else F.lit(None).cast("string")).alias("detail"))

    address_text = F.concat_ws(", ", "address_line1", "town_or_city", "postal_code")
    status = F.col("nino_validation_status")
    parts = [
        part(addresses, "incomplete_address", F.col("is_complete") == "N", "address_id",
             F.when(address_text != "", address_text)),
        part(names, "missing_name", F.col("has_missing_required") == "Y", "person_id"),
        part(emails, "duplicate_email", F.col("is_duplicate") == "Y", "email_address_id", F.col("email_address")),
        part(emails, "invalid_email", F.col("is_valid_format") == "N", "email_address_id", F.col("email_address")),
        part(jobs, "overlapping_assignment", F.col("has_overlap") == "Y", "assignment_id"),
        part(jobs, "invalid_dates", F.col("has_valid_dates") == "N", "assignment_id"),
        part(ninos, "invalid_nino", status == "INVALID", "person_id", F.col("national_identifier")),
        part(ninos, "administrative_nino", status == "ADMINISTRATIVE", "person_id", F.col("national_identifier")),
        part(ninos, "temporary_nino", status == "TEMPORARY", "person_id", F.col("national_identifier")),
        part(ninos, "fixable_nino", F.col("suggested_nino").isNotNull(), "person_id", F.col("national_identifier")),
        part(dobs, "dob_cross_error", F.col("dob_validation_status") == "CROSS_ERROR", "person_id",
             F.date_format("date_of_birth", "yyyy-MM-dd")),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("report", "record_id").agg(F.min("detail").alias("detail"))
