"""Every query of the library as a function of (spark, folder of tables).

Each function reads the HR tables of ``base_dir`` under their declared schemas
and returns a lazy DataFrame.  Parameters have the defaults the jobs use (business
date 2025-06-30).  Jobs that write tables, logs and history are in
``peopledq.plans.jobs``, and ``peopledq.plans.runs`` runs each and returns what it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peopledq.functions.dates import DEFAULT_AS_OF, current_closed, not_ended, open_at, run_stamp
from peopledq.operators import  duplicates, metrics, profile, review, temporal, workforce as W
from peopledq.operators.dob import age_demographics, dob_fix_report, validate_birth_dates as _dob
from peopledq.operators.emails import EMAIL_COLUMNS, duplicate_email_groups as _dup_groups
from peopledq.operators.emails import email_status_with_domains, validate_emails as _emails
from peopledq.operators.names import clean_names, optional_name_stats as _optional
from peopledq.operators.nino import nino_fix_report as _nino_fixes, validate_ni_numbers as _nino
from peopledq.sources.tables import Tables

REVIEW_DATES = ("2024-06-30", "2024-12-31", "2025-06-30")
ALLOWED_DOMAINS = ("corp.example.com", "staff.example.com")
PEOPLE_FIELDS = ("first_name", "middle_names", "last_name", "known_as", "date_of_birth", "national_identifier")


def _tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


def _current(t: Tables, name: str, as_of) -> DataFrame:
    return t.distinct(name, current_closed("effective_start_date", "effective_end_date", as_of))


# ----- domain validations -----

def clean_person_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_names(_tables(spark, base_dir).distinct("people"))


def validate_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    return _emails(_tables(spark, base_dir).distinct("emails")).select(*EMAIL_COLUMNS)


def validate_birth_dates(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _dob(_tables(spark, base_dir).distinct("people"), as_of).drop("dob_validation_message")


def validate_ni_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _nino(_tables(spark, base_dir).distinct("people"))


def address_assignment_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every address of a person beside every assignment of the same person, to check a load across tables."""
    t = _tables(spark, base_dir)
    addresses = t.distinct("person_addresses").select("person_id", "address_id", "address_type", "town_or_city", "region_1")
    return addresses.join(t.distinct("job_assignments").select(
        "person_id", "assignment_id", "effective_start_date", "effective_end_date", "assignment_number", "position_id"), "person_id")


def optional_name_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return _optional(clean_person_names(spark, base_dir))


def duplicate_email_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return _dup_groups(_tables(spark, base_dir).distinct("emails"))


def check_email_domains(spark: SparkSession, base_dir: str, allowed_domains=ALLOWED_DOMAINS) -> DataFrame:
    return email_status_with_domains(_emails(_tables(spark, base_dir).distinct("emails")), allowed_domains)


def age_demographics_query(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return age_demographics(validate_birth_dates(spark, base_dir, as_of))


def dob_fix_report_query(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return dob_fix_report(validate_birth_dates(spark, base_dir, as_of), as_of)


def nino_fix_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """NI numbers that typing errors made invalid, with the repaired number."""
    return _nino_fixes(_tables(spark, base_dir).distinct("people"))


def people_snapshot(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The rows that the working copy of each domain takes."""
    from peopledq.plans.jobs import COPY_COLUMNS, snapshots
    out = None
    for df in snapshots(_tables(spark, base_dir), run_stamp(as_of)).values():
        part = df.select(*COPY_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


# ----- review and metrics -----

def _details(spark: SparkSession, base_dir: str, as_of) -> DataFrame:
    t = _tables(spark, base_dir)
    return review.review_details(t.people, t.type_usages, t.person_types, t.emails,
                                 t.person_addresses, as_of)


def dq_review(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _details(spark, base_dir, as_of).select(*review.REVIEW_COLUMNS)


def dq_summary(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return review.dq_summary(dq_review(spark, base_dir, as_of))


def consolidated_issues(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return review.consolidated_issues(_details(spark, base_dir, as_of))


def issues_per_employee(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return review.issues_per_employee(consolidated_issues(spark, base_dir, as_of))


def issues_by_type(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return review.issues_by_type(consolidated_issues(spark, base_dir, as_of))


def priority_records(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return review.priority_records(dq_review(spark, base_dir, as_of))


def person_type_lists(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, base_dir)
    return review.person_type_lists(t.type_usages, t.person_types, as_of)


def quality_score(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return metrics.quality_score(dq_summary(spark, base_dir, as_of))


def completeness_score(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, base_dir)
    reviewed = dq_review(spark, base_dir, as_of).select("person_id")
    versions = temporal.latest_current_version(t.people, as_of, employees_only=True).join(reviewed, "person_id")
    return metrics.completeness_score(versions, t.emails, as_of)


def accuracy_score(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return metrics.accuracy_score(dq_review(spark, base_dir, as_of))


def consistency_score(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return metrics.consistency_score(dq_review(spark, base_dir, as_of), consolidated_issues(spark, base_dir, as_of))


def review_history(spark: SparkSession, base_dir: str, dates=REVIEW_DATES) -> DataFrame:
    """The review at each date as dated history rows (the history job appends these per date)."""
    out = None
    for d in dates:
        part = metrics.history_rows(dq_review(spark, base_dir, d), d)
        out = part if out is None else out.unionByName(part)
    return out


def issue_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.issue_trend(review_history(spark, base_dir))


def cumulative_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.cumulative_issues(review_history(spark, base_dir))


def resolution_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.resolution_rate(review_history(spark, base_dir))


def issues_by_person_type(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return metrics.issues_by_person_type(dq_review(spark, base_dir, as_of))


def issue_share(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return metrics.issue_share(dq_review(spark, base_dir, as_of))


def issue_heatmap(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return metrics.issue_heatmap(dq_review(spark, base_dir, as_of))


def issue_cooccurrence(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return metrics.issue_cooccurrence(dq_review(spark, base_dir, as_of))


def department_quality(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, base_dir)
    return metrics.department_quality(dq_review(spark, base_dir, as_of), t.job_assignments, t.organizations, as_of)


def organisation_quality(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Quality score of every organisation over itself and all units below it."""
    t = _tables(spark, base_dir)
    return metrics.organisation_quality(dq_review(spark, base_dir, as_of), t.job_assignments, t.organizations, as_of)


def business_impact(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return metrics.business_impact(dq_review(spark, base_dir, as_of))


# ----- contracts and integrity checks -----

def duplicate_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """People recorded under several person ids, grouped by shared NI numbers or equal names and birth dates."""
    return duplicates.duplicate_people(_tables(spark, base_dir).distinct("people"))


DATED_TABLES = ("people", "job_assignments", "contacts", "type_usages")


CHILD_TABLES = ("emails", "person_addresses", "job_assignments", "contacts", "type_usages")


STRUCTURE_TABLES = ("people", "emails", "person_addresses", "job_assignments", "person_types", "type_usages")


def ingest_hr_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load counts of the seven growing tables (the ingest job also writes them)."""
    from peopledq.plans.jobs import load_counts
    return load_counts(_tables(spark, base_dir))


# ----- point-in-time selection -----

def current_people_versions(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return temporal.effective_at(_current(_tables(spark, base_dir), "people", as_of), as_of).select(
        "person_id", "effective_start_date", "effective_end_date", "employee_number", "first_name", "last_name",
        "current_employee_flag")


def active_workers(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, base_dir)
    return temporal.active_workers(
        t.distinct("people", current_closed("effective_start_date", "effective_end_date", as_of) & (F.col("current_employee_flag") == "Y")),
        t.distinct("job_assignments", current_closed("effective_start_date", "effective_end_date", as_of) & (F.col("assignment_status_type_id") == 1)),
        as_of)


def current_addresses_for(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, base_dir)
    ids = active_workers(spark, base_dir, as_of).select("person_id")
    return temporal.rows_for_people(t.distinct("person_addresses", current_closed("date_from", "date_to", as_of)), ids, as_of, "date_from", "date_to").select(
        "address_id", "person_id", "address_type", "address_line1", "town_or_city", "postal_code", "country",
        "date_from", "date_to")


def current_contacts_for(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, base_dir)
    ids = active_workers(spark, base_dir, as_of).select("person_id")
    return temporal.contacts_for(_current(t, "contacts", as_of), ids, as_of).select(
        "contact_id", "person_id", "contact_type", "contact_value", "primary_flag", "effective_start_date",
        "effective_end_date")


# ----- workforce -----

def _workers(t: Tables, as_of) -> DataFrame:
    return W.worker_versions(t.people, as_of)


def all_workers(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return W.all_workers(_tables(spark, base_dir).people, as_of)


def worker_contacts(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, base_dir)
    return W.worker_contacts(_workers(t, as_of), t.distinct("contacts"))


def worker_addresses(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, base_dir)
    return W.worker_addresses(_workers(t, as_of), t.distinct("person_addresses"))


def worker_assignments(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, base_dir)
    return W.worker_assignments(_workers(t, as_of), t.distinct("job_assignments"))


def worker_complete_profile(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, base_dir)
    return W.worker_complete_profile(_workers(t, as_of), t.distinct("person_addresses", not_ended("date_to", as_of)),
                                     t.distinct("contacts", not_ended("effective_end_date", as_of)),
                                     t.distinct("job_assignments"), as_of)


def worker_demographics(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return W.worker_demographics(_workers(_tables(spark, base_dir), as_of), as_of)


def assignment_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.assignment_statistics(_tables(spark, base_dir).distinct("job_assignments"))


def geographic_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.geographic_distribution(_tables(spark, base_dir).distinct("person_addresses"))


def department_age_distribution(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, base_dir)
    return W.department_age_distribution(_workers(t, as_of), t.distinct("job_assignments"), as_of)


def assignment_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.assignment_durations(_tables(spark, base_dir).distinct("job_assignments"))


def nationality_by_department(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, base_dir)
    return W.nationality_by_department(_workers(t, as_of), t.distinct("job_assignments"), as_of)


def monthly_headcount(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Headcount, starters and leavers of every department at every month end."""
    t = _tables(spark, base_dir)
    return W.monthly_headcount(t.job_assignments, t.organizations, as_of)


def contact_types_by_country(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, base_dir)
    return W.contact_types_by_country(t.distinct("person_addresses", not_ended("date_to", as_of)),
                                      t.distinct("contacts", not_ended("effective_end_date", as_of)), as_of)


def employee_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return W.employee_summary(t.employees, t.job_titles, t.organizations)


def transform_employees_export(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, base_dir)
    return W.transform_employees(t.employees, t.job_titles, t.organizations, as_of)


def salary_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.salary_bands(_tables(spark, base_dir).employees)


def group_mean_salary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return W.group_mean_salary(t.employees, t.organizations)


def pivot_mean_salary(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, base_dir)
    return W.pivot_mean_salary(t.employees, _workers(t, as_of), t.organizations)


def salary_column_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.salary_column_stats(_tables(spark, base_dir).employees)


def approx_salary_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.approx_salary_quantiles(_tables(spark, base_dir).employees)


def sample_per_group(spark: SparkSession, base_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    return W.sample_per_group(_tables(spark, base_dir).distinct("employees"), n, seed).select(
        "employee_id", "department_id", "salary")


# ----- profiling -----

def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.null_counts(_tables(spark, base_dir).people)


def value_counts(spark: SparkSession, base_dir: str, limit: int = 10) -> DataFrame:
    t = _tables(spark, base_dir)
    return profile.value_counts(t.people, "sex", limit).unionByName(
        profile.value_counts(t.person_addresses, "country", limit)).unionByName(
        profile.value_counts(t.contacts, "contact_type", limit))


GROWING = ("people", "emails", "person_addresses", "job_assignments", "contacts", "type_usages", "employees")


def table_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return profile.table_stats({n: t[n] for n in GROWING})


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.profile_columns(_tables(spark, base_dir).job_assignments)


def approx_profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return profile.approx_profile_columns({"emails": t.emails, "job_assignments": t.job_assignments})


def correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return profile.numeric_correlations(t.employees, "salary", "commission_pct").unionByName(
        profile.categorical_correlation(t.people, "sex", "marital_status"))


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Association of every pair of the analysed employee columns, by the measure that suits their types."""
    return profile.association_matrix(_tables(spark, base_dir).employees, ("salary", "commission_pct"), ("job_id", "department_id"))


def missingness_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.missingness_patterns(_tables(spark, base_dir).people, PEOPLE_FIELDS)


def nullity_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.nullity_correlation(_tables(spark, base_dir).people, PEOPLE_FIELDS)


def text_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return profile.text_profile({
        "people.first_name": t.people.select("first_name"),
        "people.last_name": t.people.select("last_name"),
        "person_addresses.address_line1": t.person_addresses.select("address_line1"),
        "person_addresses.postal_code": t.person_addresses.select("postal_code"),
    })


def character_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.character_frequencies(_tables(spark, base_dir).people, "last_name")


def search_people(spark: SparkSession, base_dir: str, term: str = "mac", limit: int = 50) -> DataFrame:
    people = _tables(spark, base_dir).distinct("people", profile.contains_term("last_name", term))
    return profile.search(people, "last_name", term, ["person_id", "effective_start_date"], limit).select(
        "person_id", "effective_start_date", "effective_end_date", "first_name", "last_name")


# Declared foreign keys between the assignment table and the lookups.
FOREIGN_KEYS = (
    ("job_assignments", "organization_id", "organizations", "organization_id"),
    ("organizations", "location_id", "locations", "location_id"),
    ("locations", "country_id", "countries", "country_id"),
    ("job_assignments", "job_id", "job_titles", "job_id"),
)


def join_related(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    names = ("job_assignments", "organizations", "locations", "countries", "job_titles")
    joined = profile.join_related({n: t[n] for n in names}, "job_assignments", FOREIGN_KEYS)
    return joined.select(
        "job_assignments_assignment_id", "job_assignments_effective_start_date", "job_assignments_organization_id",
        "organizations_name", "locations_city", "countries_country_name", "job_titles_job_title")


def deduplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.deduplicate(_tables(spark, base_dir).emails)


def drop_incomplete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.drop_incomplete(_tables(spark, base_dir).employees)


# ----- runs that write -----

def quality_run(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The nightly run into a fresh folder below the session's checkpoint folder; returns its stage log."""
    from peopledq.plans.jobs import quality_run as run
    from peopledq.sources.workspace import new_run_dir

    return run(spark, base_dir, new_run_dir(spark, "quality-run"), as_of)


# ----- SQL statements of expected results -----

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def expected_sql() -> dict[str, str]:
    """DuckDB SQL stating what a query returns, by query name, over views named as the tables."""
    out = {}
    for fname in sorted(os.listdir(SQL_DIR)):
        if fname.endswith(".sql"):
            with open(os.path.join(SQL_DIR, fname), encoding="utf-8") as f:
                out[fname[:-4]] = f.read()
    return out
