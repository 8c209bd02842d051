"""Jobs that write: ingest, working copies, domain validations with step logs, the review run,
dated history, the employee export and the idempotent work-address load.

Each job takes its output folder as an argument.  Intermediate results that
several later stages read are written as tables and read back, which both cuts
the lineage (a lost executor recomputes from the written table, not from the
sources) and lets a rerun resume after the last finished stage.
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peopledq.functions.dates import DEFAULT_AS_OF, run_stamp, to_date, ts_lit
from peopledq.functions.text import is_blank
from peopledq.operators import addresses as A
from peopledq.operators import audit, review
from peopledq.operators.dob import STATUS_ORDER as DOB_STATUSES
from peopledq.operators.dob import validate_birth_dates
from peopledq.operators.emails import EMAIL_COLUMNS, validate_emails
from peopledq.operators.jobs import JOB_COLUMNS, validate_job_history
from peopledq.operators.metrics import history_rows
from peopledq.operators.names import NAME_FIELDS, VERSION, cleaned_columns, name_step_counts, with_name_steps
from peopledq.operators.nino import validate_ni_numbers
from peopledq.operators.workforce import transform_employees
from peopledq.schemas import GROWING_TABLES, NATURAL_KEYS, PERSON_COLUMNS
from peopledq.sources import sinks, versions
from peopledq.sources.tables import Tables

NINO_STATUSES = ("INVALID", "ADMINISTRATIVE", "TEMPORARY", "VALID")


# ----- ingest and working copies -----

def load_counts(tables: Tables, names: Sequence[str] = GROWING_TABLES) -> DataFrame:
    """Rows, distinct rows, distinct people and distinct natural keys per table (one scan each)."""
    parts = []
    for name in names:
        df = tables[name]
        cols = [F.col(f"`{c}`") for c in df.columns]
        person, key = PERSON_COLUMNS[name], NATURAL_KEYS[name]
        grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(grouped.agg(
            F.lit(name).alias("table_name"), F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"), F.count_distinct(person).alias("distinct_people"),
            F.count_distinct(key).alias("distinct_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest(spark: SparkSession, source_dir: str, out_dir: str, names: Sequence[str] = GROWING_TABLES) -> DataFrame:
    """Read each table under its declared schema (a drifted schema fails, naming the columns),
    write it as Parquet under ``out_dir`` and return the load counts of what was written."""
    source = Tables(spark, source_dir)
    for name in names:
        sinks.write_table(source[name], os.path.join(out_dir, f"{name}.parquet"))
    return load_counts(Tables(spark, out_dir), names)


#: What each working copy takes besides the row's id and dates: the table, its id and dates, and the columns of the domain.
COPIES = {
    "names": ("people", "person_id", ("first_name", "middle_names", "last_name", "known_as", "suffix")),
    "dob": ("people", "person_id", ("date_of_birth", "date_of_birth_raw")),
    "nino": ("people", "person_id", ("employee_number", "national_identifier")),
    "emails": ("emails", "email_address_id", ("person_id", "email_address", "email_type", "primary_flag")),
    "addresses": ("person_addresses", "address_id", (
        "person_id", "address_type", "address_line1", "address_line2", "address_line3", "town_or_city", "region_1", "postal_code", "country", "primary_flag")),
    "job_history": ("job_assignments", "assignment_id", (
        "person_id", "assignment_number", "primary_flag", "assignment_type", "assignment_status_type_id", "organization_id", "job_id", "position_id")),
}
COPY_COLUMNS = ("domain", "record_id", "start_date", "end_date", "dq_copy")


def snapshots(tables: Tables, run_ts: _dt.datetime) -> dict[str, DataFrame]:
    """Working copy of each domain's input, stamped ``dq_copy`` with the run time."""
    taken = {"nino": ~is_blank("national_identifier"), "addresses": F.col("country") == "GB"}
    copies = {}
    for domain, (table, key, columns) in COPIES.items():
        dates = ("date_from", "date_to") if table in ("emails", "person_addresses") else ("effective_start_date", "effective_end_date")
        copies[domain] = tables.distinct(table, taken.get(domain)).select(
            F.lit(domain).alias("domain"), F.col(key).alias("record_id"), F.col(dates[0]).alias("start_date"), F.col(dates[1]).alias("end_date"),
            ts_lit(run_ts).alias("dq_copy"), *columns)
    return copies


def copy_inputs(tables: Tables, run_ts: _dt.datetime, out_dir: str) -> DataFrame:
    """Replace the working copy of each domain in ``out_dir``; returns the key columns of all copies as written."""
    out = None
    for domain, df in snapshots(tables, run_ts).items():
        path = os.path.join(out_dir, domain)
        versions.publish(df, path)
        part = versions.published(tables.spark, path).select(*COPY_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


# ----- domain validations with their step logs -----

def _status_steps(status_col: str, statuses: Sequence[str], field: str):
    return [("set_status", f"{field}:{s}", F.count_if(F.col(status_col) == s)) for s in statuses]


def domain_results(tables: Tables, as_of) -> dict[str, tuple[DataFrame, list, list]]:
    """For each domain its checked rows, the columns of its table and the steps that its log counts; nothing is written here."""
    people = tables.distinct("people")
    dob = validate_birth_dates(people, as_of)
    nino = validate_ni_numbers(people)
    return {
        "clean_person_names": (with_name_steps(people.select(*VERSION, *NAME_FIELDS, "suffix")), cleaned_columns(), name_step_counts(people)),
        "validate_emails": (
            validate_emails(tables.distinct("emails").select("email_address_id", "person_id", "email_address")), list(EMAIL_COLUMNS), audit.email_step_counts()),
        "validate_birth_dates": (
            dob, [c for c in dob.columns if c != "dob_validation_message"], _status_steps("dob_validation_status", DOB_STATUSES, "DATE_OF_BIRTH")),
        "validate_ni_numbers": (
            nino, nino.columns, _status_steps("nino_validation_status", NINO_STATUSES, "NATIONAL_IDENTIFIER")
            + [("suggest_fix", "NATIONAL_IDENTIFIER", F.count_if(F.col("suggested_nino").isNotNull()))]),
        "validate_person_addresses": (A.validate_person_addresses(tables.distinct("person_addresses")), list(A.ADDRESS_COLUMNS), [
            ("standardize_county", "REGION_1", F.count_if(~F.col("_orig_region_1").eqNullSafe(F.col("region_1")))),
            ("validate_postcode", "POSTAL_CODE",
             F.count_if(~F.col("_orig_postal_code").eqNullSafe(F.col("postal_code"))
                        | (F.col("is_valid_uk_postcode") == "N"))),
            ("clean_spaces", "ADDRESS_LINE1",
             F.count_if(~F.col("_orig_address_line1").eqNullSafe(F.col("address_line1")))),
            ("clean_spaces", "ADDRESS_LINE2",
             F.count_if(~F.col("_orig_address_line2").eqNullSafe(F.col("address_line2")))),
            ("clean_spaces", "TOWN_OR_CITY",
             F.count_if(~F.col("_orig_town_or_city").eqNullSafe(F.col("town_or_city")))),
            ("flag_incomplete", "ADDRESS", F.count_if(F.col("is_complete") == "N")),
        ]),
        "validate_job_history": (validate_job_history(tables.distinct("job_assignments"), tables.job_titles), list(JOB_COLUMNS), [
            ("validate_dates", "EFFECTIVE_DATES", F.count_if(F.col("has_valid_dates") == "N")),
            ("flag_incomplete", "ASSIGNMENT", F.count_if(F.col("is_complete") == "N")),
            ("flag_overlaps", "ASSIGNMENT", F.count_if(F.col("has_overlap") == "Y")),
            ("standardize_titles", "JOB_TITLE",
             F.count_if(F.col("original_title").isNotNull() & (F.col("original_title") != F.col("standard_title")))),
        ]),
    }


# ----- the nightly quality run -----

STAGES = (
    "check_structure", "people_snapshot", "clean_person_names", "validate_emails", "validate_birth_dates",
    "validate_ni_numbers", "validate_person_addresses", "validate_job_history", "audit_current_addresses",
    "dq_review", "dq_summary",
)
STAGE_LOG_SCHEMA = T.StructType([
    T.StructField("stage_order", T.IntegerType()), T.StructField("stage", T.StringType()),
    T.StructField("rows_written", T.LongType()), T.StructField("as_of", T.DateType()),
])


class StructureError(RuntimeError):
    """Required tables or columns are missing; the run wrote nothing after the structure check."""


def quality_run(spark: SparkSession, base_dir: str, out_dir: str, as_of=DEFAULT_AS_OF,
                history_path: str | None = None) -> DataFrame:
    """Run every stage in order, writing each stage's table under ``out_dir/<as_of>``.

    A log records each finished stage once; a rerun with the same ``as_of`` skips those and
    goes on after the last one.  What a stage adds to the step log is written before the
    stage is recorded, and once only, so a stop between any two writes leaves no gap and no
    repeat.  The review snapshot joins the dated history, where a rerun replaces only its date.
    Returns one row per stage with the rows its result holds.
    """
    from peopledq.plans import queries as Q

    run_id, run_ts, tables = to_date(as_of).isoformat(), run_stamp(as_of), Tables(spark, base_dir)
    stages_path, logs_path = os.path.join(out_dir, "_stages"), os.path.join(out_dir, "step_log")
    history_path = history_path or os.path.join(out_dir, "review_history")
    log = versions.appended(spark, stages_path, run_id)
    done = {r.stage for r in log.collect()} if log is not None else set()

    def finish(stage: str, rows: int) -> None:
        row = (STAGES.index(stage) + 1, stage, rows, to_date(as_of))
        versions.append_once(spark.createDataFrame([row], STAGE_LOG_SCHEMA), stages_path, run_id, stage)

    def result(stage: str) -> str:
        return os.path.join(out_dir, run_id, stage)

    def write(stage: str, df: DataFrame) -> None:
        sinks.write_table(df, result(stage))
        finish(stage, spark.read.parquet(result(stage)).count())

    if "check_structure" not in done:
        problems = Q.check_structure(spark, base_dir)
        sinks.write_table(problems, result("check_structure"))
        n = problems.count()
        if n:
            raise StructureError(f"{n} required tables or columns are missing")
        finish("check_structure", 0)
    if "people_snapshot" not in done:
        finish("people_snapshot", copy_inputs(tables, run_ts, result("people_snapshot")).count())
    if not done.issuperset(STAGES[2:8]):
        for job, (stage, (checked, columns, steps)) in enumerate(domain_results(tables, as_of).items(), 1):
            if stage not in done:
                checked, counts = audit.observed(checked, steps)
                sinks.write_table(checked.select(*columns), result(stage))
                counted = audit.observed_step_log(spark, counts, steps, run_ts, job)
                versions.append_once(counted.withColumn("job", F.lit(stage)), logs_path, run_id, stage)
                finish(stage, spark.read.parquet(result(stage)).count())
    if "audit_current_addresses" not in done:
        write("audit_current_addresses", A.audit_current_addresses(tables.distinct("person_addresses"), tables.people, as_of).select(*A.AUDIT_COLUMNS))
    if "dq_review" not in done:
        write("dq_review", review.dq_review(tables.people, tables.type_usages, tables.person_types, tables.emails, tables.person_addresses, as_of, run_ts))
    if "dq_summary" not in done:
        reviewed = spark.read.parquet(result("dq_review"))
        sinks.append_snapshot(history_rows(reviewed, to_date(as_of)), history_path)
        steps = audit.step_log(reviewed, [
            ("generate_review", "DQ_REVIEW", F.count(F.lit(1))),
            ("flag_issues", "DQ_REVIEW", F.count_if(F.col("validation_comments").isNotNull())),
        ], run_ts, 7)
        versions.append_once(steps.withColumn("job", F.lit("dq_review")), logs_path, run_id, "dq_review")
        write("dq_summary", review.dq_summary(reviewed))
    return versions.appended(spark, stages_path, run_id).select("stage_order", "stage", "rows_written")


# ----- history, export and the work-address load -----

def append_review_history(spark: SparkSession, base_dir: str, history_path: str,
                          dates: Sequence[str | _dt.date]) -> DataFrame:
    """Append the review at each date to the history; a rerun of a date replaces only that date."""
    tables = Tables(spark, base_dir)
    for d in dates:
        rv = review.dq_review(tables.people, tables.type_usages, tables.person_types, tables.emails,
                              tables.person_addresses, d)
        sinks.append_snapshot(history_rows(rv, d), history_path)
    return spark.read.parquet(history_path)


def export_employees(spark: SparkSession, base_dir: str, out_dir: str, as_of=DEFAULT_AS_OF,
                     run_ts: _dt.datetime | None = None) -> dict:
    """The employee ETL written as CSV (with header) and Parquet into run-stamped folders."""
    tables = Tables(spark, base_dir)
    df = transform_employees(tables.employees, tables.job_titles, tables.organizations, as_of)
    return sinks.export(df, out_dir, run_ts or run_stamp(as_of))


def load_work_addresses(spark: SparkSession, base_dir: str, target_path: str, change_log_path: str,
                        run_ts: _dt.datetime) -> int:
    """Append parsed work addresses of employees not yet in the target, and log the parsed values."""
    tables = Tables(spark, base_dir)
    work = A.build_work_addresses(tables.employees, tables.organizations, tables.locations, tables.countries)
    appended = sinks.append_new(work.select(*A.WORK_ADDRESS_COLUMNS), target_path, "employee_id", run_ts)
    if appended:
        new_ids = spark.read.parquet(target_path).where(F.col("created_date") == ts_lit(run_ts)).select("employee_id")
        log = audit.work_address_change_log(work.join(new_ids, "employee_id", "left_semi"), run_ts)
        sinks.write_table(log, change_log_path, mode="append")
    return appended
