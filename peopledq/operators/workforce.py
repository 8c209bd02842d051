"""Workforce queries (listings, joins and departmental analytics) and the employee ETL.

Joins on ``person_id`` are between a child table and one worker version per
person.  Hot keys (one department with a sixth of assignments, one manager with
a tenth of reports) only appear as grouping keys, where partial aggregation
absorbs them, or in the manager self-join, which uses ``salted_join``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peopledq.functions.dates import date_lit, not_ended, whole_years
from peopledq.functions.skew import salted_join
from peopledq.operators.ranks import COUNT, quantiles
from peopledq.operators.temporal import latest_current_version


def worker_versions(people: DataFrame, as_of) -> DataFrame:
    return latest_current_version(people, as_of)


def all_workers(people: DataFrame, as_of) -> DataFrame:
    """Current workers by last then first name (code-point order, nulls last)."""
    return worker_versions(people, as_of).select(
        "person_id", "employee_number", "first_name", "last_name", "date_of_birth", "nationality"
    ).orderBy(F.col("last_name").asc_nulls_last(), F.col("first_name").asc_nulls_last(), F.col("person_id"))


def _names(workers: DataFrame) -> DataFrame:
    return workers.select("person_id", "first_name", "last_name")


def worker_contacts(workers: DataFrame, contacts: DataFrame) -> DataFrame:
    return contacts.join(_names(workers), "person_id").select(
        "contact_id", "person_id", "first_name", "last_name", "contact_type", "contact_value", "primary_flag"
    )


def worker_addresses(workers: DataFrame, addresses: DataFrame) -> DataFrame:
    return addresses.join(_names(workers), "person_id").select(
        "address_id", "person_id", "first_name", "last_name", "address_type", "address_line1", "town_or_city",
        F.col("region_1").alias("state"), "country",
    )


def worker_assignments(workers: DataFrame, assignments: DataFrame) -> DataFrame:
    return assignments.join(_names(workers), "person_id").select(
        "assignment_id", "effective_start_date", "effective_end_date", "person_id", "first_name", "last_name",
        "assignment_number", "position_id", "organization_id", "location_id",
    )


def worker_complete_profile(workers: DataFrame, addresses: DataFrame, contacts: DataFrame,
                            assignments: DataFrame, as_of) -> DataFrame:
    """Every combination of a worker's not-ended address, contact and assignment (inner joins)."""
    w = workers.select("person_id", "employee_number", "first_name", "last_name", "date_of_birth", "nationality")
    a = addresses.where(not_ended("date_to", as_of)).select(
        "person_id", "address_id", "address_type", "address_line1", "town_or_city", "postal_code")
    c = contacts.where(not_ended("effective_end_date", as_of)).select(
        "person_id", "contact_id", "contact_type", "contact_value")
    j = assignments.where(not_ended("effective_end_date", as_of)).select(
        "person_id", "assignment_id", F.col("effective_start_date").alias("assignment_start_date"))
    return w.join(a, "person_id").join(c, "person_id").join(j, "person_id")


def worker_demographics(workers: DataFrame, as_of) -> DataFrame:
    """Workers and mean whole-year age per (nationality, sex, marital status)."""
    return (
        workers.groupBy("nationality", "sex", "marital_status")
        .agg(F.count(F.lit(1)).alias("worker_count"),
             F.avg(whole_years("date_of_birth", as_of)).alias("average_age"))
        .orderBy(F.col("worker_count").desc(), "nationality", "sex", "marital_status")
    )


def _duration_days() -> Column:
    return F.datediff("effective_end_date", "effective_start_date")


def assignment_statistics(assignments: DataFrame) -> DataFrame:
    return (
        assignments.groupBy("organization_id")
        .agg(F.count_distinct("person_id").alias("worker_count"),
             F.count_distinct("assignment_id").alias("assignment_count"),
             F.avg(_duration_days()).alias("average_duration_days"))
        .orderBy(F.col("worker_count").desc(), "organization_id")
    )


def geographic_distribution(addresses: DataFrame) -> DataFrame:
    return (
        addresses.groupBy("country", "region_1")
        .agg(F.count_distinct("person_id").alias("worker_count"),
             F.count_distinct("address_id").alias("address_count"))
        .orderBy(F.col("worker_count").desc(), "country", "region_1")
    )


def _open_assignments_of_workers(workers: DataFrame, assignments: DataFrame, as_of) -> DataFrame:
    open_rows = assignments.where(not_ended("effective_end_date", as_of)).select("person_id", "organization_id")
    return open_rows.join(workers.select("person_id", "date_of_birth", "nationality"), "person_id")


def department_age_distribution(workers: DataFrame, assignments: DataFrame, as_of) -> DataFrame:
    rows = _open_assignments_of_workers(workers, assignments, as_of).withColumn(
        "_age", whole_years("date_of_birth", as_of))
    return rows.groupBy("organization_id").agg(
        F.count_distinct("person_id").alias("worker_count"),
        F.avg("_age").alias("average_age"),
        F.min("_age").alias("min_age"),
        F.max("_age").alias("max_age"),
    )


def assignment_durations(assignments: DataFrame) -> DataFrame:
    """Mean, min, max and interpolated median duration per department (exact percentile)."""
    rows = assignments.where(F.col("effective_start_date").isNotNull() & F.col("effective_end_date").isNotNull())
    d = _duration_days()
    return rows.groupBy("organization_id").agg(
        F.avg(d).alias("avg_days"),
        F.min(d).alias("min_days"),
        F.max(d).alias("max_days"),
        F.percentile(d, 0.5).alias("median_days"),
    )


def _share(count: str, partition: list[str]) -> Column:
    return F.round(F.col(count) * 100.0 / F.sum(count).over(Window.partitionBy(*partition)), 2)


def nationality_by_department(workers: DataFrame, assignments: DataFrame, as_of) -> DataFrame:
    """Open assignment rows per (department, nationality) and share of the department.

    The share is a window over the already aggregated counts (one row per pair),
    never over the raw rows.
    """
    counts = _open_assignments_of_workers(workers, assignments, as_of).groupBy(
        "organization_id", "nationality").agg(F.count(F.lit(1)).alias("assignment_rows"))
    return counts.withColumn("percentage", _share("assignment_rows", ["organization_id"]))


def contact_types_by_country(addresses: DataFrame, contacts: DataFrame, as_of) -> DataFrame:
    """Address-contact pairs of the same person per (country, contact type), with the country's share.

    Pairs are counted, not built: each side is first reduced to counts per
    (person, country) and (person, contact type), and a pair count is the
    product of the two.  The join therefore carries at most one row per
    distinct value per person, however many rows a person has.
    """
    a = addresses.where(not_ended("date_to", as_of)).groupBy("person_id", "country").agg(
        F.count(F.lit(1)).alias("_addresses"))
    c = contacts.where(not_ended("effective_end_date", as_of)).groupBy("person_id", "contact_type").agg(
        F.count(F.lit(1)).alias("_contacts"))
    pairs = a.join(c, "person_id").groupBy("country", "contact_type").agg(
        F.sum(F.col("_addresses") * F.col("_contacts")).alias("pair_count"))
    return pairs.withColumn("percentage", _share("pair_count", ["country"]))


def full_name_skipping_nulls(first: Column, last: Column) -> Column:
    joined = F.concat_ws(" ", first, last)
    return F.when(joined != "", joined)


def employee_summary(employees: DataFrame, job_titles: DataFrame, organizations: DataFrame,
                     *, salts: int = 32) -> DataFrame:
    """Employees with full name, job title, department and manager name.

    The manager lookup is a self-join on a key where one manager can have a
    tenth of all reports, so it goes through ``salted_join``.
    """
    base = (
        employees.join(job_titles.select("job_id", "job_title"), "job_id", "left")
        .join(organizations.select(F.col("organization_id").alias("department_id"),
                                   F.col("name").alias("department_name")), "department_id", "left")
    )
    managers = employees.select(
        F.col("employee_id").alias("manager_id"),
        full_name_skipping_nulls(F.col("first_name"), F.col("last_name")).alias("manager_name"),
    )
    with_mgr = salted_join(base, managers, ["manager_id"], "left", salt_by=["employee_id"], salts=salts)
    return with_mgr.select(
        "employee_id",
        full_name_skipping_nulls(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "email", "phone_number", "hire_date", "job_title", "department_name", "salary", "commission_pct",
        "manager_name",
    )


SALARY_RANGES = (("0-30K", 30000), ("30K-60K", 60000), ("60K-90K", 90000), ("90K+", None))
SALARY_BANDS = (("Low", 50000), ("Medium", 80000), ("High", 120000), ("Very High", None))


def bin_column(c: Column, bands, lower: float = 0) -> Column:
    """Right-closed bins: (lower, e1] gets the first label, (e1, e2] the second, ...; null at or below ``lower``."""
    expr = F.when(c.isNull() | (c <= lower), F.lit(None).cast("string"))
    for label, upper in bands:
        expr = expr.when(F.lit(True) if upper is None else c <= upper, F.lit(label))
    return expr


def transform_employees(employees: DataFrame, job_titles: DataFrame, organizations: DataFrame, as_of) -> DataFrame:
    """Employee ETL: job title, department, full name, service years, total pay and salary range."""
    joined = (
        employees.join(job_titles.select("job_id", "job_title"), "job_id", "left")
        .join(organizations.select(F.col("organization_id").alias("department_id"),
                                   F.col("name").alias("department_name")), "department_id", "left")
    )
    salary = F.col("salary").cast("double")
    commission = F.col("commission_pct").cast("double")
    return joined.select(
        "employee_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "email",
        "hire_date",
        "job_title",
        "department_name",
        salary.alias("salary"),
        commission.alias("commission_pct"),
        (F.datediff(date_lit(as_of), F.col("hire_date")) / F.lit(365.25)).alias("years_of_service"),
        (salary * (F.lit(1.0) + F.coalesce(commission, F.lit(0.0)))).alias("total_compensation"),
        bin_column(F.col("salary"), SALARY_RANGES).alias("salary_range"),
    )


def salary_bands(employees: DataFrame) -> DataFrame:
    return employees.select("employee_id", "salary", bin_column(F.col("salary"), SALARY_BANDS).alias("salary_band"))


def group_mean_salary(employees: DataFrame, organizations: DataFrame) -> DataFrame:
    means = employees.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("employee_count"), F.avg(F.col("salary").cast("double")).alias("mean_salary"))
    names = organizations.select(F.col("organization_id").alias("department_id"), F.col("name").alias("department_name"))
    return means.join(names, "department_id", "left").select(
        "department_id", "department_name", "employee_count", "mean_salary"
    ).orderBy(F.col("mean_salary").desc_nulls_last(), F.col("department_id").asc_nulls_last())


SEX_CODES = ("F", "M", "X")


def pivot_mean_salary(employees: DataFrame, people_versions: DataFrame, organizations: DataFrame) -> DataFrame:
    """Mean salary by department and the sex of the matched person record, one column per sex code.

    An employee is matched to the worker version with the same first and last
    name (ignoring case and outer spaces).  Several namesakes decide only if they
    agree.  Codes outside F, M and X are pooled as ``other``, and unmatched or
    ambiguous employees and missing codes as ``unknown``, so the columns are the same
    for any data.
    """
    key = [F.lower(F.trim(F.col("first_name"))).alias("_fn"), F.lower(F.trim(F.col("last_name"))).alias("_ln")]
    persons = people_versions.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull()).groupBy(*key).agg(
        F.when((F.min(F.upper("sex")) == F.max(F.upper("sex"))) & F.every(F.col("sex").isNotNull()), F.min("sex")).alias("_sex"))
    emp = employees.select("department_id", "salary", *key)
    matched = emp.join(persons, ["_fn", "_ln"], "left")
    code = (F.when(F.upper("_sex").isin(*SEX_CODES), F.upper("_sex"))
            .when(F.col("_sex").isNotNull(), F.lit("other")).otherwise(F.lit("unknown")))
    pivoted = (
        matched.withColumn("_code", code)
        .groupBy("department_id")
        .pivot("_code", [*SEX_CODES, "other", "unknown"])
        .agg(F.avg(F.col("salary").cast("double")))
    )
    names = organizations.select(F.col("organization_id").alias("department_id"), F.col("name").alias("department_name"))
    return pivoted.join(names, "department_id", "left").select(
        "department_id", "department_name", *[F.col(f"`{c}`").alias(f"mean_salary_{c}") for c in [*SEX_CODES, "other", "unknown"]]
    )


def salary_column_stats(employees: DataFrame) -> DataFrame:
    s = F.col("salary").cast("double")
    counts = employees.where(s.isNotNull()).groupBy(s.alias("_v")).agg(F.count(F.lit(1)).alias(COUNT))
    return employees.agg(
        F.count(s).alias("value_count"), F.avg(s).alias("mean"), F.min(s).alias("min_value"), F.max(s).alias("max_value"),
    ).crossJoin(quantiles(counts, "_v", [0.5]).withColumnRenamed("_q0", "median"))


def approx_salary_quantiles(employees: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per department; rank error at most 1/accuracy of the group size."""
    s = F.col("salary").cast("double")
    q = F.percentile_approx(s, [0.25, 0.5, 0.75], accuracy)
    return employees.where(s.isNotNull()).groupBy("department_id").agg(
        F.count(F.lit(1)).alias("employee_count"), q.alias("_q")
    ).select("department_id", "employee_count", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
             F.col("_q")[2].alias("q75"))


def sample_per_group(employees: DataFrame, n: int = 5, seed: int = 42, by: str = "department_id",
                     key: str = "employee_id") -> DataFrame:
    """Up to ``n`` rows per group, chosen by a seeded hash of the key: repeatable and uniform across seeds."""
    order = F.xxhash64(F.lit(seed), F.col(key))
    w = Window.partitionBy(by).orderBy(order, F.col(key))
    return employees.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def _month(date: Column) -> Column:
    """Months since year 0."""
    return F.year(date) * 12 + F.month(date) - 1


def _last_month_end(date: Column) -> Column:
    """The month of the last month end on or before ``date``."""
    return _month(date) - F.when(date == F.last_day(date), 0).otherwise(1)


def monthly_headcount(assignments: DataFrame, organizations: DataFrame, as_of) -> DataFrame:
    """People with an active primary assignment per organisation and month end, and who came and went since the last.

    Each person's assignments are merged into spells of months.  Only the two ends of a
    spell are counted, so the work doesn't grow with the length of employment.
    """
    last = _last_month_end(date_lit(as_of))
    person = Window.partitionBy("organization_id", "person_id").orderBy("first", "last")
    months = assignments.where(
        (F.col("primary_flag") == "Y") & (F.col("assignment_status_type_id") == 1) & F.col("organization_id").isNotNull()
        & (F.col("effective_start_date") <= date_lit(as_of))
    ).select(
        "organization_id", "person_id", _month(F.col("effective_start_date")).alias("first"),
        F.least(_last_month_end(F.col("effective_end_date")), last).alias("last"),
    ).where("first <= last")
    before = F.max("last").over(person.rowsBetween(Window.unboundedPreceding, -1))
    spells = (
        months.withColumn("new", F.when(F.col("first") <= before + 1, 0).otherwise(1))
        .withColumn("spell", F.sum("new").over(person.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("organization_id", "person_id", "spell").agg(F.min("first").alias("first"), F.max("last").alias("last")))
    moves = spells.select("organization_id", F.inline(F.array(
        F.struct(F.col("first").alias("month"), F.lit(1).alias("starts"), F.lit(0).alias("leaves")),
        F.struct((F.col("last") + 1).alias("month"), F.lit(0).alias("starts"), F.lit(1).alias("leaves")),
    ))).where(F.col("month") <= last)
    moves = moves.groupBy("organization_id", "month").agg(F.sum("starts").alias("starters"), F.sum("leaves").alias("leavers"))
    # A count holds until the organisation's next change.
    organisation = Window.partitionBy("organization_id").orderBy("month")
    counts = moves.select(
        "*", F.sum(F.col("starters") - F.col("leavers")).over(organisation).alias("headcount"),
        F.coalesce(F.lead("month").over(organisation) - 1, last).alias("until"))
    held = counts.select(
        "organization_id", "month", "headcount", "starters", "leavers", F.explode(F.sequence("month", "until")).alias("at"))
    changed = F.col("at") == F.col("month")
    names = organizations.select("organization_id", F.col("name").alias("department_name")).dropDuplicates(["organization_id"])
    return held.where((F.col("headcount") > 0) | changed).join(names, "organization_id", "left").select(
        F.last_day(F.make_date(F.floor(F.col("at") / 12).cast("int"), F.col("at") % 12 + 1, F.lit(1))).alias("month_end"),
        "organization_id", "department_name", "headcount",
        F.when(changed, F.col("starters")).otherwise(0).alias("starters"),
        F.when(changed, F.col("leavers")).otherwise(0).alias("leavers"))
