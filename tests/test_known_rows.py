"""Reports, metrics and the review itself on rows whose results were worked out by hand.  All people are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from peopledq.operators import metrics, review, workforce
from peopledq.operators.dob import age_demographics, dob_fix_report, validate_birth_dates
from peopledq.operators.names import clean_names, optional_name_stats
from peopledq.operators.profile import nullity_correlation, table_stats

AS_OF = "2025-06-30"
DAY = dt.date(2020, 1, 1)


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def reviewed(spark):
    data = [(1, "E1", "EMPLOYEE", "N", "N", "N", "N", "N", None), (2, "E2", "EMPLOYEE", "Y", "Y", "N", "N", "N", "Name issues detected"),
            (3, "E3", "CONTRACTOR, EMPLOYEE", "N", "Y", "N", "N", "Y", "Email issues detected"), (4, "E4", "EMPLOYEE", "Y", "Y", "Y", "N", "N", "Name issues detected"),
            (5, None, "CONTRACTOR", "N", "N", "N", "N", "Y", "Address issues detected")]
    return spark.createDataFrame(data, "person_id long, employee_number string, person_types string, " + ", ".join(f"{f} string" for f in review.FLAGS) + ", validation_comments string")


def test_scores(spark, reviewed):
    assert rows(metrics.accuracy_score(reviewed)) == [(5, 1, 20.0)]
    assert rows(metrics.quality_score(review.dq_summary(reviewed))) == [("valid", 1, 20.0, "Red"), ("invalid", 4, 20.0, "Red")]
    totals = "select * from values (10L, 1L), (10L, 3L), (0L, 0L) t(total_records, records_with_issues)"
    assert {r[2:] for r in rows(metrics.quality_score(spark.sql(totals)))} == {(90.0, "Green"), (70.0, "Yellow"), (None, None)}
    issues = spark.createDataFrame([(2, "Name issue: known-as is inconsistent"), (2, "Name issue: MISMATCH"), (3, "Email issue: bad"), (99, "conflict")], "person_id long, issue_description string")
    assert rows(metrics.consistency_score(reviewed, issues)) == [(5, 4, 1, 80.0)]
    versions = spark.createDataFrame([(1, "A", "B", "AB123456C", DAY), (2, "A", " ", "AB123456C", DAY), (3, "A", "B", "AB123456C", DAY), (4, "A", "B", "AB123456C", None)],
                                     "person_id long, first_name string, last_name string, national_identifier string, date_of_birth date")
    emails = spark.createDataFrame([(1, "a@b.cc", DAY, None), (1, "c@b.cc", DAY, None), (2, "a@b.cc", DAY, None), (3, "a@b.cc", DAY, dt.date(2025, 6, 29)), (4, "a@b.cc", DAY, None)],
                                   "person_id long, email_address string, date_from date, date_to date")
    assert rows(metrics.completeness_score(versions, emails, AS_OF)) == [(4, 1, 25.0)]


def test_groups_of_issues(reviewed):
    assert set(rows(metrics.issues_by_person_type(reviewed))) == {
        ("EMPLOYEE", 3, 2, 2, 1, 0, 0, 5, 66.67, 66.67), ("CONTRACTOR, EMPLOYEE", 1, 0, 1, 0, 0, 1, 2, 0.0, 100.0), ("CONTRACTOR", 1, 0, 0, 0, 0, 1, 1, 0.0, 0.0)}
    assert set(rows(metrics.issue_share(reviewed))) == {
        ("person_types", "EMPLOYEE", 2, 50.0), ("person_types", "CONTRACTOR, EMPLOYEE", 1, 25.0), ("person_types", "CONTRACTOR", 1, 25.0),
        ("comment", "Name issues detected", 2, 50.0), ("comment", "Email issues detected", 1, 25.0), ("comment", "Address issues detected", 1, 25.0)}
    assert set(rows(metrics.issue_heatmap(reviewed))) == {
        ("EMPLOYEE", "Name issues detected", 2), ("CONTRACTOR, EMPLOYEE", "Email issues detected", 1), ("CONTRACTOR", "Address issues detected", 1)}
    assert rows(metrics.issue_cooccurrence(reviewed)) == [("N", "N", "N", "N", 2), ("N", "Y", "N", "N", 1), ("Y", "Y", "N", "N", 1), ("Y", "Y", "Y", "N", 1)]
    assert set(rows(metrics.business_impact(reviewed))) == {("Name issues detected", 2, 2, 0), ("Email issues detected", 1, 1, 1), ("Address issues detected", 1, 0, 1)}
    assert rows(review.priority_records(reviewed)) == [
        (4, "E4", "EMPLOYEE", 3, "Name issues detected"), (2, "E2", "EMPLOYEE", 2, "Name issues detected"), (3, "E3", "CONTRACTOR, EMPLOYEE", 2, "Email issues detected"),
        (5, None, "CONTRACTOR", 1, "Address issues detected")]
    summary = review.dq_summary(reviewed).first()
    assert tuple(summary)[:8] == (5, 4, 80.0, 2, 3, 1, 0, 2)
    assert summary.issues_by_person_type == "CONTRACTOR: 1\nCONTRACTOR, EMPLOYEE: 1\nEMPLOYEE: 2"
    assert summary.sample_records.startswith("2 | Issues: Name issues detected\n3 | ")


def test_history_over_dates(spark):
    flags = ["N"] * 5
    data = [(d, p, "EMPLOYEE", *(["Y", *flags[1:]] if issue == "Y" else flags), issue, None) for d, p, issue in [
        ("2024-06-30", 1, "Y"), ("2024-06-30", 2, "Y"), ("2024-06-30", 3, "N"), ("2024-12-31", 1, "N"), ("2025-06-30", 1, "Y"), ("2025-06-30", 2, "Y")]]
    history = spark.createDataFrame(data, ", ".join(f"{c} {'long' if c == 'person_id' else 'string'}" for c in metrics.HISTORY_COLUMNS)).withColumn("snapshot_date", F.col("snapshot_date").cast("date"))
    june, december, last = dt.date(2024, 6, 30), dt.date(2024, 12, 31), dt.date(2025, 6, 30)
    assert rows(metrics.issue_trend(history)) == [(june, 3, 2, 2, 0, 0, 0, 0, 33.33), (december, 1, 0, 0, 0, 0, 0, 0, 100.0), (last, 2, 2, 2, 0, 0, 0, 0, 0.0)]
    assert rows(metrics.cumulative_issues(history)) == [(june, 2, 2), (december, 0, 2), (last, 2, 4)]
    assert rows(metrics.resolution_rate(history)) == [(june, 2, 1, 50.0), (last, 2, 0, 0.0)]


PEOPLE = ("person_id long, effective_start_date date, effective_end_date date, employee_number string, first_name string, middle_names string, last_name string, known_as string, "
          "suffix string, sex string, date_of_birth date, date_of_birth_raw string, national_identifier string, current_employee_flag string, last_update_date timestamp")


def person(i, **changed):
    row = {"person_id": i, "start": DAY, "end": None, "number": f"E{i}", "first": "Ann", "middle": None, "last": "Lee", "known_as": None, "suffix": None, "sex": "F",
           "born": dt.date(1985, 5, 5), "raw": "1985-05-05", "nino": "AB123456C", "flag": "Y", "updated": dt.datetime(2020, 1, 1)} | changed
    return tuple(row.values())


def test_review_flags_each_domain(spark):
    people = spark.createDataFrame([
        person(1), person(2, last="  "), person(3, known_as="Zed"), person(4), person(5), person(6, born=None, raw="rubbish"), person(7, nino="AB12345OC"), person(8, nino=None), person(9), person(10),
        person(11, flag="N"), person(12, start=dt.date(2026, 1, 1)), person(13), person(14, first="Old"), person(14, start=dt.date(2024, 1, 1), first="Bo", last=None)], PEOPLE)
    usages = spark.createDataFrame([(i, 1, DAY, dt.date(4712, 12, 31)) for i in range(1, 13)] + [(13, 1, DAY, dt.date(2021, 1, 1)), (14, 1, DAY, dt.date(4712, 12, 31)), (14, 2, DAY, dt.date(4712, 12, 31))],
                                   "person_id long, person_type_id long, effective_start_date date, effective_end_date date")
    types = spark.createDataFrame([(1, "EMPLOYEE"), (2, "CONTRACTOR")], "person_type_id long, user_person_type string")
    emails = spark.createDataFrame([(1, 1, "ann@x.com", DAY, None), (2, 4, "bad", DAY, None), (3, 5, "S@x.com", DAY, None), (4, 77, "s@x.com", DAY, dt.date(2021, 1, 1)), (5, 9, "bad", DAY, dt.date(2021, 1, 1))],
                                   "email_address_id long, person_id long, email_address string, date_from date, date_to date")
    addresses = spark.createDataFrame([(1, 1, "1 High St", "BA1 1AA", DAY, None), (2, 9, "High St", "BA1 1AA", DAY, None), (3, 10, "1 High St", "12345", DAY, None), (4, 8, "x", "x", DAY, dt.date(2021, 1, 1))],
                                      "address_id long, person_id long, address_line1 string, postal_code string, date_from date, date_to date")
    found = {r.person_id: r for r in review.dq_review(people, usages, types, emails, addresses, AS_OF).collect()}
    flags = {i: "".join(d[0] for d in review.DOMAINS if r[f"has_{d}_issues"] == "Y") for i, r in found.items()}
    assert flags == {1: "", 2: "n", 3: "n", 4: "e", 5: "e", 6: "d", 7: "n", 8: "", 9: "a", 10: "a", 14: "n"}
    assert (found[7].has_nino_issues, found[7].has_name_issues, found[7].validation_comments) == ("Y", "N", "NINO issues detected")
    assert (found[14].person_type_count, found[14].person_types, found[14].masked_first_name, found[14].has_missing_name) == (2, "CONTRACTOR, EMPLOYEE", found[14].masked_first_name, "Y")
    assert found[14].masked_first_name.startswith("B") and found[1].validation_comments is None


def test_people_reports(spark):
    people = spark.createDataFrame([
        person(1, middle="x", suffix="Jr"), person(2, born=dt.date(2000, 7, 1), known_as=" "), person(3, born=None, raw="1980-31-12"), person(4, born=dt.date(1900, 1, 1), raw="1900-01-01", sex="M")], PEOPLE)
    assert rows(optional_name_stats(clean_names(people))) == [(4, 1, 0, 1)]
    checked = validate_birth_dates(people, AS_OF)
    assert {(r.person_id, r.adjusted_date_of_birth, r.original_age, r.suggested_age) for r in dob_fix_report(checked, AS_OF).collect()} == {
        (3, dt.date(1980, 12, 31), None, 44), (4, dt.date(2000, 1, 1), 125, 25)}
    bands = age_demographics(checked)
    assert sum(r.record_count for r in bands.collect()) == 3 and [r.percentage for r in bands.collect()] == [33.33] * 3
    workers = people.withColumns({"nationality": F.lit("GB"), "marital_status": F.lit("S")})
    assert rows(workforce.worker_demographics(workers, AS_OF)) == [("GB", "F", "S", 3, 32.0), ("GB", "M", "S", 1, 125.0)]
    assert {tuple(r) for r in nullity_correlation(people, ["middle_names", "suffix", "date_of_birth", "last_name"]).select("field_a", "field_b", F.round("correlation", 4)).collect()} == {
        ("middle_names", "suffix", 1.0), ("middle_names", "date_of_birth", 0.3333), ("suffix", "date_of_birth", 0.3333),
        ("middle_names", "last_name", None), ("suffix", "last_name", None), ("date_of_birth", "last_name", None)}
    assert set(rows(table_stats({"a": people.union(people.limit(1)), "b": people.limit(0)}))) == {("a", 5, 4), ("b", 0, 0), ("TOTAL", 5, 4)}


def test_namesakes_decide_only_together(spark):
    people = spark.createDataFrame([person(1), person(2, first="Bo"), person(3, first="bo ", sex="M"), person(4, first="Cy", sex="M"), person(5, first="Cy", sex="m"), person(6, first="Di", sex="?")], PEOPLE)
    employees = spark.createDataFrame([(10, n, "LEE", 100.0 * i) for i, n in enumerate(["Ann", "Bo", "Cy", "Di", "None"], 1)], "department_id long, first_name string, last_name string, salary double")
    units = spark.createDataFrame([(10, "Ops")], "organization_id long, name string")
    found = workforce.pivot_mean_salary(employees, people, units).first().asDict()
    assert (found["mean_salary_F"], found["mean_salary_M"], found["mean_salary_X"], found["mean_salary_other"], found["mean_salary_unknown"]) == (100.0, 300.0, None, 400.0, 350.0)


def test_a_constant_column_has_no_correlation(spark):
    from peopledq.operators.profile import numeric_correlations

    pairs = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, y double")
    assert {(r.method, r.n, r.coefficient) for r in numeric_correlations(pairs, "x", "y").collect()} == {(m, 3, None) for m in ("pearson", "spearman", "kendall")}
