"""The review, metrics and writing jobs: properties, brute-force checks and reruns."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import tempfile

from pyspark.sql import functions as F

from peopledq.operators import profile
from peopledq.plans import jobs
from peopledq.plans import queries as Q


def test_review_one_row_per_person_and_masks(spark, small_dir):
    review = Q.dq_review(spark, small_dir)
    rows = review.collect()
    ids = [r.person_id for r in rows]
    assert len(ids) == len(set(ids)) > 0
    people = {(r.person_id): r for r in Q.all_workers(spark, small_dir).collect()}
    for r in rows:
        for masked in (r.masked_first_name, r.masked_last_name):
            if masked is not None:
                assert set(masked[1:]) <= {"*"}
        comment_expected = r.validation_comments is not None
        assert comment_expected == any(
            getattr(r, f) == "Y" for f in ("has_name_issues", "has_email_issues", "has_dob_issues",
                                           "has_nino_issues", "has_address_issues"))
    assert set(ids) <= set(people)


def test_review_nino_flag_matches_validator(spark, small_dir):
    review = Q.dq_review(spark, small_dir).select("person_id", "has_nino_issues")
    issues = Q.consolidated_issues(spark, small_dir)
    nino_people = {r.person_id for r in issues.where(F.col("domain") == "NINO").collect()}
    flagged = {r.person_id for r in review.where(F.col("has_nino_issues") == "Y").collect()}
    assert nino_people == flagged


def test_summary_counts_agree_with_review(spark, small_dir):
    review = Q.dq_review(spark, small_dir)
    summary = Q.dq_summary(spark, small_dir).collect()[0]
    assert summary.total_records == review.count()
    assert summary.email_issues == review.where(F.col("has_email_issues") == "Y").count()
    lines = summary.issues_by_person_type.split("\n")
    assert sum(int(x.rsplit(": ", 1)[1]) for x in lines) == summary.records_with_issues
    assert len(summary.sample_records.split("\n")) == min(5, summary.records_with_issues)


def brute_kendall(xs, ys):
    """Tau-b over all pairs: (concordant - discordant) / sqrt((pairs - x ties) * (pairs - y ties))."""
    n = len(xs)
    s = tx = ty = 0
    for i, j in itertools.combinations(range(n), 2):
        dx, dy = xs[i] - xs[j], ys[i] - ys[j]
        s += ((dx > 0) - (dx < 0)) * ((dy > 0) - (dy < 0))
        tx += dx == 0
        ty += dy == 0
    n0 = n * (n - 1) / 2
    return s / math.sqrt((n0 - tx) * (n0 - ty))


def test_kendall_matches_brute_force(spark):
    xs = [1, 2, 2, 3, 5, 5, 5, 8, 9, 10, 3, 7, 7, 1, 4]
    ys = [2, 1, 4, 4, 3, 3, 9, 8, 8, 1, 0, 5, 5, 2, 6]
    df = spark.createDataFrame(list(zip(map(float, xs), map(float, ys))), "x double, y double")
    got = profile.kendall_tau_b(df, "x", "y").collect()[0]
    assert got.n == len(xs)
    assert abs(got.coefficient - brute_kendall(xs, ys)) < 1e-12


def test_spearman_and_cramers_v_small(spark):
    df = spark.createDataFrame([(1.0, 10.0), (2.0, 20.0), (3.0, 30.0), (4.0, 40.0)], "a double, b double")
    rows = {r.method: r.coefficient for r in profile.numeric_correlations(df, "a", "b").collect()}
    assert abs(rows["spearman"] - 1.0) < 1e-12 and abs(rows["kendall"] - 1.0) < 1e-12
    cat = spark.createDataFrame([("M", "S"), ("M", "S"), ("F", "W"), ("F", "W")], "a string, b string")
    assert abs(profile.cramers_v(cat, "a", "b").collect()[0].coefficient - 1.0) < 1e-12


def test_append_new_is_idempotent(spark, small_dir):
    run = tempfile.mkdtemp(prefix="append-")
    target = os.path.join(run, "target")
    log = os.path.join(run, "log")
    ts = dt.datetime(2025, 6, 30)
    first = jobs.load_work_addresses(spark, small_dir, target, log, ts)
    again = jobs.load_work_addresses(spark, small_dir, target, log, dt.datetime(2025, 7, 1))
    rows = spark.read.parquet(target)
    assert first > 0 and again == 0
    assert rows.count() == rows.select("employee_id").distinct().count() == first
    assert rows.where(F.col("created_date") != F.lit(ts)).count() == 0


def test_history_rerun_replaces_only_its_date(spark, small_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="history-"), "history")
    jobs.append_review_history(spark, small_dir, path, ["2024-12-31", "2025-06-30"])
    before = spark.read.parquet(path).groupBy("snapshot_date").count().collect()
    jobs.append_review_history(spark, small_dir, path, ["2025-06-30"])
    after = spark.read.parquet(path).groupBy("snapshot_date").count().collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))
    assert len(after) == 2


def test_quality_run_resumes(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-")
    first = {r.stage: r.rows_written for r in jobs.quality_run(spark, small_dir, out).collect()}
    assert list(first) and len(first) == 11
    again = {r.stage: r.rows_written for r in jobs.quality_run(spark, small_dir, out).collect()}
    assert first == again
    assert first["dq_review"] == Q.dq_review(spark, small_dir).count()
    assert first["dq_summary"] == 1


def test_sample_per_group_is_repeatable(spark, small_dir):
    a = {r.employee_id for r in Q.sample_per_group(spark, small_dir).collect()}
    b = {r.employee_id for r in Q.sample_per_group(spark, small_dir).collect()}
    c = {r.employee_id for r in Q.sample_per_group(spark, small_dir, seed=7).collect()}
    assert a == b and a != c
    per_group = Q.sample_per_group(spark, small_dir).groupBy("department_id").count()
    assert per_group.where(F.col("count") > 5).count() == 0


def test_export_writes_both_formats(spark, small_dir):
    out = tempfile.mkdtemp(prefix="export-")
    paths = jobs.export_employees(spark, small_dir, out)
    assert spark.read.option("header", True).csv(paths["csv"]).count() == spark.read.parquet(paths["parquet"]).count()


def test_ingest_writes_tables_and_counts(spark, small_dir):
    out = tempfile.mkdtemp(prefix="ingest-")
    counts = {r.table_name: r for r in jobs.ingest(spark, small_dir, out).collect()}
    assert len(counts) == 7
    people = spark.read.parquet(os.path.join(small_dir, "people.parquet"))
    assert counts["people"].rows == people.count()
    assert counts["people"].distinct_rows == people.distinct().count()
    assert counts["people"].distinct_people == people.select("person_id").distinct().count()
    assert spark.read.parquet(os.path.join(out, "emails.parquet")).count() == counts["emails"].rows
