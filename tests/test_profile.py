"""The column profile agrees with pandas on the same rows."""

from __future__ import annotations

import math
import os

import pandas as pd

from peopledq.plans import queries as Q


def close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))


def test_profile_columns_matches_pandas(spark, small_dir):
    got = {r.column_name: r for r in Q.profile_columns(spark, small_dir).collect()}
    pdf = pd.read_parquet(os.path.join(small_dir, "job_assignments.parquet"))
    assert set(got) == set(pdf.columns)
    for name in pdf.columns:
        col = pdf[name]
        r = got[name]
        assert r.total_rows == len(col) and r.missing == int(col.isna().sum()), name
        assert r.distinct_values == col.dropna().nunique(), name
        if r.data_type == "bigint":
            v = col.dropna().astype("float64")
            assert close(r.mean, v.mean()) and close(r.stddev, v.std(ddof=1)), name
            assert close(r.min_value, v.min()) and close(r.max_value, v.max()), name
            for q, got_q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
                assert close(got_q, v.quantile(q)), (name, q)
        else:
            assert r.mean is None and r.median is None, name


def test_sql_preview_and_projection(spark, small_dir):
    from pyspark.sql import functions as F

    from peopledq.operators import profile
    from peopledq.sources.tables import run_query

    n = run_query(spark, small_dir, "SELECT count(*) AS n FROM people WHERE sex = :sex", {"sex": "F"}).collect()[0].n
    assert n == spark.read.parquet(os.path.join(small_dir, "people.parquet")).where(F.col("sex") == "F").count()
    emp = spark.read.parquet(os.path.join(small_dir, "employees.parquet"))
    ids = [r.employee_id for r in emp.select("employee_id").orderBy("employee_id").collect()]
    assert [r.employee_id for r in profile.preview(emp, ["employee_id"], 3).collect()] == ids[:3]
    assert [r.employee_id for r in profile.preview(emp, ["employee_id"], 3, position="tail").collect()] == ids[-3:]
    assert [r.employee_id for r in profile.preview(emp, ["employee_id"], 3, 5, "page").collect()] == ids[5:8]
    picked = profile.select_columns(emp, drop=["email"], rename={"salary": "pay"}, where=F.col("salary") > 0)
    assert "email" not in picked.columns and "pay" in picked.columns
    means = profile.group_mean(emp, ["department_id"], "salary")
    assert means.count() == emp.select("department_id").distinct().count()
    pivot = profile.pivot_mean(emp.withColumn("band", F.when(F.col("salary") > 50000, "hi").otherwise("lo")),
                               "department_id", "band", "salary", ["hi", "lo"])
    assert pivot.columns == ["department_id", "hi", "lo"]


def test_a_single_value_has_no_deviation(spark):
    from peopledq.operators.profile import profile_columns

    row = profile_columns(spark.createDataFrame([(5,), (None,)], "n long")).first()
    assert (row.mean, row.stddev, row.distinct_values) == (5.0, None, 1)


def test_ranks_and_quantiles_equal_pandas(spark):
    import random

    from pyspark.sql import functions as F

    from peopledq.operators.ranks import quantiles, with_rows_before

    draw = random.Random(6)
    pdf = pd.DataFrame({"g": draw.choices(["a", "b"], [9, 1], k=3000), "v": [float(draw.choice([1, 2, draw.randint(-500, 500)])) for _ in range(3000)]})
    pdf.loc[len(pdf)] = ["one", 4.0]
    counts = spark.createDataFrame(pdf).groupBy("g", "v").agg(F.count(F.lit(1)).alias("_c"))
    expected = pdf.groupby("g")["v"].rank(method="min") - 1
    found = {(r.g, r.v): r._before for r in with_rows_before(counts, "v", ["g"]).collect()}
    assert all(found[g, v] == before for g, v, before in zip(pdf.g, pdf.v, expected))
    for r in quantiles(counts, "v", [0, 0.1, 0.5, 1], ["g"]).collect():
        assert all(close(r[f"_q{i}"], pdf[pdf.g == r.g]["v"].quantile(q)) for i, q in enumerate([0, 0.1, 0.5, 1]))


def test_association_matrix_by_hand(spark):
    from peopledq.operators.profile import association_matrix

    rows = [(0, 1, "a", "p"), (10, 2, "b", "p"), (5, 3, "b", "q"), (1, 4, "a", "q"), (None, 5, "c", None), (10, None, None, "p")]
    found = {(r.column_a, r.column_b): (r.method, r.n, r.coefficient) for r in association_matrix(
        spark.createDataFrame(rows, "x long, y long, c string, d string"), ["x", "y"], ["c", "d"]).collect()}
    # x has the classes 0, 9, 5 and 1 beside c: each class lies in one category.  c and d are independent.
    assert found["x", "y"][:2] == ("spearman", 4) and close(found["x", "y"][2], 0.2)
    assert found["x", "c"][:2] == ("cramers_v", 4) and close(found["x", "c"][2], 1.0)
    assert found["c", "d"][:2] == ("cramers_v", 4) and close(found["c", "d"][2], 0.0)
    assert found["y", "c"][1] == 5 and found["x", "d"][1] == 5 and len(found) == 6
    constant = association_matrix(spark.createDataFrame([(1, 1, "a", "b")] * 3, "x long, y long, c string, d string"), ["x", "y"], ["c", "d"])
    assert {(r.n, r.coefficient) for r in constant.collect()} == {(3, None)}
    assert {(r.n, r.coefficient) for r in association_matrix(constant.selectExpr("1 x", "2 y", "'a' c", "'b' d").limit(0), ["x", "y"], ["c", "d"]).collect()} == {(0, None)}
