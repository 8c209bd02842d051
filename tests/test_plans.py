"""Every query plans without Python evaluation and without cartesian products."""

from __future__ import annotations

import inspect

import pytest

from peopledq.plans import queries as Q

WRITING = {"quality_run"}
NAMES = sorted(
    n for n, f in vars(Q).items()
    if inspect.isfunction(f) and f.__module__ == Q.__name__ and not n.startswith("_") and n not in WRITING
    and list(inspect.signature(f).parameters)[:2] == ["spark", "base_dir"]
)


@pytest.mark.parametrize("name", NAMES)
def test_plan_stays_in_the_jvm(spark, small_dir, name):
    plan = getattr(Q, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct"):
        assert node not in plan, f"{name}: {node}"


@pytest.mark.parametrize("name, predicate", [
    ("search_people", "lower(last_name"), ("current_addresses_for", "(date_from")])
def test_rows_are_filtered_before_copies_are_removed(spark, small_dir, name, predicate):
    plan = getattr(Q, name)(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    filters = [i for i, line in enumerate(plan) if "Filter" in line and predicate in line]
    assert filters and filters[-1] > min(i for i, line in enumerate(plan) if "Aggregate" in line)
