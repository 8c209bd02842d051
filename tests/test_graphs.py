"""Groups of duplicate people and the organisation hierarchy against plain Python: long chains, cycles and hot keys."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from peopledq.operators.duplicates import duplicate_people
from peopledq.operators.metrics import organisation_quality
from peopledq.operators.review import FLAGS
from peopledq.plans import queries as Q


def least_reached(edges) -> dict[int, int]:
    least = {n: n for e in edges for n in e}

    def find(n):
        while least[n] != n:
            n = least[n]
        return n

    for a, b in edges:
        one, other = find(a), find(b)
        least[max(one, other)] = min(one, other)
    return {n: find(n) for n in least}


def person(i, first, last, born, nino, start="2020-01-01"):
    return (i, dt.date.fromisoformat(start), None, first, None, last, None, None, born and dt.date.fromisoformat(born), nino)


def test_duplicate_people_chain_over_both_kinds_of_key(spark):
    # Made up for the test: names, birth dates and NI numbers.
    rows = [person(5, "ann", "lee", "1980-01-01", "AB123456C"), person(5, "Ann", "Lee", "1980-01-01", "ab 12 34 56 c", "2021-01-01"),
            person(3, "Ann ", "LEE", "1980-01-01", None), person(9, "Bo", "Ray", "1970-02-02", "AB123456C"), person(8, "Bo", "Ray", "1970-02-02", "JG123456A"),
            person(1, "Únă", "Day", "1980-01-01", "QQ123456C"), person(2, "Una", "Day", "1980-01-01", "QQ123456C"), person(4, None, "Lee", "1980-01-01", " "),
            *(person(i, "Jo", "Hot", "1990-09-09", None) for i in range(100, 400))]
    people = spark.createDataFrame(rows, "person_id long, effective_start_date date, effective_end_date date, first_name string, middle_names string, last_name string, "
                                         "known_as string, suffix string, date_of_birth date, national_identifier string")
    found = {tuple(r) for r in duplicate_people(people).collect()}
    assert found == {(3, 3, 4, "NAME_DOB"), (5, 3, 4, "BOTH"), (8, 3, 4, "NAME_DOB"), (9, 3, 4, "BOTH"), *((i, 100, 300, "NAME_DOB") for i in range(100, 400))}
    assert duplicate_people(people.limit(0)).count() == 0


def test_duplicate_people_of_the_tables_equal_union_find(spark, medium_dir):
    keys = defaultdict(set)
    for r in Q.clean_person_names(spark, medium_dir).join(Q._tables(spark, medium_dir).distinct("people").select(
            "person_id", "effective_start_date", "effective_end_date", "date_of_birth"), ["person_id", "effective_start_date"]).collect():
        if r.first_name and r.last_name and r.date_of_birth:
            keys[r.first_name, r.last_name, r.date_of_birth].add(r.person_id)
    for r in Q.validate_ni_numbers(spark, medium_dir).where("nino_validation_status = 'VALID'").collect():
        keys[r.national_identifier].add(r.person_id)
    groups = least_reached([(min(ids), i) for ids in keys.values() if len(ids) > 1 for i in ids])
    assert {(r.person_id, r.group_id) for r in Q.duplicate_people(spark, medium_dir).collect()} == set(groups.items())


def test_organisation_counts_each_employee_once(spark):
    day = dt.date(2024, 1, 1)
    units = spark.createDataFrame([(1, "top", None), (2, "mid", 1), (3, "low", 2), (4, "ring a", 5), (5, "ring b", 4), (6, "empty", 1)],
                                  "organization_id long, name string, parent_organization_id long")
    assigned = [(p, o, day, None, "Y", "E", "Y") for p, o in [(1, 2), (1, 3), (2, 3), (2, 3), (3, 1), (4, 5), (5, 77), (6, 3)]]
    assignments = spark.createDataFrame(assigned, "person_id long, organization_id long, effective_start_date date, effective_end_date date, "
                                                  "primary_flag string, assignment_type string, effective_latest_change string")
    review = spark.createDataFrame([(p, *("Y" if p == 2 and f == FLAGS[-1] else "N" for f in FLAGS)) for p in range(1, 6)],
                                   "person_id long, " + ", ".join(f"{f} string" for f in FLAGS))
    found = {tuple(r) for r in organisation_quality(review, assignments, units, "2025-06-30").drop("organization_name", "parent_organization_id").collect()}
    assert found == {(1, 1, 3, 1, 66.67), (2, 1, 2, 1, 50.0), (3, 2, 2, 1, 50.0), (4, 0, 1, 0, 100.0), (5, 1, 1, 0, 100.0)}
