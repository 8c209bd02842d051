"""Row-level validators on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from peopledq.operators.dob import validate_birth_dates
from peopledq.operators.names import clean_names
from peopledq.operators.nino import nino_fix_report, validate_ni_numbers
from peopledq.schemas import PEOPLE

AS_OF = dt.date(2025, 6, 30)


def person(pid, **kw):
    row = {f.name: None for f in PEOPLE.fields}
    row.update(person_id=pid, effective_start_date=dt.date(2020, 1, 1), effective_end_date=None,
               business_group_id=1, last_update_date=dt.datetime(2020, 1, 1))
    row.update(kw)
    return tuple(row[f.name] for f in PEOPLE.fields)


def people_df(spark, rows):
    return spark.createDataFrame(rows, PEOPLE)


def test_name_cleansing(spark):
    rows = [
        person(1, first_name="  jOHN\t", last_name="o ' brien - smith", known_as="J", suffix="Jr"),
        person(2, first_name="mary  ann", last_name="macdonald", known_as="MARY ANN", suffix="III 2"),
        person(3, first_name="   ", last_name="mack", known_as="MMack", suffix="Sr."),
        person(4, first_name="émile", last_name="mcgregor", known_as="Emi", suffix="II "),
    ]
    out = {r.person_id: r for r in clean_names(people_df(spark, rows)).collect()}
    assert (out[1].first_name, out[1].last_name, out[1].suffix) == ("John", "O'Brien-Smith", "Jr")
    assert out[1].has_name_inconsistency == "Y"
    assert (out[2].first_name, out[2].last_name, out[2].known_as) == ("Mary Ann", "MacDonald", "Mary Ann")
    assert out[2].suffix is None and out[2].has_name_inconsistency == "N"
    assert out[3].first_name is None and out[3].has_missing_required == "Y"
    assert out[3].last_name == "MacK"
    assert (out[4].first_name, out[4].last_name) == ("Émile", "McGregor")
    assert out[4].suffix is None


def test_birth_date_statuses(spark):
    rows = [
        person(1, date_of_birth=None, date_of_birth_raw=None),
        person(2, date_of_birth=None, date_of_birth_raw="1985-13-05"),
        person(3, date_of_birth=None, date_of_birth_raw="31/02/1980"),
        person(4, date_of_birth=dt.date(2025, 12, 1)),
        person(12, date_of_birth=dt.date(2030, 1, 1)),
        person(5, date_of_birth=dt.date(1890, 5, 1)),
        person(6, date_of_birth=dt.date(1905, 3, 1)),
        person(7, date_of_birth=dt.date(2015, 1, 1)),
        person(8, date_of_birth=dt.date(1950, 1, 1)),
        person(9, date_of_birth=dt.date(1990, 1, 1), effective_start_date=dt.date(1989, 1, 1)),
        person(10, date_of_birth=dt.date(2005, 1, 1), effective_start_date=dt.date(2015, 1, 1)),
        person(11, date_of_birth=dt.date(1980, 6, 30)),
    ]
    out = {r.person_id: r for r in validate_birth_dates(people_df(spark, rows), AS_OF).collect()}
    status = {k: v.dob_validation_status for k, v in out.items()}
    assert status == {1: "NULL", 2: "TRANSPOSED", 3: "INVALID", 4: "FUTURE", 5: "INVALID", 6: "CENTURY_ERROR",
                      7: "WARNING", 8: "SENIOR", 9: "CROSS_ERROR", 10: "CROSS_WARNING", 11: "VALID", 12: "INVALID"}
    assert out[2].adjusted_date_of_birth == dt.date(1985, 5, 13)
    assert out[6].adjusted_date_of_birth == dt.date(2005, 3, 1)
    assert out[11].age_years == 45 and out[11].age_group == "40-49"
    assert out[8].age_group == "70+" and out[7].age_group == "Under 20"
    assert out[2].age_group is None and out[4].age_years is None


def test_nino_rules(spark):
    values = {1: "ab 12 34 56 c", 2: "OO123456A", 3: "TN123456A", 4: "DA123456A", 5: "AO123456A", 6: "GB123456A",
              7: "AB123456E", 8: "AB12O4S6C", 9: "  ", 10: "PP999999A", 11: "ZZ1234"}
    rows = [person(k, national_identifier=v) for k, v in values.items()]
    out = {r.person_id: r for r in validate_ni_numbers(people_df(spark, rows)).collect()}
    assert 9 not in out
    assert out[1].national_identifier == "AB 123456C" and out[1].nino_validation_status == "VALID"
    got = {k: out[k].nino_validation_status for k in out}
    assert got == {1: "VALID", 2: "ADMINISTRATIVE", 3: "TEMPORARY", 4: "INVALID", 5: "INVALID", 6: "INVALID",
                   7: "INVALID", 8: "INVALID", 10: "ADMINISTRATIVE", 11: "INVALID"}
    assert out[8].suggested_nino == "AB 120456C"
    assert out[4].suggested_nino is None and out[11].suggested_nino is None


def test_validators_keep_row_count(spark):
    rows = [person(i, first_name=f"n{i}", date_of_birth=dt.date(1980, 1, 1 + i % 28)) for i in range(50)]
    df = people_df(spark, rows).repartition(7)
    assert clean_names(df).count() == 50
    assert validate_birth_dates(df, AS_OF).where(F.col("dob_validation_status").isNull()).count() == 0


def test_ni_number_repairs(spark):
    # Numbers made up for the test.
    rows = [person(1, national_identifier="ab 12O4S6c", employee_number="7"), person(2, national_identifier="AB123456C"), person(3)]
    out = [tuple(r)[3:] for r in nino_fix_report(people_df(spark, rows)).collect()]
    assert out == [("7", "AB12O4S6C", "AB 120456C", "O/0, S/5")]
