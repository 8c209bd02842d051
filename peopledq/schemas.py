"""Declared schemas of the HR tables this library reads.

Every input is read with one of these schemas instead of being inferred, so a
file whose columns or types drift fails loudly at load time (see
``peopledq.sources.tables``).  Column names are lower case.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
D = T.DateType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PEOPLE = _struct(
    ("person_id", L), ("effective_start_date", D), ("effective_end_date", D),
    ("employee_number", S), ("first_name", S), ("middle_names", S), ("last_name", S),
    ("known_as", S), ("suffix", S), ("sex", S), ("date_of_birth", D), ("date_of_birth_raw", S),
    ("national_identifier", S), ("marital_status", S), ("nationality", S),
    ("current_employee_flag", S), ("business_group_id", L), ("last_update_date", TS),
)

EMAILS = _struct(
    ("email_address_id", L), ("person_id", L), ("email_address", S), ("email_type", S),
    ("primary_flag", S), ("date_from", D), ("date_to", D),
)

PERSON_ADDRESSES = _struct(
    ("address_id", L), ("person_id", L), ("address_type", S), ("address_line1", S),
    ("address_line2", S), ("address_line3", S), ("town_or_city", S), ("region_1", S),
    ("region_2", S), ("postal_code", S), ("country", S), ("primary_flag", S),
    ("date_from", D), ("date_to", D), ("last_update_date", TS),
)

JOB_ASSIGNMENTS = _struct(
    ("assignment_id", L), ("person_id", L), ("effective_start_date", D), ("effective_end_date", D),
    ("assignment_number", S), ("primary_flag", S), ("assignment_type", S),
    ("assignment_status_type_id", L), ("business_group_id", L), ("organization_id", L),
    ("job_id", L), ("position_id", L), ("grade_id", L), ("location_id", L), ("supervisor_id", L),
    ("effective_latest_change", S), ("last_update_date", TS),
)

CONTACTS = _struct(
    ("contact_id", L), ("person_id", L), ("effective_start_date", D), ("effective_end_date", D),
    ("contact_type", S), ("contact_value", S), ("primary_flag", S),
)

TYPE_USAGES = _struct(
    ("person_type_usage_id", L), ("person_id", L), ("person_type_id", L),
    ("effective_start_date", D), ("effective_end_date", D),
)

EMPLOYEES = _struct(
    ("employee_id", L), ("first_name", S), ("last_name", S), ("email", S), ("phone_number", S),
    ("hire_date", D), ("job_id", L), ("department_id", L), ("manager_id", L),
    ("salary", T.DecimalType(18, 2)), ("commission_pct", T.DecimalType(4, 2)),
)

JOB_TITLES = _struct(("job_id", L), ("job_title", S))

PERSON_TYPES = _struct(("person_type_id", L), ("user_person_type", S))

ORGANIZATIONS = _struct(
    ("organization_id", L), ("name", S), ("parent_organization_id", L), ("location_id", L),
    ("business_group_id", L),
)

LOCATIONS = _struct(
    ("location_id", L), ("street_address", S), ("city", S), ("state_province", S),
    ("postal_code", S), ("country_id", S),
)

COUNTRIES = _struct(("country_id", S), ("country_name", S))

SCHEMAS: dict[str, T.StructType] = {
    "people": PEOPLE,
    "emails": EMAILS,
    "person_addresses": PERSON_ADDRESSES,
    "job_assignments": JOB_ASSIGNMENTS,
    "contacts": CONTACTS,
    "type_usages": TYPE_USAGES,
    "employees": EMPLOYEES,
    "job_titles": JOB_TITLES,
    "person_types": PERSON_TYPES,
    "organizations": ORGANIZATIONS,
    "locations": LOCATIONS,
    "countries": COUNTRIES,
}

# Tables that grow with the workforce; the rest are small fixed lookups.
GROWING_TABLES = (
    "people", "emails", "person_addresses", "job_assignments", "contacts", "type_usages", "employees",
)
LOOKUP_TABLES = ("job_titles", "person_types", "organizations", "locations", "countries")

# Natural key columns used by load reports: the business key of each growing table.
NATURAL_KEYS = {
    "people": "employee_number",
    "emails": "email_address_id",
    "person_addresses": "address_id",
    "job_assignments": "assignment_number",
    "contacts": "contact_id",
    "type_usages": "person_type_usage_id",
    "employees": "employee_id",
}

# Column that identifies the person in each growing table.
PERSON_COLUMNS = {name: "person_id" for name in GROWING_TABLES}
PERSON_COLUMNS["employees"] = "employee_id"
