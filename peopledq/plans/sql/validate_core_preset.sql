WITH p AS (SELECT DISTINCT * FROM people), a AS (SELECT DISTINCT * FROM person_addresses), c AS (SELECT DISTINCT * FROM contacts),
j AS (SELECT DISTINCT * FROM job_assignments), cells AS (
  SELECT 'people' AS table_name, person_id AS record_id, effective_start_date AS start_date, effective_end_date AS end_date, unnest([
    {'column_name': 'employee_number', 'value': employee_number, 'ok': length(employee_number) BETWEEN 1 AND 50},
    {'column_name': 'first_name', 'value': first_name, 'ok': length(first_name) BETWEEN 2 AND 50},
    {'column_name': 'last_name', 'value': last_name, 'ok': length(last_name) BETWEEN 2 AND 50},
    {'column_name': 'date_of_birth', 'value': date_of_birth::VARCHAR, 'ok': date_of_birth BETWEEN DATE '1900-01-01' AND DATE '2025-06-30'},
    {'column_name': 'sex', 'value': sex, 'ok': sex IN ('M', 'F', 'O')},
    {'column_name': 'marital_status', 'value': marital_status, 'ok': marital_status IN ('S', 'M', 'D', 'W')},
    {'column_name': 'nationality', 'value': nationality, 'ok': length(nationality) BETWEEN 2 AND 3}], recursive := true) FROM p
  UNION ALL SELECT 'person_addresses', address_id, date_from, date_to, unnest([
    {'column_name': 'address_type', 'value': address_type, 'ok': address_type IN ('HOME', 'WORK', 'OTHER')},
    {'column_name': 'address_line1', 'value': address_line1, 'ok': length(address_line1) BETWEEN 1 AND 100},
    {'column_name': 'address_line2', 'value': address_line2, 'ok': coalesce(length(address_line2) <= 100, true)},
    {'column_name': 'town_or_city', 'value': town_or_city, 'ok': length(town_or_city) BETWEEN 1 AND 50},
    {'column_name': 'region_1', 'value': region_1, 'ok': length(region_1) BETWEEN 1 AND 50},
    {'column_name': 'postal_code', 'value': postal_code, 'ok': length(postal_code) BETWEEN 1 AND 20},
    {'column_name': 'country', 'value': country, 'ok': length(country) BETWEEN 2 AND 3}], recursive := true) FROM a
  UNION ALL SELECT 'contacts', contact_id, effective_start_date, effective_end_date, unnest([
    {'column_name': 'contact_type', 'value': contact_type, 'ok': contact_type IN ('EMAIL', 'PHONE')},
    {'column_name': 'primary_flag', 'value': primary_flag, 'ok': primary_flag IN ('Y', 'N')},
    {'column_name': 'contact_value', 'value': contact_value, 'ok': CASE contact_type
      WHEN 'EMAIL' THEN regexp_full_match(contact_value, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
      WHEN 'PHONE' THEN regexp_full_match(contact_value, '\+?1?[0-9]{9,15}') END}], recursive := true) FROM c
  UNION ALL SELECT 'job_assignments', assignment_id, effective_start_date, effective_end_date, unnest([
    {'column_name': 'assignment_number', 'value': assignment_number, 'ok': length(assignment_number) BETWEEN 1 AND 50},
    {'column_name': 'position_id', 'value': position_id::VARCHAR, 'ok': position_id IS NOT NULL},
    {'column_name': 'organization_id', 'value': organization_id::VARCHAR, 'ok': organization_id IS NOT NULL}], recursive := true) FROM j
), dated AS (
  SELECT 'people' AS table_name, person_id AS record_id, effective_start_date AS start_date, effective_end_date AS end_date FROM p
  UNION ALL SELECT 'person_addresses', address_id, date_from, date_to FROM a
  UNION ALL SELECT 'contacts', contact_id, effective_start_date, effective_end_date FROM c
  UNION ALL SELECT 'job_assignments', assignment_id, effective_start_date, effective_end_date FROM j
)
SELECT table_name, record_id, start_date, end_date, column_name, value FROM cells WHERE ok IS NOT TRUE
UNION ALL SELECT *, CASE table_name WHEN 'person_addresses' THEN 'date_from' ELSE 'effective_start_date' END, start_date::VARCHAR FROM dated
  WHERE (start_date BETWEEN DATE '1900-01-01' AND DATE '2099-12-31') IS NOT TRUE
UNION ALL SELECT *, CASE table_name WHEN 'person_addresses' THEN 'date_to' ELSE 'effective_end_date' END, end_date::VARCHAR FROM dated
  WHERE (end_date BETWEEN DATE '1900-01-01' AND DATE '2099-12-31') IS NOT TRUE
UNION ALL SELECT *, 'effective_dates', NULL FROM dated WHERE end_date < start_date
