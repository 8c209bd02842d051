WITH p AS (SELECT DISTINCT * FROM people), a AS (SELECT DISTINCT * FROM person_addresses), c AS (SELECT DISTINCT * FROM contacts),
j AS (SELECT DISTINCT * FROM job_assignments), shared AS (SELECT employee_number FROM p GROUP BY 1 HAVING count(DISTINCT person_id) > 1),
broken AS (
  SELECT 'people' AS table_name, unnest([
    {'c': 'effective_start_date', 'r': 'not_null', 'b': effective_start_date IS NULL}, {'c': 'effective_end_date', 'r': 'not_null', 'b': effective_end_date IS NULL},
    {'c': 'date_of_birth', 'r': 'not_null', 'b': date_of_birth IS NULL}, {'c': 'first_name', 'r': 'not_null', 'b': first_name IS NULL},
    {'c': 'last_name', 'r': 'not_null', 'b': last_name IS NULL}, {'c': 'sex', 'r': 'not_null', 'b': sex IS NULL},
    {'c': 'employee_number', 'r': 'not_null', 'b': employee_number IS NULL},
    {'c': 'effective_start_date', 'r': 'range', 'b': effective_start_date NOT BETWEEN DATE '1900-01-01' AND DATE '4712-12-31'},
    {'c': 'effective_end_date', 'r': 'range', 'b': effective_end_date NOT BETWEEN DATE '1900-01-01' AND DATE '4712-12-31'},
    {'c': 'date_of_birth', 'r': 'range', 'b': date_of_birth NOT BETWEEN DATE '1900-01-01' AND DATE '4712-12-31'},
    {'c': 'first_name', 'r': 'length', 'b': length(first_name) NOT BETWEEN 1 AND 150}, {'c': 'last_name', 'r': 'length', 'b': length(last_name) NOT BETWEEN 1 AND 150},
    {'c': 'first_name', 'r': 'pattern', 'b': NOT regexp_full_match(first_name, '[A-Za-z\s\x0B.\-]+')},
    {'c': 'last_name', 'r': 'pattern', 'b': NOT regexp_full_match(last_name, '[A-Za-z\s\x0B.\-]+')},
    {'c': 'sex', 'r': 'allowed', 'b': sex NOT IN ('M', 'F', 'X')}, {'c': 'employee_number', 'r': 'pattern', 'b': NOT regexp_full_match(employee_number, '[A-Z0-9]+')},
    {'c': 'employee_number', 'r': 'unique', 'b': employee_number IN (SELECT employee_number FROM shared WHERE employee_number IS NOT NULL)}], recursive := true) FROM p
  UNION ALL SELECT 'person_addresses', unnest([
    {'c': 'date_from', 'r': 'not_null', 'b': date_from IS NULL}, {'c': 'date_to', 'r': 'not_null', 'b': date_to IS NULL},
    {'c': 'person_id', 'r': 'not_null', 'b': person_id IS NULL}, {'c': 'address_type', 'r': 'not_null', 'b': address_type IS NULL},
    {'c': 'postal_code', 'r': 'not_null', 'b': postal_code IS NULL}, {'c': 'person_id', 'r': 'references', 'b': person_id NOT IN (SELECT person_id FROM p)},
    {'c': 'address_type', 'r': 'allowed', 'b': address_type NOT IN ('HOME', 'WORK', 'MAILING')},
    {'c': 'postal_code', 'r': 'pattern', 'b': NOT regexp_full_match(postal_code, '[A-Z0-9\s\x0B\-]+')}], recursive := true) FROM a
  UNION ALL SELECT 'contacts', unnest([
    {'c': 'effective_start_date', 'r': 'not_null', 'b': effective_start_date IS NULL}, {'c': 'effective_end_date', 'r': 'not_null', 'b': effective_end_date IS NULL},
    {'c': 'person_id', 'r': 'not_null', 'b': person_id IS NULL}, {'c': 'contact_type', 'r': 'not_null', 'b': contact_type IS NULL},
    {'c': 'contact_value', 'r': 'not_null', 'b': contact_value IS NULL}, {'c': 'person_id', 'r': 'references', 'b': person_id NOT IN (SELECT person_id FROM p)},
    {'c': 'contact_type', 'r': 'allowed', 'b': contact_type NOT IN ('EMAIL', 'PHONE', 'MOBILE')},
    {'c': 'contact_value', 'r': 'pattern', 'b': contact_value IS NOT NULL AND NOT coalesce(CASE WHEN contact_type = 'EMAIL'
      THEN regexp_full_match(contact_value, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
      WHEN contact_type IN ('PHONE', 'MOBILE') THEN regexp_full_match(contact_value, '\+?[0-9\s\x0B\-()]+') END, false)}], recursive := true) FROM c
  UNION ALL SELECT 'job_assignments', unnest([
    {'c': 'effective_start_date', 'r': 'not_null', 'b': effective_start_date IS NULL}, {'c': 'effective_end_date', 'r': 'not_null', 'b': effective_end_date IS NULL},
    {'c': 'person_id', 'r': 'not_null', 'b': person_id IS NULL}, {'c': 'person_id', 'r': 'references', 'b': person_id NOT IN (SELECT person_id FROM p)}], recursive := true) FROM j
)
SELECT table_name, c AS column_name, r AS rule, count(*) FILTER (b) AS violating_rows FROM broken GROUP BY 1, 2, 3
