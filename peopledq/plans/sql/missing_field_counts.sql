-- Null counts of required person and address fields.
SELECT 'people' AS table_name, 'first_name' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE first_name IS NULL) AS missing FROM people
UNION ALL SELECT 'people', 'last_name', count(*), count(*) FILTER (WHERE last_name IS NULL) FROM people
UNION ALL SELECT 'people', 'employee_number', count(*), count(*) FILTER (WHERE employee_number IS NULL) FROM people
UNION ALL SELECT 'person_addresses', 'address_line1', count(*), count(*) FILTER (WHERE address_line1 IS NULL) FROM person_addresses
UNION ALL SELECT 'person_addresses', 'town_or_city', count(*), count(*) FILTER (WHERE town_or_city IS NULL) FROM person_addresses
UNION ALL SELECT 'person_addresses', 'country', count(*), count(*) FILTER (WHERE country IS NULL) FROM person_addresses
