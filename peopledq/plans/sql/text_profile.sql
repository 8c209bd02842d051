-- Length statistics of name and address text columns.
SELECT 'people.first_name' AS column_name, count(*) AS value_count, CAST(min(length(first_name)) AS INTEGER) AS min_length, CAST(max(length(first_name)) AS INTEGER) AS max_length, avg(length(first_name)) AS mean_length, count(*) FILTER (WHERE trim(first_name) = '') AS blank_count FROM people WHERE first_name IS NOT NULL
UNION ALL
SELECT 'people.last_name' AS column_name, count(*) AS value_count, CAST(min(length(last_name)) AS INTEGER) AS min_length, CAST(max(length(last_name)) AS INTEGER) AS max_length, avg(length(last_name)) AS mean_length, count(*) FILTER (WHERE trim(last_name) = '') AS blank_count FROM people WHERE last_name IS NOT NULL
UNION ALL
SELECT 'person_addresses.address_line1' AS column_name, count(*) AS value_count, CAST(min(length(address_line1)) AS INTEGER) AS min_length, CAST(max(length(address_line1)) AS INTEGER) AS max_length, avg(length(address_line1)) AS mean_length, count(*) FILTER (WHERE trim(address_line1) = '') AS blank_count FROM person_addresses WHERE address_line1 IS NOT NULL
UNION ALL
SELECT 'person_addresses.postal_code' AS column_name, count(*) AS value_count, CAST(min(length(postal_code)) AS INTEGER) AS min_length, CAST(max(length(postal_code)) AS INTEGER) AS max_length, avg(length(postal_code)) AS mean_length, count(*) FILTER (WHERE trim(postal_code) = '') AS blank_count FROM person_addresses WHERE postal_code IS NOT NULL
