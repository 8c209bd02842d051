-- Null count and share of every people column.
SELECT 'person_id' AS column_name, 1 AS position, count(*) FILTER (WHERE person_id IS NULL) AS null_count, round(100.0 * count(*) FILTER (WHERE person_id IS NULL) / count(*), 2) AS null_pct FROM people
UNION ALL
SELECT 'effective_start_date' AS column_name, 2 AS position, count(*) FILTER (WHERE effective_start_date IS NULL) AS null_count, round(100.0 * count(*) FILTER (WHERE effective_start_date IS NULL) / count(*), 2) AS null_pct FROM people
UNION ALL
SELECT 'effective_end_date' AS column_name, 3 AS position, count(*) FILTER (WHERE effective_end_date IS NULL) AS null_count, round(100.0 * count(*) FILTER (WHERE effective_end_date IS NULL) / count(*), 2) AS null_pct FROM people
UNION ALL
SELECT 'employee_number' AS column_name, 4 AS position, count(*) FILTER (WHERE employee_number IS NULL) AS null_count, round(100.0 * count(*) FILTER (WHERE employee_number IS NULL) / count(*), 2) AS null_pct FROM people
UNION ALL
SELECT 'first_name' AS column_name, 5 AS position, count(*) FILTER (WHERE first_name IS NULL) AS null_count, round(100.0 * count(*) FILTER (WHERE first_name IS NULL) / count(*), 2) AS null_pct FROM people
UNION ALL
SELECT 'middle_names' AS column_name, 6 AS position, count(*) FILTER (WHERE middle_names IS NULL) AS null_count, round(100.0 * count(*) FILTER (WHERE middle_names IS NULL) / count(*), 2) AS null_pct FROM people
UNION ALL
SELECT 'last_name' AS column_name, 7 AS position, count(*) FILTER (WHERE last_name IS NULL) AS null_count, round(100.0 * count(*) FILTER (WHERE last_name IS NULL) / count(*), 2) AS null_pct FROM people
UNION ALL
SELECT 'known_as' AS column_name, 8 AS position, count(*) FILTER (WHERE known_as IS NULL) AS null_count, round(100.0 * count(*) FILTER (WHERE known_as IS NULL) / count(*), 2) AS null_pct FROM people
UNION ALL
SELECT 'suffix' AS column_name, 9 AS position, count(*) FILTER (WHERE suffix IS NULL) AS null_count, round(100.0 * count(*) FILTER (WHERE suffix IS NULL) / count(*), 2) AS null_pct FROM people
UNION ALL
SELECT 'sex' AS column_name, 10 AS position, count(*) FILTER (WHERE sex IS NULL) AS null_count, round(100.0 * count(*) FILTER (WHERE sex IS NULL) / count(*), 2) AS null_pct FROM people
UNION ALL
SELECT 'date_of_birth' AS column_name, 11 AS position, count(*) FILTER (WHERE date_of_birth IS NULL) AS null_count, round(100.0 * count(*) FILTER (WHERE date_of_birth IS NULL) / count(*), 2) AS null_pct FROM people
UNION ALL
SELECT 'date_of_birth_raw' AS column_name, 12 AS position, count(*) FILTER (WHERE date_of_birth_raw IS NULL) AS null_count, round(100.0 * count(*) FILTER (WHERE date_of_birth_raw IS NULL) / count(*), 2) AS null_pct FROM people
UNION ALL
SELECT 'national_identifier' AS column_name, 13 AS position, count(*) FILTER (WHERE national_identifier IS NULL) AS null_count, round(100.0 * count(*) FILTER (WHERE national_identifier IS NULL) / count(*), 2) AS null_pct FROM people
UNION ALL
SELECT 'marital_status' AS column_name, 14 AS position, count(*) FILTER (WHERE marital_status IS NULL) AS null_count, round(100.0 * count(*) FILTER (WHERE marital_status IS NULL) / count(*), 2) AS null_pct FROM people
UNION ALL
SELECT 'nationality' AS column_name, 15 AS position, count(*) FILTER (WHERE nationality IS NULL) AS null_count, round(100.0 * count(*) FILTER (WHERE nationality IS NULL) / count(*), 2) AS null_pct FROM people
UNION ALL
SELECT 'current_employee_flag' AS column_name, 16 AS position, count(*) FILTER (WHERE current_employee_flag IS NULL) AS null_count, round(100.0 * count(*) FILTER (WHERE current_employee_flag IS NULL) / count(*), 2) AS null_pct FROM people
UNION ALL
SELECT 'business_group_id' AS column_name, 17 AS position, count(*) FILTER (WHERE business_group_id IS NULL) AS null_count, round(100.0 * count(*) FILTER (WHERE business_group_id IS NULL) / count(*), 2) AS null_pct FROM people
UNION ALL
SELECT 'last_update_date' AS column_name, 18 AS position, count(*) FILTER (WHERE last_update_date IS NULL) AS null_count, round(100.0 * count(*) FILTER (WHERE last_update_date IS NULL) / count(*), 2) AS null_pct FROM people
