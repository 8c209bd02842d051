-- Current workers with each of their addresses.
WITH w AS (
  SELECT person_id, employee_number, first_name, last_name, date_of_birth, nationality, sex, marital_status
  FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY effective_start_date DESC, last_update_date DESC,
                                 effective_end_date DESC) AS rn
    FROM people
    WHERE effective_start_date <= DATE '2025-06-30' AND (effective_end_date IS NULL OR effective_end_date >= DATE '2025-06-30')
  ) WHERE rn = 1
)
SELECT a.address_id, a.person_id, w.first_name, w.last_name, a.address_type, a.address_line1, a.town_or_city,
  a.region_1 AS state, a.country
FROM (SELECT DISTINCT * FROM person_addresses) a JOIN w ON a.person_id = w.person_id
