-- Current workers with each of their contacts.
WITH w AS (
  SELECT person_id, employee_number, first_name, last_name, date_of_birth, nationality, sex, marital_status
  FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY effective_start_date DESC, last_update_date DESC,
                                 effective_end_date DESC) AS rn
    FROM people
    WHERE effective_start_date <= DATE '2025-06-30' AND (effective_end_date IS NULL OR effective_end_date >= DATE '2025-06-30')
  ) WHERE rn = 1
)
SELECT c.contact_id, c.person_id, w.first_name, w.last_name, c.contact_type, c.contact_value, c.primary_flag
FROM (SELECT DISTINCT * FROM contacts) c JOIN w ON c.person_id = w.person_id
