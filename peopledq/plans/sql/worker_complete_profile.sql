-- Every combination of a worker's not-ended address, contact and assignment.
WITH w AS (
  SELECT person_id, employee_number, first_name, last_name, date_of_birth, nationality, sex, marital_status
  FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY effective_start_date DESC, last_update_date DESC,
                                 effective_end_date DESC) AS rn
    FROM people
    WHERE effective_start_date <= DATE '2025-06-30' AND (effective_end_date IS NULL OR effective_end_date >= DATE '2025-06-30')
  ) WHERE rn = 1
)
SELECT w.person_id, w.employee_number, w.first_name, w.last_name, w.date_of_birth, w.nationality,
  a.address_id, a.address_type, a.address_line1, a.town_or_city, a.postal_code,
  c.contact_id, c.contact_type, c.contact_value, j.assignment_id, j.effective_start_date AS assignment_start_date
FROM w
JOIN (SELECT DISTINCT * FROM person_addresses) a ON a.person_id = w.person_id AND (a.date_to IS NULL OR a.date_to > DATE '2025-06-30')
JOIN (SELECT DISTINCT * FROM contacts) c ON c.person_id = w.person_id AND (c.effective_end_date IS NULL OR c.effective_end_date > DATE '2025-06-30')
JOIN (SELECT DISTINCT * FROM job_assignments) j ON j.person_id = w.person_id AND (j.effective_end_date IS NULL OR j.effective_end_date > DATE '2025-06-30')
