-- Not-ended assignment rows per department and nationality with the department share.
WITH w AS (
  SELECT person_id, employee_number, first_name, last_name, date_of_birth, nationality, sex, marital_status
  FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY effective_start_date DESC, last_update_date DESC,
                                 effective_end_date DESC) AS rn
    FROM people
    WHERE effective_start_date <= DATE '2025-06-30' AND (effective_end_date IS NULL OR effective_end_date >= DATE '2025-06-30')
  ) WHERE rn = 1
),
j AS (
  SELECT a.organization_id, w.nationality
  FROM (SELECT DISTINCT * FROM job_assignments) a JOIN w ON a.person_id = w.person_id
  WHERE a.effective_end_date IS NULL OR a.effective_end_date > DATE '2025-06-30'
),
g AS (SELECT organization_id, nationality, count(*) AS assignment_rows FROM j GROUP BY 1, 2)
SELECT organization_id, nationality, assignment_rows,
  round(100.0 * assignment_rows / sum(assignment_rows) OVER (PARTITION BY organization_id), 2) AS percentage
FROM g
