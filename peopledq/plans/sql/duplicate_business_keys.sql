-- Employee numbers shared by different people and assignment numbers shared by different assignments.
SELECT 'employee_number' AS key_type, employee_number AS key_value, count(DISTINCT person_id) AS owner_count,
  count(*) AS row_count
FROM (SELECT DISTINCT * FROM people) WHERE employee_number IS NOT NULL
GROUP BY employee_number HAVING count(DISTINCT person_id) >= 2
UNION ALL
SELECT 'assignment_number', assignment_number, count(DISTINCT assignment_id), count(*)
FROM (SELECT DISTINCT * FROM job_assignments) WHERE assignment_number IS NOT NULL
GROUP BY assignment_number HAVING count(DISTINCT assignment_id) >= 2
