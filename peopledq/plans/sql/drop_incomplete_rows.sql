-- Employee rows with no null in any column.
SELECT * FROM employees
WHERE employee_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL
  AND phone_number IS NOT NULL AND hire_date IS NOT NULL AND job_id IS NOT NULL AND department_id IS NOT NULL
  AND manager_id IS NOT NULL AND salary IS NOT NULL AND commission_pct IS NOT NULL
