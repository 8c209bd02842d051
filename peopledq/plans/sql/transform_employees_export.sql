-- Employee ETL: job title, department, full name, service years, total pay and salary range.
SELECT e.employee_id, e.first_name || ' ' || e.last_name AS full_name, e.email, e.hire_date, j.job_title,
  o.name AS department_name, CAST(e.salary AS DOUBLE) AS salary, CAST(e.commission_pct AS DOUBLE) AS commission_pct,
  date_diff('day', e.hire_date, DATE '2025-06-30') / 365.25 AS years_of_service,
  CAST(e.salary AS DOUBLE) * (1.0 + coalesce(CAST(e.commission_pct AS DOUBLE), 0.0)) AS total_compensation,
  CASE WHEN e.salary IS NULL OR e.salary <= 0 THEN NULL WHEN e.salary <= 30000 THEN '0-30K' WHEN e.salary <= 60000 THEN '30K-60K' WHEN e.salary <= 90000 THEN '60K-90K' ELSE '90K+' END AS salary_range
FROM employees e
LEFT JOIN job_titles j ON e.job_id = j.job_id
LEFT JOIN organizations o ON e.department_id = o.organization_id
