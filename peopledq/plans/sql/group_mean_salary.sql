-- Mean salary per department, highest first.
SELECT e.department_id, o.name AS department_name, count(*) AS employee_count, avg(CAST(e.salary AS DOUBLE)) AS mean_salary
FROM employees e LEFT JOIN organizations o ON e.department_id = o.organization_id
GROUP BY e.department_id, o.name
ORDER BY mean_salary DESC NULLS LAST, e.department_id NULLS LAST
