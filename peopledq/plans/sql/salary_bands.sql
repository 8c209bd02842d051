-- Right-closed salary bands: Low, Medium, High and Very High.
SELECT employee_id, salary, CASE WHEN salary IS NULL OR salary <= 0 THEN NULL WHEN salary <= 50000 THEN 'Low' WHEN salary <= 80000 THEN 'Medium' WHEN salary <= 120000 THEN 'High' ELSE 'Very High' END AS salary_band FROM employees
