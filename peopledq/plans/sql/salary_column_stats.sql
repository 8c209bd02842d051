-- Count, mean, minimum, maximum and median of non-null salaries.
SELECT count(salary) AS value_count, avg(CAST(salary AS DOUBLE)) AS mean, min(CAST(salary AS DOUBLE)) AS min_value,
  max(CAST(salary AS DOUBLE)) AS max_value, quantile_cont(CAST(salary AS DOUBLE), 0.5) AS median
FROM employees
