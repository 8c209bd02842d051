-- Per department: mean, minimum, maximum and median assignment duration in days.
WITH d AS (
  SELECT organization_id, date_diff('day', effective_start_date, effective_end_date) AS days
  FROM (SELECT DISTINCT * FROM job_assignments)
  WHERE effective_start_date IS NOT NULL AND effective_end_date IS NOT NULL
)
SELECT organization_id, avg(days) AS avg_days, CAST(min(days) AS INTEGER) AS min_days, CAST(max(days) AS INTEGER) AS max_days,
  quantile_cont(days, 0.5) AS median_days
FROM d GROUP BY organization_id
