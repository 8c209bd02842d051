-- Per department: distinct workers and assignments and mean duration in days.
SELECT organization_id, count(DISTINCT person_id) AS worker_count, count(DISTINCT assignment_id) AS assignment_count,
  avg(CASE WHEN effective_start_date IS NOT NULL AND effective_end_date IS NOT NULL
           THEN date_diff('day', effective_start_date, effective_end_date) END) AS average_duration_days
FROM (SELECT DISTINCT * FROM job_assignments)
GROUP BY organization_id ORDER BY worker_count DESC, organization_id
