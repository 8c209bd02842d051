WITH month_ends AS (
  SELECT last_day(CAST(m AS DATE)) AS month_end
  FROM generate_series((SELECT date_trunc('month', min(effective_start_date)) FROM job_assignments), TIMESTAMP '2025-06-01', INTERVAL 1 MONTH) AS g(m)
), present AS (
  SELECT DISTINCT month_end, organization_id, person_id
  FROM month_ends JOIN job_assignments
    ON CAST(effective_start_date AS DATE) <= month_end AND (effective_end_date IS NULL OR CAST(effective_end_date AS DATE) >= month_end)
  WHERE primary_flag = 'Y' AND assignment_status_type_id = 1 AND organization_id IS NOT NULL
), compared AS (
  SELECT coalesce(n.month_end, last_day(b.month_end + INTERVAL 1 DAY)) AS month_end,
         coalesce(n.organization_id, b.organization_id) AS organization_id, n.person_id AS now_here, b.person_id AS here_before
  FROM present n FULL JOIN present b
    ON n.organization_id = b.organization_id AND n.person_id = b.person_id AND n.month_end = last_day(b.month_end + INTERVAL 1 DAY)
)
SELECT CAST(month_end AS DATE) AS month_end, organization_id,
       (SELECT min(o.name) FROM organizations o WHERE o.organization_id = c.organization_id) AS department_name,
       count(now_here) AS headcount, count(*) FILTER (here_before IS NULL) AS starters, count(*) FILTER (now_here IS NULL) AS leavers
FROM compared c WHERE month_end <= DATE '2025-06-30' GROUP BY month_end, organization_id
