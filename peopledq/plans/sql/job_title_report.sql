-- Assignment rows per (original, standard) title pair that the standardisation changed.
WITH a AS (SELECT DISTINCT * FROM job_assignments),
t AS (
  SELECT a.*, j.job_title AS original_title,
    CASE WHEN regexp_matches(j.job_title, 'Sales Rep|Account Executive', 'i') THEN 'Sales Representative'
         WHEN regexp_matches(j.job_title, 'Software Eng|SW Eng|Programmer Analyst', 'i') THEN 'Software Engineer'
         ELSE j.job_title END AS standard_title
  FROM a LEFT JOIN job_titles j ON a.job_id = j.job_id
)
SELECT original_title, standard_title, count(*) AS assignment_count
FROM t WHERE original_title IS NOT NULL AND standard_title IS NOT NULL AND original_title <> standard_title
GROUP BY 1, 2
