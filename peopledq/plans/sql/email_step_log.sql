WITH e AS (SELECT DISTINCT * FROM emails), shared AS (
  SELECT lower(email_address) AS address FROM e GROUP BY 1 HAVING count(DISTINCT person_id) > 1
)
SELECT 1751241600000 + step AS log_id, operation, 'EMAIL_ADDRESS' AS field_name, TIMESTAMP '2025-06-30' AS operation_date, records_affected
FROM (
  SELECT 1 AS step, 'Validate format' AS operation, count(*) AS records_affected FROM e
  WHERE NOT regexp_full_match(email_address, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
  UNION ALL SELECT 2, 'Standardize format', count(*) FROM e WHERE email_address <> lower(email_address)
  UNION ALL SELECT 3, 'Identify duplicates', count(*) FROM e WHERE person_id IS NOT NULL AND lower(email_address) IN (SELECT address FROM shared)
)
