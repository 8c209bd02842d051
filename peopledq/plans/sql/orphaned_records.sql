-- Per child table, distinct rows whose person is null or unknown.
SELECT 'emails' AS table_name, count(*) AS total_rows, count(*) FILTER (WHERE person_id IS NULL OR person_id NOT IN (SELECT person_id FROM people)) AS orphan_rows FROM (SELECT DISTINCT * FROM emails)
UNION ALL SELECT 'person_addresses' AS table_name, count(*) AS total_rows, count(*) FILTER (WHERE person_id IS NULL OR person_id NOT IN (SELECT person_id FROM people)) AS orphan_rows FROM (SELECT DISTINCT * FROM person_addresses)
UNION ALL SELECT 'job_assignments' AS table_name, count(*) AS total_rows, count(*) FILTER (WHERE person_id IS NULL OR person_id NOT IN (SELECT person_id FROM people)) AS orphan_rows FROM (SELECT DISTINCT * FROM job_assignments)
UNION ALL SELECT 'contacts' AS table_name, count(*) AS total_rows, count(*) FILTER (WHERE person_id IS NULL OR person_id NOT IN (SELECT person_id FROM people)) AS orphan_rows FROM (SELECT DISTINCT * FROM contacts)
UNION ALL SELECT 'type_usages' AS table_name, count(*) AS total_rows, count(*) FILTER (WHERE person_id IS NULL OR person_id NOT IN (SELECT person_id FROM people)) AS orphan_rows FROM (SELECT DISTINCT * FROM type_usages)
