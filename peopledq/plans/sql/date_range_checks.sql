-- Per dated table: reversed, future-start and past-end rows as of 2025-06-30.
SELECT 'people' AS table_name, count(*) AS total_rows, count(*) FILTER (WHERE effective_start_date > effective_end_date) AS start_after_end, count(*) FILTER (WHERE effective_start_date > DATE '2025-06-30') AS future_start, count(*) FILTER (WHERE effective_end_date < DATE '2025-06-30') AS past_end FROM people
UNION ALL SELECT 'job_assignments' AS table_name, count(*) AS total_rows, count(*) FILTER (WHERE effective_start_date > effective_end_date) AS start_after_end, count(*) FILTER (WHERE effective_start_date > DATE '2025-06-30') AS future_start, count(*) FILTER (WHERE effective_end_date < DATE '2025-06-30') AS past_end FROM job_assignments
UNION ALL SELECT 'contacts' AS table_name, count(*) AS total_rows, count(*) FILTER (WHERE effective_start_date > effective_end_date) AS start_after_end, count(*) FILTER (WHERE effective_start_date > DATE '2025-06-30') AS future_start, count(*) FILTER (WHERE effective_end_date < DATE '2025-06-30') AS past_end FROM contacts
UNION ALL SELECT 'type_usages' AS table_name, count(*) AS total_rows, count(*) FILTER (WHERE effective_start_date > effective_end_date) AS start_after_end, count(*) FILTER (WHERE effective_start_date > DATE '2025-06-30') AS future_start, count(*) FILTER (WHERE effective_end_date < DATE '2025-06-30') AS past_end FROM type_usages
UNION ALL SELECT 'person_addresses' AS table_name, count(*) AS total_rows, count(*) FILTER (WHERE date_from > date_to) AS start_after_end, count(*) FILTER (WHERE date_from > DATE '2025-06-30') AS future_start, count(*) FILTER (WHERE date_to < DATE '2025-06-30') AS past_end FROM person_addresses
UNION ALL SELECT 'emails' AS table_name, count(*) AS total_rows, count(*) FILTER (WHERE date_from > date_to) AS start_after_end, count(*) FILTER (WHERE date_from > DATE '2025-06-30') AS future_start, count(*) FILTER (WHERE date_to < DATE '2025-06-30') AS past_end FROM emails
