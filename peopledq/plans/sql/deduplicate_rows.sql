-- Distinct whole email rows.
SELECT DISTINCT * FROM emails
