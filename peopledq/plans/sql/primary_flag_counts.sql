-- Per contact type: contacts, primary contacts and primary percentage.
SELECT contact_type, count(*) AS total_contacts, count(*) FILTER (WHERE primary_flag = 'Y') AS primary_contacts,
  round(100.0 * count(*) FILTER (WHERE primary_flag = 'Y') / count(*), 2) AS primary_percentage
FROM (SELECT DISTINCT * FROM contacts) GROUP BY contact_type
ORDER BY total_contacts DESC, contact_type NULLS FIRST
