-- (person, contact type) pairs with more than one primary contact.
SELECT person_id, contact_type, count(*) AS total_contacts, count(*) FILTER (WHERE primary_flag = 'Y') AS primary_contacts
FROM (SELECT DISTINCT * FROM contacts)
GROUP BY person_id, contact_type HAVING count(*) FILTER (WHERE primary_flag = 'Y') > 1
