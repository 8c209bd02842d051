-- Lower-cased addresses held by two or more people, most frequent first.
SELECT lower(email_address) AS email_address, count(*) AS occurrence_count, count(DISTINCT person_id) AS distinct_people
FROM (SELECT DISTINCT * FROM emails)
WHERE email_address IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT person_id) >= 2
ORDER BY occurrence_count DESC, email_address
