-- First fifty distinct people rows whose last name contains 'mac', ignoring case.
SELECT person_id, effective_start_date, effective_end_date, first_name, last_name
FROM (SELECT DISTINCT * FROM people)
WHERE strpos(lower(last_name), 'mac') > 0
ORDER BY person_id, effective_start_date LIMIT 50
