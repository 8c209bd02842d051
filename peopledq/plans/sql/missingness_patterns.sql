-- Frequency of each combination of missing key person fields.
SELECT (CASE WHEN first_name IS NULL THEN '1' ELSE '0' END) || (CASE WHEN middle_names IS NULL THEN '1' ELSE '0' END)
  || (CASE WHEN last_name IS NULL THEN '1' ELSE '0' END) || (CASE WHEN known_as IS NULL THEN '1' ELSE '0' END)
  || (CASE WHEN date_of_birth IS NULL THEN '1' ELSE '0' END) || (CASE WHEN national_identifier IS NULL THEN '1' ELSE '0' END)
  AS pattern, count(*) AS row_count
FROM people GROUP BY 1
