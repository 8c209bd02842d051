-- Count and sorted, comma-joined list of each person's distinct current person types.
WITH u AS (
  SELECT DISTINCT u.person_id, t.user_person_type
  FROM type_usages u JOIN person_types t ON u.person_type_id = t.person_type_id
  WHERE u.effective_start_date <= DATE '2025-06-30'
    AND (u.effective_end_date IS NULL OR u.effective_end_date >= DATE '2025-06-30')
    AND t.user_person_type IS NOT NULL
)
SELECT person_id, CAST(count(*) AS INTEGER) AS person_type_count,
  string_agg(user_person_type, ', ' ORDER BY user_person_type COLLATE C) AS person_types
FROM u GROUP BY person_id
