-- Current workers by last then first name.
SELECT person_id, employee_number, first_name, last_name, date_of_birth, nationality FROM (
  SELECT person_id, employee_number, first_name, last_name, date_of_birth, nationality, sex, marital_status
  FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY effective_start_date DESC, last_update_date DESC,
                                 effective_end_date DESC) AS rn
    FROM people
    WHERE effective_start_date <= DATE '2025-06-30' AND (effective_end_date IS NULL OR effective_end_date >= DATE '2025-06-30')
  ) WHERE rn = 1
)
ORDER BY last_name COLLATE C NULLS LAST, first_name COLLATE C NULLS LAST, person_id
