-- People versions in effect on 2025-06-30 (closed interval, null end open).
SELECT DISTINCT person_id, effective_start_date, effective_end_date, employee_number, first_name, last_name,
  current_employee_flag
FROM (SELECT DISTINCT * FROM people)
WHERE effective_start_date <= DATE '2025-06-30' AND (effective_end_date IS NULL OR effective_end_date >= DATE '2025-06-30')
