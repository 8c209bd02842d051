-- Effective-date rule violations per dated table.
SELECT 'people' AS table_name, person_id AS record_id, effective_start_date, effective_end_date, rule FROM (
  SELECT *, unnest(list_filter([
    CASE WHEN effective_start_date IS NULL OR effective_start_date < DATE '1900-01-01' OR effective_start_date > DATE '4712-12-31' THEN 'start_range' END,
    CASE WHEN effective_end_date IS NOT NULL AND (effective_end_date < DATE '1900-01-01' OR effective_end_date > DATE '4712-12-31') THEN 'end_range' END,
    CASE WHEN effective_end_date < effective_start_date THEN 'ordered' END], lambda x: x IS NOT NULL)) AS rule
  FROM (SELECT DISTINCT * FROM people))
UNION ALL
SELECT 'job_assignments' AS table_name, assignment_id AS record_id, effective_start_date, effective_end_date, rule FROM (
  SELECT *, unnest(list_filter([
    CASE WHEN effective_start_date IS NULL OR effective_start_date < DATE '1900-01-01' OR effective_start_date > DATE '4712-12-31' THEN 'start_range' END,
    CASE WHEN effective_end_date IS NOT NULL AND (effective_end_date < DATE '1900-01-01' OR effective_end_date > DATE '4712-12-31') THEN 'end_range' END,
    CASE WHEN effective_end_date < effective_start_date THEN 'ordered' END], lambda x: x IS NOT NULL)) AS rule
  FROM (SELECT DISTINCT * FROM job_assignments))
UNION ALL
SELECT 'contacts' AS table_name, contact_id AS record_id, effective_start_date, effective_end_date, rule FROM (
  SELECT *, unnest(list_filter([
    CASE WHEN effective_start_date IS NULL OR effective_start_date < DATE '1900-01-01' OR effective_start_date > DATE '4712-12-31' THEN 'start_range' END,
    CASE WHEN effective_end_date IS NOT NULL AND (effective_end_date < DATE '1900-01-01' OR effective_end_date > DATE '4712-12-31') THEN 'end_range' END,
    CASE WHEN effective_end_date < effective_start_date THEN 'ordered' END], lambda x: x IS NOT NULL)) AS rule
  FROM (SELECT DISTINCT * FROM contacts))
UNION ALL
SELECT 'type_usages' AS table_name, person_type_usage_id AS record_id, effective_start_date, effective_end_date, rule FROM (
  SELECT *, unnest(list_filter([
    CASE WHEN effective_start_date IS NULL OR effective_start_date < DATE '1900-01-01' OR effective_start_date > DATE '4712-12-31' THEN 'start_range' END,
    CASE WHEN effective_end_date IS NOT NULL AND (effective_end_date < DATE '1900-01-01' OR effective_end_date > DATE '4712-12-31') THEN 'end_range' END,
    CASE WHEN effective_end_date < effective_start_date THEN 'ordered' END], lambda x: x IS NOT NULL)) AS rule
  FROM (SELECT DISTINCT * FROM type_usages))
