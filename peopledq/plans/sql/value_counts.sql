-- Ten most frequent non-null values of three columns with their share of non-null rows.
WITH v AS (
  SELECT 'sex' AS column_name, sex AS value FROM people WHERE sex IS NOT NULL
  UNION ALL SELECT 'country', country FROM person_addresses WHERE country IS NOT NULL
  UNION ALL SELECT 'contact_type', contact_type FROM contacts WHERE contact_type IS NOT NULL
),
g AS (SELECT column_name, value, count(*) AS value_count FROM v GROUP BY 1, 2),
r AS (
  SELECT *, sum(value_count) OVER (PARTITION BY column_name) AS total,
    row_number() OVER (PARTITION BY column_name ORDER BY value_count DESC, value COLLATE C) AS rk
  FROM g
)
SELECT column_name, value, value_count, round(100.0 * value_count / total, 2) AS percentage, CAST(rk AS INTEGER) AS rank
FROM r WHERE rk <= 10
