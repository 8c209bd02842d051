-- Per town: postcode validity and house-number presence over audited addresses, with whole percentages.
WITH a AS (SELECT DISTINCT * FROM person_addresses
           WHERE date_from <= DATE '2025-06-30' AND (date_to IS NULL OR date_to > DATE '2025-06-30')),
cur AS (SELECT DISTINCT person_id FROM people
        WHERE effective_start_date <= DATE '2025-06-30'
          AND (effective_end_date IS NULL OR effective_end_date >= DATE '2025-06-30')
          AND current_employee_flag = 'Y'),
j AS (
  SELECT town_or_city,
    coalesce(regexp_full_match(trim(postal_code, ' '), '(GIR 0AA|([A-Z][A-HJ-Y]?[0-9]{1,2}|[A-Z][0-9][A-Z]|[A-Z][A-HJ-Y][0-9]?[A-Z]) [0-9][A-Z]{2})', 'i'), false) AS valid,
    nullif(regexp_extract(trim(address_line1, ' '), '^[0-9]+', 0), '') IS NULL AS missing
  FROM a WHERE person_id IN (SELECT person_id FROM cur)
),
g AS (
  SELECT town_or_city, count(*) AS n, count(*) FILTER (WHERE valid) AS v, count(*) FILTER (WHERE NOT valid) AS iv,
    count(*) FILTER (WHERE missing) AS m, count(*) FILTER (WHERE NOT missing) AS h
  FROM j GROUP BY town_or_city
)
SELECT town_or_city, n AS assessed_count, v AS valid_count, iv AS invalid_count, m AS missing_number_count,
  h AS has_number_count,
  CAST(round(CAST(v AS DECIMAL(38, 6)) * 100 / n, 0) AS BIGINT) AS valid_pct,
  CAST(round(CAST(iv AS DECIMAL(38, 6)) * 100 / n, 0) AS BIGINT) AS invalid_pct,
  CAST(round(CAST(m AS DECIMAL(38, 6)) * 100 / n, 0) AS BIGINT) AS missing_number_pct,
  CAST(round(CAST(h AS DECIMAL(38, 6)) * 100 / n, 0) AS BIGINT) AS has_number_pct
FROM g
