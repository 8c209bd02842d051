-- One parsed WORK address per employee from department, location and country.
WITH j AS (
  SELECT e.employee_id, l.street_address AS line, l.city, l.postal_code, c.country_name
  FROM employees e JOIN organizations o ON e.department_id = o.organization_id
  JOIN locations l ON o.location_id = l.location_id JOIN countries c ON l.country_id = c.country_id
),
b AS (
  SELECT *, nullif(regexp_extract(line, '^[0-9]+[A-Za-z]*', 0), '') AS bn,
    nullif(regexp_extract(line, '(?i)(APT|FL|UNIT|SUITE|FLAT)[ \t]*[0-9]+[A-Za-z]*', 0), '') AS sb
  FROM j
),
r AS (SELECT *, CASE WHEN bn IS NULL THEN line ELSE substr(line, length(bn) + 1) END AS rest1 FROM b),
s AS (
  SELECT *, CASE WHEN sb IS NOT NULL AND strpos(rest1, sb) > 0
                 THEN substr(rest1, 1, strpos(rest1, sb) - 1) || substr(rest1, strpos(rest1, sb) + length(sb))
                 ELSE rest1 END AS rest2
  FROM r
),
t AS (
  SELECT *, CASE WHEN line IS NOT NULL THEN nullif(trim(regexp_replace(rest2, '[ \t]+', ' ', 'g'), ' '), '') END AS street
  FROM s
),
f AS (
  SELECT *, regexp_replace(concat_ws('', bn, ' ' || street, ', ' || sb, ', ' || city, ' ' || postal_code,
                                     ', ' || country_name), '^(, | )', '') AS fa
  FROM t
)
SELECT employee_id, 'WORK' AS address_type, bn AS main_building_number, sb AS sub_building_number, street AS street_name,
  city, postal_code, country_name, nullif(fa, '') AS full_address
FROM f
