-- Pairs of not-ended addresses and contacts of the same person per country and contact type.
WITH a AS (SELECT person_id, country FROM (SELECT DISTINCT * FROM person_addresses)
           WHERE date_to IS NULL OR date_to > DATE '2025-06-30'),
c AS (SELECT person_id, contact_type FROM (SELECT DISTINCT * FROM contacts)
      WHERE effective_end_date IS NULL OR effective_end_date > DATE '2025-06-30'),
g AS (SELECT a.country, c.contact_type, count(*) AS pair_count FROM a JOIN c ON a.person_id = c.person_id GROUP BY 1, 2)
SELECT country, contact_type, pair_count,
  round(100.0 * pair_count / sum(pair_count) OVER (PARTITION BY country), 2) AS percentage
FROM g
