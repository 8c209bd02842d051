-- Nationality codes outside the list of 19 allowed codes, with their row counts.
SELECT nationality, count(*) AS row_count FROM people
WHERE nationality IS NOT NULL AND nationality NOT IN
  ('US', 'UK', 'CA', 'AU', 'FR', 'DE', 'IT', 'ES', 'PT', 'NL', 'BE', 'CH', 'AT', 'SE', 'NO', 'DK', 'FI', 'IE', 'NZ')
GROUP BY nationality
