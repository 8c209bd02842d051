-- Contact rows whose value fails the pattern of their type, with the rule that failed.
WITH c AS (SELECT DISTINCT * FROM contacts),
r AS (
  SELECT contact_id, person_id, contact_type, contact_value,
    CASE WHEN contact_value IS NULL THEN 'not_null'
         WHEN contact_type IS NULL OR contact_type NOT IN ('EMAIL', 'PHONE', 'MOBILE') THEN 'unknown_type'
         WHEN contact_type = 'EMAIL' AND NOT regexp_full_match(contact_value, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') THEN 'pattern'
         WHEN contact_type IN ('PHONE', 'MOBILE') AND NOT regexp_full_match(contact_value, '\+?[0-9\s\-()]+') THEN 'pattern'
    END AS rule
  FROM c
)
SELECT * FROM r WHERE rule IS NOT NULL
