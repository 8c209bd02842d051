-- Email status with a domain policy; format flag, lower-cased address, cross-person duplicate flag, status and domain per distinct email row.
WITH e AS (SELECT DISTINCT * FROM emails),
s AS (
  SELECT lower(email_address) AS addr, min(person_id) AS mn, max(person_id) AS mx
  FROM e WHERE email_address IS NOT NULL GROUP BY 1
),
f AS (
  SELECT e.email_address_id, e.person_id, lower(e.email_address) AS email_address,
    CASE WHEN e.email_address IS NOT NULL
          AND NOT regexp_full_match(e.email_address, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
         THEN 'N' ELSE 'Y' END AS is_valid_format,
    CASE WHEN e.person_id IS NOT NULL AND s.mn <> s.mx THEN 'Y' ELSE 'N' END AS is_duplicate
  FROM e LEFT JOIN s ON lower(e.email_address) = s.addr
)
, g AS (
  SELECT *, CASE WHEN strpos(email_address, '@') > 0 THEN regexp_extract(email_address, '@([^@]*)$', 1) END AS email_domain
  FROM f
)
SELECT email_address_id, email_address, email_domain,
  CASE WHEN is_valid_format = 'N' THEN 'INVALID' WHEN is_duplicate = 'Y' THEN 'DUPLICATE'
       WHEN email_domain IS NULL OR email_domain NOT IN ('corp.example.com', 'staff.example.com') THEN 'NON_STANDARD_DOMAIN'
       ELSE 'VALID' END AS email_status
FROM g
