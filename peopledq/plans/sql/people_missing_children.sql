-- People lacking any address type, contact type or assignment number.
WITH ids AS (SELECT DISTINCT person_id FROM people),
a AS (SELECT person_id, count(DISTINCT address_type) AS n FROM person_addresses GROUP BY 1),
c AS (SELECT person_id, count(DISTINCT contact_type) AS n FROM contacts GROUP BY 1),
j AS (SELECT person_id, count(DISTINCT assignment_number) AS n FROM job_assignments GROUP BY 1),
x AS (
  SELECT ids.person_id, coalesce(a.n, 0) AS address_type_count, coalesce(c.n, 0) AS contact_type_count,
    coalesce(j.n, 0) AS assignment_count
  FROM ids LEFT JOIN a USING (person_id) LEFT JOIN c USING (person_id) LEFT JOIN j USING (person_id)
)
SELECT * FROM x WHERE address_type_count = 0 OR contact_type_count = 0 OR assignment_count = 0
