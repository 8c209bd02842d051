-- Occurrences of each character in last names, and the values containing it.
WITH v AS (SELECT row_number() OVER () AS rid, last_name FROM people WHERE last_name IS NOT NULL),
ch AS (SELECT rid, unnest(string_split(last_name, '')) AS character FROM v)
SELECT character, count(*) AS char_count, count(DISTINCT rid) AS value_count FROM ch WHERE character <> '' GROUP BY 1
