-- Distinct workers and addresses by country and county.
SELECT country, region_1, count(DISTINCT person_id) AS worker_count, count(DISTINCT address_id) AS address_count
FROM (SELECT DISTINCT * FROM person_addresses)
GROUP BY country, region_1 ORDER BY worker_count DESC, country, region_1
