SELECT a.person_id, address_id, address_type, town_or_city, region_1, assignment_id, effective_start_date, effective_end_date, assignment_number, position_id
FROM (SELECT DISTINCT * FROM person_addresses) a JOIN (SELECT DISTINCT * FROM job_assignments) j ON a.person_id = j.person_id
