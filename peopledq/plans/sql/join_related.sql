-- Assignments left-joined with departments, locations, countries and job titles.
SELECT a.assignment_id AS job_assignments_assignment_id, a.effective_start_date AS job_assignments_effective_start_date,
  a.organization_id AS job_assignments_organization_id, o.name AS organizations_name, l.city AS locations_city,
  c.country_name AS countries_country_name, j.job_title AS job_titles_job_title
FROM job_assignments a
LEFT JOIN organizations o ON a.organization_id = o.organization_id
LEFT JOIN locations l ON o.location_id = l.location_id
LEFT JOIN countries c ON l.country_id = c.country_id
LEFT JOIN job_titles j ON a.job_id = j.job_id
