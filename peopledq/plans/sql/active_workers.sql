-- Current employees paired with their current active assignments on 2025-06-30.

  SELECT DISTINCT p.person_id, p.employee_number, p.first_name, p.last_name, p.date_of_birth, p.sex,
    p.national_identifier, p.effective_start_date AS person_start_date, a.assignment_id, a.assignment_number,
    a.organization_id, a.job_id, a.position_id, a.location_id, a.supervisor_id,
    a.effective_start_date AS assignment_start_date
  FROM people p JOIN job_assignments a ON p.person_id = a.person_id
  WHERE p.effective_start_date <= DATE '2025-06-30'
    AND (p.effective_end_date IS NULL OR p.effective_end_date >= DATE '2025-06-30')
    AND p.current_employee_flag = 'Y'
    AND a.effective_start_date <= DATE '2025-06-30'
    AND (a.effective_end_date IS NULL OR a.effective_end_date >= DATE '2025-06-30')
    AND a.assignment_status_type_id = 1
