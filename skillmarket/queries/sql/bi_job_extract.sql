SELECT job_id, skill_name, title, company_name, location, category, created_date, has_salary_data,
       salary_min, salary_max, len(skills)::INT AS skill_count
FROM ${stored_jobs} LEFT JOIN ${distinct_job_skills} USING (job_id)
