SELECT company_name, count(DISTINCT job_id) AS job_count, count(skill_name) AS skill_rows
FROM companies LEFT JOIN jobs USING (company_id) LEFT JOIN job_skills USING (job_id)
GROUP BY company_name
