-- The sorted skills of every company that has any.
SELECT company_name, list(DISTINCT skill_name ORDER BY skill_name) AS skills
FROM companies JOIN jobs USING (company_id) JOIN job_skills USING (job_id)
GROUP BY company_name
