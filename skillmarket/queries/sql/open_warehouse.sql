SELECT 'companies' AS table_name, count(*) AS row_count FROM companies
UNION ALL SELECT 'jobs', count(*) FROM jobs
UNION ALL SELECT 'job_skills', count(*) FROM job_skills
