SELECT count(*) FILTER (company_id IN (SELECT company_id FROM jobs JOIN job_skills USING (job_id))) AS n,
       count(*) AS total, 100 * n / nullif(total, 0) AS pct
FROM companies
