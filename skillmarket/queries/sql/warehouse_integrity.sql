SELECT 'job_without_company' AS finding, job_id AS row_id FROM jobs WHERE company_id IS NULL
UNION ALL
SELECT 'dangling_company', job_id FROM jobs ANTI JOIN companies USING (company_id) WHERE company_id IS NOT NULL
UNION ALL
SELECT 'twin_job', job_id FROM jobs WHERE company_id IS NOT NULL
QUALIFY job_id > min(job_id) OVER (PARTITION BY title, company_id)
UNION ALL
SELECT 'salary_flag', job_id FROM jobs WHERE has_salary_data IS DISTINCT FROM (salary_min IS NOT NULL)
UNION ALL
SELECT DISTINCT 'dangling_skill', job_id FROM job_skills ANTI JOIN jobs USING (job_id)
UNION ALL
SELECT 'company_without_jobs', company_id FROM companies ANTI JOIN jobs USING (company_id)
