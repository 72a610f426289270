-- Every stored job with its company and skills. Of twins, the lowest id takes what a load brings.
SELECT jobs.* REPLACE (salary_min::DOUBLE AS salary_min, salary_max::DOUBLE AS salary_max), company_name,
       coalesce(skills, []) AS skills, job_id = min(job_id) OVER (PARTITION BY company_name, title) AS takes_loads
FROM jobs
LEFT JOIN companies USING (company_id)
LEFT JOIN (SELECT job_id, list(skill_name ORDER BY skill_name) AS skills FROM ${distinct_job_skills} GROUP BY job_id)
    USING (job_id)
