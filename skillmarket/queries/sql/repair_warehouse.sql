WITH checked AS (
    SELECT * REPLACE (CASE WHEN company_id IN (SELECT company_id FROM companies) THEN company_id END AS company_id)
    FROM jobs
), twins AS (
    SELECT job_id, if(company_id IS NULL, job_id, min(job_id) OVER (PARTITION BY title, company_id)) AS survivor
    FROM checked
), merged AS (
    SELECT survivor AS job_id, count(DISTINCT job_id) - 1 AS merged_jobs,
           coalesce(string_agg(DISTINCT skill_name, ', ' ORDER BY skill_name), '') AS skills
    FROM twins LEFT JOIN job_skills USING (job_id) GROUP BY survivor
)
SELECT * REPLACE (
    salary_min::DOUBLE AS salary_min, salary_max::DOUBLE AS salary_max, salary_min IS NOT NULL AS has_salary_data
)
FROM checked JOIN merged USING (job_id)
