WITH busiest AS (
    SELECT company_name, location AS top_city FROM ${stored_jobs} WHERE location <> 'Deutschland'
    GROUP BY company_name, location
    QUALIFY row_number() OVER (PARTITION BY company_name ORDER BY count(*) DESC, location) = 1
)
SELECT company_name, count(job_id) AS job_count, count(DISTINCT nullif(location, 'Deutschland')) AS city_count,
       top_city, min(created_date) AS first_date, max(created_date) AS last_date,
       len(list_distinct(flatten(list(skills)))) AS skill_count,
       count(*) FILTER (len(skills) > 0) AS jobs_with_skill, count(*) FILTER (has_salary_data) AS jobs_with_salary,
       count(job_id) FILTER (coalesce(category, 'Unknown') = 'Unknown') AS unknown_category_jobs
FROM (SELECT DISTINCT company_name FROM companies)
LEFT JOIN ${stored_jobs} USING (company_name)
LEFT JOIN busiest USING (company_name)
GROUP BY company_name, top_city
