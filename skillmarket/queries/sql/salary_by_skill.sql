SELECT skill_name, count(*) AS job_count, count(salary_min) AS with_salary,
       100 * count(salary_min) / count(*) AS salary_pct, count(salary_min) FILTER (salary_is_predicted) AS predicted,
       avg(salary_min::DOUBLE) AS mean_salary, median(salary_min::DOUBLE) AS median_salary
FROM jobs JOIN ${distinct_job_skills} USING (job_id)
GROUP BY skill_name
