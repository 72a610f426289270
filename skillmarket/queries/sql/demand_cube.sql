SELECT grouping(category) = 0 AS by_category, grouping(location) = 0 AS by_location,
       grouping(created_month) = 0 AS by_month, category, location, created_month, count(*) AS job_count,
       count(DISTINCT company_id) AS company_count, count(*) FILTER (len(skills) > 0) AS jobs_with_skill,
       count(*) FILTER (has_salary_data) AS jobs_with_salary
FROM (SELECT *, strftime(created_date, '%Y-%m') AS created_month FROM ${stored_jobs})
GROUP BY CUBE (category, location, created_month)
HAVING count(*) > 0
