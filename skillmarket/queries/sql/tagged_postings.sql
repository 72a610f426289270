-- The clean postings, with their skills as a list.
SELECT * REPLACE (coalesce(company, 'Unknown') AS company), salary_min IS NOT NULL AS has_salary_data,
       ${description_skills} AS skills
FROM ${kept_postings}
