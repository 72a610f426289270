SELECT location, row_number() OVER (PARTITION BY location ORDER BY mentions DESC, skill_name)::INT AS place,
       skill_name, mentions, jobs_with_skill, city_jobs
FROM (
    SELECT location, skill_name, count(*) AS mentions
    FROM ${city_postings} JOIN ${distinct_job_skills} USING (job_id) GROUP BY ALL
)
JOIN (
    SELECT location, count(*) FILTER (len(skills) > 0) AS jobs_with_skill, count(*) AS city_jobs
    FROM ${stored_jobs} GROUP BY location
) USING (location)
QUALIFY place <= 10
