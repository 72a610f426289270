WITH counted AS (SELECT *, count(*) OVER (PARTITION BY skill_name) AS jobs FROM ${distinct_job_skills})
SELECT a.skill_name AS skill_a, b.skill_name AS skill_b, count(*) AS jobs_both, a.jobs AS jobs_a, b.jobs AS jobs_b,
       count(*) * (SELECT count(DISTINCT job_id) FROM job_skills) / (a.jobs * b.jobs) AS lift
FROM counted AS a JOIN counted AS b ON a.job_id = b.job_id AND a.skill_name < b.skill_name
GROUP BY a.skill_name, b.skill_name, a.jobs, b.jobs
