WITH RECURSIVE subsets AS (
    SELECT job_id, [skill_name] AS skills FROM ${distinct_job_skills}
    UNION ALL
    SELECT job_id, list_append(skills, skill_name) FROM subsets JOIN ${distinct_job_skills} USING (job_id)
    WHERE skill_name > skills[-1]
)
SELECT array_to_string(subsets.skills, ', ') AS skills, len(subsets.skills)::INT AS set_size, count(*) AS job_count,
       count(*) / (SELECT count(DISTINCT job_id) FROM job_skills) AS support
FROM subsets WHERE len(subsets.skills) >= 2
GROUP BY subsets.skills
HAVING count(*) >= 3 AND 200 * count(*) >= (SELECT count(DISTINCT job_id) FROM job_skills)
