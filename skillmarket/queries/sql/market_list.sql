-- All detected skills as one sorted list.
SELECT coalesce(list(DISTINCT skill_name ORDER BY skill_name), []) FROM job_skills
