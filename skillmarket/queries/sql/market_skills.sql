SELECT skill_name FROM job_skills GROUP BY skill_name
