SELECT row_number() OVER (ORDER BY count(*) DESC, skill_name)::INT AS place, skill_name, count(*) AS mentions
FROM job_skills GROUP BY skill_name QUALIFY place <= 10
