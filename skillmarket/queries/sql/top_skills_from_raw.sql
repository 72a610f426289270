WITH posted AS (SELECT skills FROM ${posted_jobs})
SELECT row_number() OVER (ORDER BY count(*) DESC, skill_name)::INT AS place, skill_name, count(*) AS mentions,
       (SELECT count(*) FROM posted WHERE len(skills) > 0) AS jobs_with_skill,
       (SELECT count(*) FROM posted) AS total_jobs
FROM (SELECT unnest(skills) AS skill_name FROM posted)
GROUP BY skill_name QUALIFY place <= 10
