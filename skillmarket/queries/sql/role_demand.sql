WITH roles AS (
    SELECT *, trim(regexp_replace(regexp_replace(lower(title), '\([^)]*\)', ' ', 'g'), '[^\pL\pN]+', ' ', 'g')) AS role
    FROM ${stored_jobs}
), leading_skills AS (
    SELECT role, skill_name AS top_skill FROM roles JOIN ${distinct_job_skills} USING (job_id) GROUP BY role, skill_name
    QUALIFY row_number() OVER (PARTITION BY role ORDER BY count(*) DESC, skill_name) = 1
)
SELECT role, count(*) AS job_count, count(DISTINCT company_id) AS company_count,
       count(*) FILTER (len(skills) > 0) AS jobs_with_skill, top_skill
FROM roles LEFT JOIN leading_skills USING (role)
GROUP BY role, top_skill
