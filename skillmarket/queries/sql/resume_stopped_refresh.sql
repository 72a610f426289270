SELECT company_name, bool_and(is_new) AS is_new, sum(jobs)::BIGINT AS job_count, sum(skills)::BIGINT AS skill_rows
FROM (
    SELECT company_name, false AS is_new, job_count AS jobs, skill_rows AS skills FROM ${company_sizes}
    UNION ALL
    SELECT company_name, true, (stored_job_id IS NULL)::INT, len(added_skills) FROM ${loaded_jobs}
)
GROUP BY company_name
