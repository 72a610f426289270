SELECT * REPLACE (coalesce(array_to_string(added_skills, ', '), '') AS added_skills)
FROM ${loaded_jobs} AS loaded WHERE stored_job_id IS NULL OR len(loaded.added_skills) > 0
