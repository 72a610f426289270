-- Each job's skills once, even if the stored table repeats a row.
SELECT DISTINCT job_id, skill_name FROM job_skills
