-- The jobs of the raw postings with the stored job that each belongs to, and the skills it gains.
SELECT stored.job_id AS stored_job_id, posted.company_name, posted.title,
       CASE WHEN stored.job_id IS NULL THEN job.location ELSE stored.location END AS location,
       CASE WHEN stored.job_id IS NULL THEN job.created_date ELSE stored.created_date END AS created_date,
       [skill FOR skill IN posted.skills IF NOT list_contains(coalesce(stored.skills, []), skill)] AS added_skills
FROM ${posted_jobs} AS posted
LEFT JOIN (SELECT * FROM ${stored_jobs} WHERE takes_loads) AS stored USING (company_name, title)
