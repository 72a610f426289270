SELECT count(DISTINCT company) AS batch_companies, count(*) AS batch_jobs,
       coalesce(sum(len(skills)), 0)::BIGINT AS batch_skills,
       (SELECT count(*) FROM ${load_companies}) AS new_companies,
       (SELECT count(*) FROM ${load_jobs}) AS new_jobs,
       (SELECT count(*) FROM ${load_job_skills}) AS new_skills
FROM ${tagged_postings} WHERE title IS NOT NULL
