SELECT job_id, skill_name, min(snapshot_id) AS first_snapshot_id
FROM (SELECT snapshot_id, company AS company_name, title, unnest(skills) AS skill_name FROM ${tagged_postings})
JOIN ${stored_jobs} USING (company_name, title)
WHERE takes_loads AND NOT list_contains(skills, skill_name)
GROUP BY job_id, skill_name
