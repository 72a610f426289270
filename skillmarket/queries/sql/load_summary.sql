WITH postings AS (
    SELECT snapshot_id, company AS company_name, title, skills FROM ${tagged_postings}
), inserted AS (
    SELECT 'company' AS kind, min(snapshot_id) AS snapshot_id
    FROM postings JOIN ${load_companies} USING (company_name) WHERE title IS NOT NULL GROUP BY company_name
    UNION ALL
    SELECT 'job', min(snapshot_id)
    FROM postings JOIN ${load_jobs} USING (company_name, title) GROUP BY company_name, title
    UNION ALL
    SELECT 'skill', min(snapshot_id)
    FROM postings JOIN ${load_job_skills} USING (company_name, title)
    WHERE list_contains(skills, skill_name) GROUP BY company_name, title, skill_name
)
SELECT snapshot_id, count(*) FILTER (kind IS NULL AND title IS NULL) AS rejected,
       count(DISTINCT company_name) FILTER (title IS NOT NULL) AS batch_companies, count(title) AS batch_jobs,
       coalesce(sum(len(skills)) FILTER (title IS NOT NULL), 0)::BIGINT AS batch_skills,
       count(*) FILTER (kind = 'company') AS new_companies, count(*) FILTER (kind = 'job') AS new_jobs,
       count(*) FILTER (kind = 'skill') AS new_skills
FROM (SELECT * FROM postings UNION ALL BY NAME SELECT * FROM inserted)
GROUP BY snapshot_id
