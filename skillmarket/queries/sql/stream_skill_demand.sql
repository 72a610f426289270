SELECT skill_name, count(DISTINCT (title, coalesce(company, 'Unknown'))) AS job_count,
       count(DISTINCT coalesce(company, 'Unknown')) AS company_count, max(snapshot_id) AS last_snapshot_id
FROM raw_postings JOIN ${extract_skills} USING (ingest_seq)
WHERE title IS NOT NULL
GROUP BY skill_name
