SELECT snapshot_id, ingest_seq, company AS company_name, title, unnest(job), extracted_skills
FROM (SELECT *, ${job_values} AS job FROM ${clean_postings} WHERE title IS NOT NULL)
