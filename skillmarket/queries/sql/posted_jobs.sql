-- The jobs of the raw postings: first values, and the skills of all their kept rows.
SELECT company AS company_name, title, first(job ORDER BY snapshot_id, ingest_seq) AS job,
       list_sort(list_distinct(flatten(list(skills)))) AS skills
FROM (SELECT *, ${job_values} AS job FROM ${tagged_postings} WHERE title IS NOT NULL)
GROUP BY company, title
