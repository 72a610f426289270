SELECT created_date, count(*) AS job_count
FROM (
    SELECT ${posting_date} AS created_date FROM raw_postings WHERE title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY title, coalesce(company, 'Unknown') ORDER BY snapshot_id, ingest_seq) = 1
)
GROUP BY created_date
