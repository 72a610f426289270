SELECT location, count(DISTINCT (title, company)) AS advertised_jobs, count(*) FILTER (earliest) AS credited_jobs,
       advertised_jobs - credited_jobs AS lost_jobs
FROM (
    SELECT *, row_number() OVER (PARTITION BY title, company ORDER BY snapshot_id, ingest_seq) = 1 AS earliest
    FROM (SELECT * REPLACE (coalesce(company, 'Unknown') AS company) FROM raw_postings WHERE title IS NOT NULL)
)
WHERE location <> 'Deutschland'
GROUP BY location
