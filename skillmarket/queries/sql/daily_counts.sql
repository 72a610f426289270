SELECT created_date, count(*) AS job_count FROM jobs GROUP BY created_date
