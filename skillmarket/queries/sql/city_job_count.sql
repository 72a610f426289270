SELECT count(*) AS job_count FROM ${jobs_by_city}
