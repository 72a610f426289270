SELECT (SELECT count(*) FROM jobs) AS total_jobs, (SELECT count(*) FROM companies) AS total_companies
