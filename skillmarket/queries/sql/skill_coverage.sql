SELECT count(*) FILTER (len(skills) > 0) AS n, count(*) AS total, 100 * n / nullif(total, 0) AS pct
FROM ${stored_jobs}
