SELECT category, count(*) AS job_count, 100 * count(*) / sum(count(*)) OVER () AS pct FROM jobs GROUP BY category
