SELECT count(*) FILTER (coalesce(category, 'Unknown') = 'Unknown') AS n, count(*) AS total,
       100 * n / nullif(total, 0) AS pct
FROM jobs
