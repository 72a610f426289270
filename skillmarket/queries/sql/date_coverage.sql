SELECT min(created_date) AS min_date, max(created_date) AS max_date, count(*) AS distinct_dates,
       coalesce(sum(job_count), 0)::BIGINT AS dated_jobs,
       coalesce(sum(job_count) FILTER (recent), 0)::BIGINT AS recent_jobs,
       100 * recent_jobs / nullif(dated_jobs, 0) AS recent_pct, count(*) FILTER (NOT recent) AS older_days,
       count(*) FILTER (NOT recent AND job_count = 1) AS older_single_days
FROM (
    SELECT *, created_date > max(created_date) OVER () - 10 AS recent FROM ${daily_counts}
    WHERE created_date IS NOT NULL
)
