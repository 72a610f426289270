SELECT category, skill_name, k AS mentions, n AS category_jobs, k / n AS share,
       (k + z * z / 2 - z * sqrt(k * (n - k) / n + z * z / 4)) / (n + z * z) AS share_low,
       (k + z * z / 2 + z * sqrt(k * (n - k) / n + z * z / 4)) / (n + z * z) AS share_high
FROM (
    SELECT category, skill_name, n, 1.96::DOUBLE AS z, count(*) AS k
    FROM (SELECT *, count(*) OVER (PARTITION BY category) AS n FROM jobs) JOIN ${distinct_job_skills} USING (job_id)
    GROUP BY ALL
)
